-- Reference SQL (DuckDB) for events by map cell; tests compare the Spark job with it.
WITH clean AS (
  SELECT sample_id, vehicle_id, trip_id, ts_ms, received_at, latitude, longitude,
         CASE WHEN isnan(speed_kmh) THEN NULL ELSE speed_kmh END AS speed_kmh,
         CASE WHEN isnan(out_temp_c) THEN NULL ELSE out_temp_c END AS out_temp_c,
         CASE WHEN isnan(maf_gps) THEN NULL ELSE maf_gps END AS maf_gps
  FROM telemetry
), complete AS (
  SELECT * FROM clean WHERE speed_kmh IS NOT NULL AND ts_ms IS NOT NULL
), paired AS (
  SELECT *, lag(ts_ms) OVER w AS prev_ts_ms, lag(speed_kmh) OVER w AS prev_speed_kmh
  FROM complete
  WINDOW w AS (PARTITION BY vehicle_id, trip_id ORDER BY ts_ms, sample_id, received_at)
), deltas AS (
  SELECT *, (ts_ms - prev_ts_ms) / 1000e0 AS delta_t_sec,
            (speed_kmh - prev_speed_kmh) / 3.6e0 AS delta_v_mps
  FROM paired
), kept AS (
  SELECT *, delta_v_mps / delta_t_sec AS accel_mps2
  FROM deltas WHERE delta_t_sec > 0 AND delta_t_sec < 100
), placed AS (
  SELECT *, coalesce(NOT isnan(latitude) AND NOT isnan(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS on_map
  FROM kept
), cells AS (
  SELECT CASE WHEN on_map THEN CAST(floor(latitude * 100e0) AS INTEGER) END AS lat_cell,
         CASE WHEN on_map THEN CAST(floor(longitude * 100e0) AS INTEGER) END AS lon_cell,
         count(*) AS samples, count(DISTINCT vehicle_id) AS vehicles,
         CAST(count(*) FILTER (accel_mps2 > 2.5e0) AS BIGINT) AS rapid_accel_count,
         CAST(count(*) FILTER (accel_mps2 < -2.5e0) AS BIGINT) AS harsh_brake_count
  FROM placed GROUP BY 1, 2
)
SELECT *, (rapid_accel_count + harsh_brake_count) / samples * 1000e0 AS events_per_1000 FROM cells
