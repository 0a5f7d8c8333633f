-- Reference SQL (DuckDB) for whole manoeuvres; tests compare the Spark job with it.
WITH clean AS (
  SELECT sample_id, vehicle_id, trip_id, ts_ms, received_at,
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
), numbered AS (
  SELECT *, CASE WHEN accel_mps2 > 2.5e0 THEN 'rapid_accel' WHEN accel_mps2 < -2.5e0 THEN 'harsh_brake' END AS event_type,
         lag(ts_ms) OVER k AS kept_before, row_number() OVER k AS n
  FROM kept WINDOW k AS (PARTITION BY vehicle_id, trip_id ORDER BY ts_ms)
), stretches AS (
  SELECT *, count(*) FILTER (kept_before IS DISTINCT FROM prev_ts_ms)
              OVER (PARTITION BY vehicle_id, trip_id ORDER BY ts_ms) AS stretch
  FROM numbered
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY vehicle_id, trip_id, stretch, event_type ORDER BY ts_ms) AS run
  FROM stretches WHERE event_type IS NOT NULL
), manoeuvres AS (
  SELECT vehicle_id, trip_id, event_type, min(prev_ts_ms) AS start_ts_ms, max(ts_ms) AS end_ts_ms,
         arg_min(prev_speed_kmh, ts_ms) AS start_speed_kmh, arg_max(speed_kmh, ts_ms) AS end_speed_kmh,
         count(*) AS samples, arg_max(accel_mps2, abs(accel_mps2)) AS peak_accel_mps2
  FROM runs GROUP BY vehicle_id, trip_id, event_type, stretch, run
)
SELECT vehicle_id, trip_id, event_type, start_ts_ms, end_ts_ms, start_speed_kmh, end_speed_kmh, samples, peak_accel_mps2
FROM manoeuvres
