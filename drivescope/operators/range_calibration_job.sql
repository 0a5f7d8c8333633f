-- Reference SQL (DuckDB) for the range that each trip leaves; tests compare the Spark job with it.
-- Means are rounded half up in whole numbers.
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
), trips AS (
  SELECT vehicle_id, trip_id, count(*) AS n, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
         CAST(count(*) FILTER (accel_mps2 > 2.5e0) AS BIGINT) AS rapid,
         CAST(count(*) FILTER (accel_mps2 < -2.5e0) AS BIGINT) AS harsh,
         count(out_temp_c) AS temp_n, least(count(maf_gps), 1) AS any_maf,
         sum(CAST(speed_kmh AS DECIMAL(24,10))) AS speed_sum,
         sum(CAST(out_temp_c AS DECIMAL(24,10))) AS temp_sum,
         sum(CAST(maf_gps AS DECIMAL(24,10))) AS maf_sum
  FROM kept GROUP BY vehicle_id, trip_id
), conditions AS (
  SELECT vehicle_id, trip_id,
         CASE WHEN n > 0 THEN CAST(sign(speed_sum) AS DOUBLE) * CAST((abs(CAST(speed_sum * 10000000000 AS HUGEINT)) * 200 + CAST(n AS HUGEINT) * 10000000000) // (CAST(n AS HUGEINT) * 20000000000) AS DOUBLE) / 100e0 END AS avg_speed_kmh,
         CASE WHEN temp_n > 0 THEN CAST(sign(temp_sum) AS DOUBLE) * CAST((abs(CAST(temp_sum * 10000000000 AS HUGEINT)) * 200 + CAST(temp_n AS HUGEINT) * 10000000000) // (CAST(temp_n AS HUGEINT) * 20000000000) AS DOUBLE) / 100e0 END AS avg_out_temp
  FROM trips
), habits AS (
  SELECT vehicle_id, max(CASE WHEN isnan(rapid_accel_per_trip) THEN NULL ELSE rapid_accel_per_trip END) AS rapid_accel_per_trip
  FROM stored_profiles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
), estimated AS (
  SELECT c.vehicle_id, trip_id, avg_speed_kmh, avg_out_temp, rapid_accel_per_trip,
         14.5e0 + 0.05e0 * abs(avg_speed_kmh - 60) + 0.8e0 * rapid_accel_per_trip + 0.2e0 * abs(avg_out_temp - 24) AS kwh_per_100km
  FROM conditions c LEFT JOIN habits h ON c.vehicle_id = h.vehicle_id
)
SELECT *, 14.5e0 / nullif(kwh_per_100km, 0) AS range_factor FROM estimated
