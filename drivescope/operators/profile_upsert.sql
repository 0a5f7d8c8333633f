-- Reference SQL (DuckDB) for profile upsert; tests compare the Spark job with it.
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
  SELECT vehicle_id, trip_id, count(*) AS n,
         sum(CASE WHEN accel_mps2 > 2.5e0 THEN 1 ELSE 0 END) AS rapid,
         sum(CASE WHEN accel_mps2 < -2.5e0 THEN 1 ELSE 0 END) AS harsh,
         count(out_temp_c) AS temp_n, count(maf_gps) AS maf_n,
         sum(CAST(speed_kmh AS DECIMAL(24,10))) AS speed_sum,
         sum(CAST(out_temp_c AS DECIMAL(24,10))) AS temp_sum,
         sum(CAST(maf_gps AS DECIMAL(24,10))) AS maf_sum
  FROM kept GROUP BY vehicle_id, trip_id
), veh AS (
  SELECT vehicle_id, count(trip_id) AS total_trips, sum(n) AS n,
         CAST(sum(rapid) AS BIGINT) AS rapid, CAST(sum(harsh) AS BIGINT) AS harsh,
         sum(temp_n) AS temp_n, sum(maf_n) AS maf_n,
         sum(speed_sum) AS speed_sum, sum(temp_sum) AS temp_sum, sum(maf_sum) AS maf_sum
  FROM trips GROUP BY vehicle_id
), fresh AS (
SELECT vehicle_id, CAST(total_trips AS BIGINT) AS total_trips,
       CASE WHEN (n) > 0 THEN CAST(CASE WHEN CAST((speed_sum) * 10000000000 AS HUGEINT) >= 0 THEN (CAST((speed_sum) * 10000000000 AS HUGEINT) * 200 + CAST(n AS HUGEINT) * 10000000000) // (CAST(n AS HUGEINT) * 20000000000) ELSE -((-CAST((speed_sum) * 10000000000 AS HUGEINT) * 200 + CAST(n AS HUGEINT) * 10000000000) // (CAST(n AS HUGEINT) * 20000000000)) END AS DOUBLE) / 100e0 END AS avg_speed_kmh,
       rapid AS rapid_accel_count, harsh AS harsh_brake_count,
       CASE WHEN (temp_n) > 0 THEN CAST(CASE WHEN CAST((temp_sum) * 10000000000 AS HUGEINT) >= 0 THEN (CAST((temp_sum) * 10000000000 AS HUGEINT) * 200 + CAST(temp_n AS HUGEINT) * 10000000000) // (CAST(temp_n AS HUGEINT) * 20000000000) ELSE -((-CAST((temp_sum) * 10000000000 AS HUGEINT) * 200 + CAST(temp_n AS HUGEINT) * 10000000000) // (CAST(temp_n AS HUGEINT) * 20000000000)) END AS DOUBLE) / 100e0 END AS avg_out_temp,
       CASE WHEN (CASE WHEN maf_n > 0 THEN 1 ELSE 0 END) > 0 THEN CAST(CASE WHEN CAST((maf_sum) * 10000000000 AS HUGEINT) >= 0 THEN (CAST((maf_sum) * 10000000000 AS HUGEINT) * 200 + CAST(CASE WHEN maf_n > 0 THEN 1 ELSE 0 END AS HUGEINT) * 10000000000) // (CAST(CASE WHEN maf_n > 0 THEN 1 ELSE 0 END AS HUGEINT) * 20000000000) ELSE -((-CAST((maf_sum) * 10000000000 AS HUGEINT) * 200 + CAST(CASE WHEN maf_n > 0 THEN 1 ELSE 0 END AS HUGEINT) * 10000000000) // (CAST(CASE WHEN maf_n > 0 THEN 1 ELSE 0 END AS HUGEINT) * 20000000000)) END AS DOUBLE) / 100e0 END AS total_energy_proxy,
       CASE WHEN total_trips > 0 THEN CAST((CAST(rapid AS HUGEINT) * 200 + total_trips) // (CAST(total_trips AS HUGEINT) * 2) AS DOUBLE) / 100e0 END AS rapid_accel_per_trip,
       CASE WHEN total_trips > 0 THEN CAST((CAST(harsh AS HUGEINT) * 200 + total_trips) // (CAST(total_trips AS HUGEINT) * 2) AS DOUBLE) / 100e0 END AS harsh_brake_per_trip
FROM veh
)
SELECT *, 'fresh' AS source FROM fresh
UNION ALL
SELECT s.*, 'stored' AS source FROM stored_profiles s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.vehicle_id IS NOT DISTINCT FROM s.vehicle_id)
