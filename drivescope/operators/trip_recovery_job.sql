-- Reference SQL (DuckDB) for trips found in samples without a trip number; tests compare the Spark job with it.
WITH lost AS (
  SELECT * FROM telemetry
  WHERE vehicle_id IS NOT NULL AND trip_id IS NULL AND ts_ms IS NOT NULL AND speed_kmh IS NOT NULL AND NOT isnan(speed_kmh)
), paired AS (
  SELECT *, lag(ts_ms) OVER w AS prev_ts_ms, lag(speed_kmh) OVER w AS prev_speed_kmh
  FROM lost WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts_ms, sample_id, received_at)
), numbered AS (
  SELECT *, (ts_ms - prev_ts_ms) / 1000e0 AS dt, (speed_kmh - prev_speed_kmh) / 3.6e0 / nullif((ts_ms - prev_ts_ms) / 1000e0, 0) AS accel,
         count(*) FILTER (prev_ts_ms IS NULL OR ts_ms - prev_ts_ms > 1800000)
           OVER (PARTITION BY vehicle_id ORDER BY ts_ms, sample_id, received_at ROWS UNBOUNDED PRECEDING) AS trip_no
  FROM paired
)
SELECT vehicle_id, trip_no, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(DISTINCT sample_id) AS samples,
       count(*) FILTER (dt > 0 AND dt < 100) AS kept_samples,
       count(*) FILTER (dt > 0 AND dt < 100 AND accel > 2.5e0) AS rapid_accel_count,
       count(*) FILTER (dt > 0 AND dt < 100 AND accel < -2.5e0) AS harsh_brake_count
FROM numbered GROUP BY vehicle_id, trip_no
