-- Reference SQL (DuckDB) for telemetry load audit; tests compare the Spark job with it.
SELECT vehicle_id, count(*) AS rows, count(DISTINCT sample_id) AS distinct_samples,
       count(*) - count(DISTINCT sample_id) AS repeated_rows,
       count(*) FILTER (WHERE speed_kmh IS NULL OR isnan(speed_kmh) OR ts_ms IS NULL) AS incomplete_rows,
       count(*) FILTER (WHERE isnan(speed_kmh)) AS nan_speed_rows,
       count(*) FILTER (WHERE trip_id IS NULL) AS null_trip_rows,
       count(*) FILTER (WHERE trip_id IS NULL) = count(*) AS all_trips_null,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM telemetry GROUP BY vehicle_id
