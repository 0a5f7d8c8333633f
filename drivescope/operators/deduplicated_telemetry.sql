-- Reference SQL (DuckDB) for deduplicated telemetry; tests compare the Spark job with it.
SELECT sample_id, vehicle_id, trip_id, ts_ms, speed_kmh, out_temp_c, maf_gps, engine_rpm,
       latitude, longitude, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY received_at) AS rn FROM telemetry)
WHERE rn = 1
