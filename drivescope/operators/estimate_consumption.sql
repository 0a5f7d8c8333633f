-- Reference SQL (DuckDB) for estimate consumption; tests compare the Spark job with it.
SELECT scenario_id, 14.5e0 + 0.05e0 * abs(avg_speed_kmh - 60e0) + 0.8e0 * rapid_accel_per_trip + 0.2e0 * abs(avg_out_temp - 24e0) AS kwh_per_100km FROM scenarios
