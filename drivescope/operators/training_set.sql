-- Reference SQL (DuckDB) for training set; tests compare the Spark job with it.
SELECT vehicle_id, coalesce(avg_speed_kmh, 0e0) AS avg_speed_kmh,
       coalesce(rapid_accel_per_trip, 0e0) AS rapid_accel_per_trip,
       coalesce(harsh_brake_per_trip, 0e0) AS harsh_brake_per_trip,
       coalesce(avg_out_temp, 0e0) AS avg_out_temp,
       coalesce(CASE WHEN total_trips <> 0 THEN total_energy_proxy / total_trips END, 0e0) AS label
FROM stored_profiles
