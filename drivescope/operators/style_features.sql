-- Reference SQL (DuckDB) for style features; tests compare the Spark job with it.
SELECT vehicle_id, coalesce(rapid_accel_per_trip, 0e0) AS rapid_accel_per_trip,
       coalesce(harsh_brake_per_trip, 0e0) AS harsh_brake_per_trip
FROM stored_profiles
