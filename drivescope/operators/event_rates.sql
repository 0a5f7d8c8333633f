-- Reference SQL (DuckDB) for event rates; tests compare the Spark job with it.
SELECT vehicle_id, total_trips,
       CASE WHEN total_trips > 0 THEN CAST((CAST(rapid_accel_count AS HUGEINT) * 200 + total_trips) // (CAST(total_trips AS HUGEINT) * 2) AS DOUBLE) / 100e0 END AS rapid_accel_per_trip,
       CASE WHEN total_trips > 0 THEN CAST((CAST(harsh_brake_count AS HUGEINT) * 200 + total_trips) // (CAST(total_trips AS HUGEINT) * 2) AS DOUBLE) / 100e0 END AS harsh_brake_per_trip
FROM stored_profiles
