-- Reference SQL (DuckDB) for profile table check; tests compare the Spark job with it.
SELECT vehicle_id, vehicle_id IS NULL AS null_vehicle, coalesce(total_trips = 0, false) AS zero_trips,
       avg_out_temp IS NULL OR isnan(avg_out_temp) AS missing_temperature,
       total_energy_proxy IS NULL OR isnan(total_energy_proxy) AS missing_energy,
       coalesce(total_trips > 0 AND abs(rapid_accel_per_trip - CASE WHEN total_trips > 0 THEN CAST((CAST(rapid_accel_count AS HUGEINT) * 200 + total_trips) // (CAST(total_trips AS HUGEINT) * 2) AS DOUBLE) / 100e0 END) <= 0.001e0, false)
         OR coalesce(total_trips = 0 AND rapid_accel_per_trip IS NULL, false) AS rapid_rate_ok,
       coalesce(total_trips > 0 AND abs(harsh_brake_per_trip - CASE WHEN total_trips > 0 THEN CAST((CAST(harsh_brake_count AS HUGEINT) * 200 + total_trips) // (CAST(total_trips AS HUGEINT) * 2) AS DOUBLE) / 100e0 END) <= 0.001e0, false)
         OR coalesce(total_trips = 0 AND harsh_brake_per_trip IS NULL, false) AS harsh_rate_ok
FROM stored_profiles
