-- Reference SQL (DuckDB) for scenario range check; tests compare the Spark job with it.
WITH v AS (
  SELECT scenario_id, channel,
         CASE WHEN isnan(avg_speed_kmh) THEN NULL ELSE avg_speed_kmh END AS s,
         CASE WHEN isnan(rapid_accel_per_trip) THEN NULL ELSE rapid_accel_per_trip END AS r,
         CASE WHEN isnan(harsh_brake_per_trip) THEN NULL ELSE harsh_brake_per_trip END AS h,
         CASE WHEN isnan(avg_out_temp) THEN NULL ELSE avg_out_temp END AS t
  FROM scenarios
)
SELECT scenario_id, channel,
       CAST((s IS NULL)::INT + (r IS NULL)::INT + (h IS NULL)::INT + (t IS NULL)::INT AS INTEGER) AS null_inputs,
       coalesce(s BETWEEN 0 AND 120 AND t BETWEEN -10 AND 40 AND r BETWEEN 0 AND 10 AND h BETWEEN 0 AND 10, false) AS in_range,
       coalesce(s = 40 AND r = 1 AND h = 1 AND t = 20, false) AS is_default
FROM v
