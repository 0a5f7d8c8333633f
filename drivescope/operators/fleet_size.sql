-- Reference SQL (DuckDB) for fleet size; tests compare the Spark job with it.
SELECT count(*) AS vehicles FROM stored_profiles
