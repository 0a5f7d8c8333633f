-- Reference SQL (DuckDB) for profile store roundtrip; tests compare the Spark job with it.
SELECT * FROM stored_profiles
