"""Ready-made jobs over a folder of tables.

Each function takes the session and a folder holding the project's Parquet
tables (``telemetry``, ``stored_profiles``, ``scenarios``, ``sensor_csv_lines``)
and returns a DataFrame.  Jobs that store something (profile tables, models)
write under fresh locations in the session's shared checkpoint folder and
return what they read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescope.operators import (
    audit,
    energy_model,
    formula_fit,
    hotspots,
    lost_trips,
    manoeuvres,
    profiles,
    reports,
    scenarios,
    speed_faults,
    steps,
    stored,
    styles,
    trips,
)
from drivescope.session import new_location
from drivescope.sources import csv_telemetry, profile_store
from drivescope.streaming.profile_history import ProfileHistory


# ---------------------------------------------------------------- tables


def telemetry(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables, "telemetry.parquet"))


def stored_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables, "stored_profiles.parquet"))


def scenario_table(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables, "scenarios.parquet"))


def sensor_csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables, "sensor_csv_lines.parquet"))


# ---------------------------------------------------------------- telemetry to steps


def deduplicated_telemetry(spark: SparkSession, tables: str) -> DataFrame:
    """First-received delivery of every sample, written as a telemetry table."""
    out = new_location(spark, "telemetry-dedup")
    steps.deduplicate_telemetry(telemetry(spark, tables)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def complete_samples(spark: SparkSession, tables: str) -> DataFrame:
    return steps.complete_samples(telemetry(spark, tables))


def _paired(spark: SparkSession, tables: str) -> DataFrame:
    samples = steps.complete_samples(telemetry(spark, tables), keep=steps.SAMPLE_ORDER)
    return steps.previous_sample(samples).drop("received_at")


def previous_sample(spark: SparkSession, tables: str) -> DataFrame:
    return _paired(spark, tables)


def step_deltas(spark: SparkSession, tables: str) -> DataFrame:
    return steps.step_deltas(_paired(spark, tables))


def kept_steps(spark: SparkSession, tables: str) -> DataFrame:
    samples = steps.complete_samples(telemetry(spark, tables), keep=steps.SAMPLE_ORDER)
    near = steps.step_deltas(steps.near_steps(samples))
    return steps.kept_steps(near).drop("prev_ts_ms", "prev_speed_kmh", "received_at", "_samples")


def step_acceleration(spark: SparkSession, tables: str) -> DataFrame:
    return steps.step_acceleration(kept_steps(spark, tables)).drop("delta_t_sec", "delta_v_mps")


def rapid_accel_flags(spark: SparkSession, tables: str) -> DataFrame:
    return steps.flag_rapid_accel(step_acceleration(spark, tables))


def harsh_brake_flags(spark: SparkSession, tables: str) -> DataFrame:
    return steps.flag_harsh_brake(step_acceleration(spark, tables))


def driving_event_steps(spark: SparkSession, tables: str) -> DataFrame:
    return steps.driving_event_steps(telemetry(spark, tables))


def step_drop_reasons(spark: SparkSession, tables: str) -> DataFrame:
    return steps.step_drop_reasons(telemetry(spark, tables))


def telemetry_load_audit(spark: SparkSession, tables: str) -> DataFrame:
    return audit.telemetry_load_audit(telemetry(spark, tables))


# ---------------------------------------------------------------- profiles


def vehicle_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.vehicle_profiles(telemetry(spark, tables))


def trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.trip_counts(telemetry(spark, tables))


def vehicle_mean_speed(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.vehicle_mean_speed(telemetry(spark, tables))


def vehicle_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.vehicle_event_counts(telemetry(spark, tables))


def vehicle_mean_temperature(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.vehicle_mean_temperature(telemetry(spark, tables))


def vehicle_energy_proxy(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.vehicle_energy_proxy(telemetry(spark, tables))


def approx_vehicle_trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.approx_vehicle_trip_counts(telemetry(spark, tables))


def fresh_profile_table(spark: SparkSession, tables: str) -> tuple[str, DataFrame]:
    """Profile the telemetry and store the profiles; returns (location, table)."""
    out = new_location(spark, "profiles")
    profile_store.write_profiles(profiles.vehicle_profiles(telemetry(spark, tables)), out, files=None)
    return out, profile_store.read_profiles(spark, out)


def profile_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge fresh profiles into a copy of the stored table, written in its place."""
    table = new_location(spark, "profile-table")
    profile_store.write_profiles(stored_profiles(spark, tables), table, files=None)
    _, fresh = fresh_profile_table(spark, tables)
    merged = stored.upsert_profiles(profile_store.read_profiles(spark, table), fresh)
    staging = new_location(spark, "profile-table-staging")
    merged.write.mode("overwrite").parquet(staging)
    merged = spark.read.parquet(staging)
    profile_store.write_profiles(merged.drop("source"), table, files=None)
    return merged


# ---------------------------------------------------------------- stored profiles


def event_rates(spark: SparkSession, tables: str) -> DataFrame:
    return stored.event_rates(stored_profiles(spark, tables))


def energy_per_trip(spark: SparkSession, tables: str) -> DataFrame:
    return stored.energy_per_trip(stored_profiles(spark, tables))


def training_set(spark: SparkSession, tables: str) -> DataFrame:
    return stored.training_set(stored_profiles(spark, tables))


def style_features(spark: SparkSession, tables: str) -> DataFrame:
    return stored.style_features(stored_profiles(spark, tables))


def fleet_size(spark: SparkSession, tables: str) -> DataFrame:
    return stored.fleet_size(stored_profiles(spark, tables))


def profile_table_check(spark: SparkSession, tables: str) -> DataFrame:
    return stored.profile_table_check(stored_profiles(spark, tables))


def profile_store_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the stored profiles twice to one location and read it back."""
    out = new_location(spark, "profiles")
    table = stored_profiles(spark, tables)
    profile_store.write_profiles(table, out)
    profile_store.write_profiles(table, out)
    return profile_store.read_profiles(spark, out)


# ---------------------------------------------------------------- styles and reports


def cluster_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    return styles.cluster_vehicles(stored_profiles(spark, tables))


def cluster_vehicles_best_of_starts(spark: SparkSession, tables: str) -> DataFrame:
    return styles.cluster_vehicles_best_of_starts(stored_profiles(spark, tables))


def _clustered(spark: SparkSession, tables: str) -> DataFrame:
    sp = stored_profiles(spark, tables)
    centers, cost = styles.fit_fixed_start(sp)
    return styles.with_clusters(sp, centers, cost)


def cluster_means(spark: SparkSession, tables: str) -> DataFrame:
    return styles.cluster_means(_clustered(spark, tables)).select("cluster", "vehicles", "mean_rapid_rate")


def rank_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return styles.rank_clusters(styles.cluster_means(_clustered(spark, tables)))


def styled_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return styles.driving_styles(stored_profiles(spark, tables))


def label_styles(spark: SparkSession, tables: str) -> DataFrame:
    return styled_profiles(spark, tables).select("vehicle_id", "cluster", "style")


def driving_style_job(spark: SparkSession, tables: str) -> DataFrame:
    return styled_profiles(spark, tables).select(
        "vehicle_id", "rapid_accel_per_trip", "harsh_brake_per_trip", "cluster", "cluster_rate", "style"
    )


def style_sizes(spark: SparkSession, tables: str) -> DataFrame:
    return reports.style_sizes(styled_profiles(spark, tables))


def style_energy(spark: SparkSession, tables: str) -> DataFrame:
    return reports.style_energy(styled_profiles(spark, tables))


def style_energy_gap(spark: SparkSession, tables: str) -> DataFrame:
    return reports.style_energy_gap(styled_profiles(spark, tables))


def aggressive_share(spark: SparkSession, tables: str) -> DataFrame:
    return reports.aggressive_share(styled_profiles(spark, tables))


def style_energy_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return reports.style_energy_distribution(styled_profiles(spark, tables))


def approx_style_energy_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    return reports.approx_style_energy_quartiles(styled_profiles(spark, tables))


def style_points(spark: SparkSession, tables: str) -> DataFrame:
    return reports.style_points(styled_profiles(spark, tables))


def fleet_overview(spark: SparkSession, tables: str) -> DataFrame:
    return reports.fleet_overview(styled_profiles(spark, tables))


def style_comparison_job(spark: SparkSession, tables: str) -> DataFrame:
    return reports.style_comparison(styled_profiles(spark, tables))


def telemetry_style_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fresh profiles from raw samples, stored, then clustered and named."""
    _, fresh = fresh_profile_table(spark, tables)
    return styles.driving_styles(fresh).select(
        "vehicle_id", "total_trips", "rapid_accel_per_trip", "harsh_brake_per_trip", "cluster", "style"
    )


# ---------------------------------------------------------------- energy model and scenarios


def train_energy_model(spark: SparkSession, tables: str) -> DataFrame:
    sp = stored_profiles(spark, tables)
    return energy_model.fit_report(energy_model.fitted_model(sp), sp)


def training_fit_predictions(spark: SparkSession, tables: str) -> DataFrame:
    sp = stored_profiles(spark, tables)
    return energy_model.training_fit(energy_model.fitted_model(sp), sp)


def saved_energy_model(spark: SparkSession, tables: str) -> str:
    """Fit on the stored profiles and save twice to one location; returns it."""
    sp = stored_profiles(spark, tables)
    model = energy_model.fitted_model(sp)
    path = new_location(spark, "energy-model")
    energy_model.save_model(model, path)
    energy_model.save_model(model, path)
    return path


def energy_model_training_job(spark: SparkSession, tables: str) -> DataFrame:
    sp = stored_profiles(spark, tables)
    model = energy_model.load_model(saved_energy_model(spark, tables))
    return energy_model.training_fit(model, sp).select(
        "vehicle_id", F.col("label").alias("energy_per_trip"), "predicted_energy"
    )


def model_store_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    sp = stored_profiles(spark, tables)
    before = energy_model.fitted_model(sp)
    after = energy_model.load_model(saved_energy_model(spark, tables), spark.newSession())
    rows = stored.training_set(sp)
    a = energy_model.score(before, rows).withColumnRenamed("predicted_energy", "score_before")
    b = energy_model.score(after, a).withColumnRenamed("predicted_energy", "score_after")
    return b.select("vehicle_id", "score_before", "score_after")


def predict_energy(spark: SparkSession, tables: str) -> DataFrame:
    model = energy_model.load_model(saved_energy_model(spark, tables))
    return energy_model.predict_energy(model, scenario_table(spark, tables))


def estimate_consumption(spark: SparkSession, tables: str) -> DataFrame:
    return scenarios.estimate_consumption(scenario_table(spark, tables))


def estimate_cost(spark: SparkSession, tables: str) -> DataFrame:
    return scenarios.estimate_cost(scenario_table(spark, tables))


def scenario_range_check(spark: SparkSession, tables: str) -> DataFrame:
    return scenarios.scenario_range_check(scenario_table(spark, tables))


def scenario_assessment_job(spark: SparkSession, tables: str) -> DataFrame:
    """Model prediction beside the formula consumption and cost, per request."""
    model = energy_model.load_model(saved_energy_model(spark, tables))
    scored = energy_model.score(model, scenario_table(spark, tables))
    kwh = scenarios.kwh_per_100km()
    return scored.select(
        "scenario_id",
        "predicted_energy",
        kwh.alias("kwh_per_100km"),
        scenarios.cost_per_100km(kwh).alias("cost_per_100km"),
    )


def profile_energy_scores(spark: SparkSession, tables: str) -> DataFrame:
    model = energy_model.load_model(saved_energy_model(spark, tables))
    _, fresh = fresh_profile_table(spark, tables)
    scored = energy_model.score(model, fresh, fill=True)
    return scored.select(
        "vehicle_id", stored.energy_per_trip_col().alias("energy_per_trip"), "predicted_energy"
    )


def telemetry_energy_model_job(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the telemetry, store the profiles, train and save the model."""
    _, fresh = fresh_profile_table(spark, tables)
    model = energy_model.fitted_model(fresh)
    path = new_location(spark, "energy-model")
    energy_model.save_model(model, path)
    loaded = energy_model.load_model(path)
    return energy_model.training_fit(loaded, fresh).select(
        "vehicle_id", F.col("label").alias("energy_per_trip"), "predicted_energy"
    )



# ---------------------------------------------------------------- CSV uploads


def csv_telemetry_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records of the '.csv' files held in the sensor_csv_lines table."""
    return csv_telemetry.parse_telemetry_lines(sensor_csv_lines(spark, tables))


def csv_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What each upload file holds; those that lack a required column also go to a quarantine table."""
    path = new_location(spark, "csv-audit")
    csv_telemetry.csv_file_audit(sensor_csv_lines(spark, tables)).write.parquet(path)
    found = spark.read.parquet(path)
    csv_telemetry.quarantined_files(found).write.parquet(new_location(spark, "csv-quarantine"))
    return found


# ---------------------------------------------------------------- incremental


def incremental_vehicle_profiles(spark: SparkSession, tables: str, every_days: int = 7) -> DataFrame:
    """Profiles refreshed batch by batch from telemetry cut at received_at
    midnights (every ``every_days`` days), each batch reading only its rows."""
    from drivescope.streaming.profile_state import daily_cuts, incremental_profiles

    tel = telemetry(spark, tables)
    cuts = daily_cuts(tel)[every_days - 1 :: every_days]
    return incremental_profiles(spark, tel, new_location(spark, "incremental-profiles"), cuts)


def profile_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each vehicle's profile as of every day on which rows of it were received.

    Two refreshes build the history; the second resumes in the middle of a day."""
    tel = telemetry(spark, tables)
    halfway = tel.agg(F.expr("min(received_at) + (max(received_at) - min(received_at)) / 2")).first()[0]
    folder = new_location(spark, "profile-history")
    ProfileHistory(spark, folder).refresh(tel.where(F.col("received_at") < F.lit(halfway)))
    history = ProfileHistory(spark, folder)
    history.refresh(tel)
    return history.table()


# ---------------------------------------------------------------- trips, places and changes


def trip_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return trips.trip_profiles(telemetry(spark, tables))


def range_calibration_job(spark: SparkSession, tables: str) -> DataFrame:
    """The share of its range that each trip leaves, from its conditions and the vehicle's habit."""
    return trips.trip_range(trip_profiles(spark, tables), stored_profiles(spark, tables))


def driving_event_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    return hotspots.driving_event_hotspots(telemetry(spark, tables))


def style_energy_per_km(spark: SparkSession, tables: str) -> DataFrame:
    """Air flow per kilometre by driving style, styles and distances from one pass over the samples."""
    path = new_location(spark, "trip-totals")
    profiles.step_partials(steps.flagged_steps(telemetry(spark, tables)), steps.KEYS, more=trips.distance_and_air()).write.parquet(path)
    totals = spark.read.parquet(path)
    fresh = profiles.finish_profiles(profiles.merge_partials(totals, ["vehicle_id"]))
    return trips.style_energy_per_km(styles.driving_styles(fresh), totals)


def style_change_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fresh profiles named by the stored fleet's saved styles, beside each vehicle's stored style."""
    fleet = stored_profiles(spark, tables)
    path = new_location(spark, "style-model")
    styles.fit_style_model(fleet).write.parquet(path)
    return styles.style_changes(profiles.vehicle_profiles(telemetry(spark, tables)), fleet, spark.read.parquet(path))


def energy_model_evaluation_job(spark: SparkSession, tables: str) -> DataFrame:
    """The energy model's error on vehicles that it wasn't trained on, fold by fold.

    The predictions behind it stay in a table of their own."""
    path = new_location(spark, "held-out-predictions")
    energy_model.held_out_predictions(stored_profiles(spark, tables)).write.parquet(path)
    return energy_model.fold_errors(spark.read.parquet(path))


def driving_manoeuvres(spark: SparkSession, tables: str) -> DataFrame:
    """Hard accelerations and brakings as whole manoeuvres, however many samples each has."""
    return manoeuvres.driving_manoeuvres(steps.flagged_steps(telemetry(spark, tables)))


def driving_risk_job(spark: SparkSession, tables: str) -> DataFrame:
    """Hard manoeuvres per 100 km of each vehicle, relative to the fleet.

    Kept steps are stored first, as both distances and manoeuvres come from them."""
    folder = new_location(spark, "driving-risk")
    kept = steps.flagged_steps(telemetry(spark, tables)).where("vehicle_id is not null")
    kept.drop("sample_id", "received_at", "out_temp_c", "maf_gps", "delta_v_mps").write.parquet(f"{folder}/steps")
    manoeuvres.manoeuvres_and_distance(spark.read.parquet(f"{folder}/steps")).write.parquet(f"{folder}/vehicles")
    return manoeuvres.relative_risk(spark.read.parquet(f"{folder}/vehicles"))


def trip_recovery_job(spark: SparkSession, tables: str) -> DataFrame:
    """Trips found in samples without a trip number.

    Also writes the telemetry with these trips under new ids, and vehicle profiles built from it."""
    tel = telemetry(spark, tables)
    folder = new_location(spark, "recovered-trips")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    parts = written(lost_trips.trip_parts(tel), "parts")
    found = written(lost_trips.recovered_trips(tel, parts), "trips")
    ids = written(lost_trips.new_trip_ids(found, tel), "ids")
    whole = written(lost_trips.with_recovered_trips(tel, parts, ids), "telemetry")
    profile_store.write_profiles(profiles.vehicle_profiles(whole), f"{folder}/profiles", files=None)
    return found


def speed_fault_job(spark: SparkSession, tables: str) -> DataFrame:
    """Events and style of each vehicle with and without stuck speed readings.

    The stuck readings go to a quarantine table, the clean profiles to one of their own."""
    tel = telemetry(spark, tables)
    folder = new_location(spark, "speed-faults")
    tel.where(speed_faults.is_stuck()).write.parquet(f"{folder}/quarantine")
    profile_store.write_profiles(profiles.vehicle_profiles(tel), f"{folder}/raw-profiles", files=None)
    profile_store.write_profiles(profiles.vehicle_profiles(tel.where(~speed_faults.is_stuck())), f"{folder}/clean-profiles", files=None)
    raw, clean = (profile_store.read_profiles(spark, f"{folder}/{name}-profiles") for name in ("raw", "clean"))
    return speed_faults.effect_of_stuck_readings(spark.read.parquet(f"{folder}/quarantine"), raw, clean)


def formula_calibration_job(spark: SparkSession, tables: str) -> DataFrame:
    """The consumption formula's weights as measured trips have them, beside those in use."""
    return formula_fit.fit_formula(formula_fit.trip_conditions(steps.flagged_steps(telemetry(spark, tables))))
