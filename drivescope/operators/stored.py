"""Operators over stored vehicle profiles: rates, energy per trip, model and
clustering inputs, table checks and merging fresh profiles into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescope.functions.numeric import nan_to_null, ratio_2dp, safe_divide
from drivescope.schemas import ENERGY_FEATURES, PROFILE_COLUMNS, STYLE_FEATURES


def event_rates(profiles: DataFrame) -> DataFrame:
    """Recompute both per-trip rates from the counts, 2 dp half up; NULL for 0 trips."""
    return profiles.select(
        "vehicle_id",
        "total_trips",
        ratio_2dp("rapid_accel_count", "total_trips").alias("rapid_accel_per_trip"),
        ratio_2dp("harsh_brake_count", "total_trips").alias("harsh_brake_per_trip"),
    )


def energy_per_trip_col():
    """total_energy_proxy / total_trips, unrounded; NULL when either is NULL or trips are 0."""
    return safe_divide("total_energy_proxy", "total_trips")


def energy_per_trip(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "vehicle_id", "total_energy_proxy", "total_trips", energy_per_trip_col().alias("energy_per_trip")
    )


def training_set(profiles: DataFrame) -> DataFrame:
    """Four features in model order and the label, every NULL (not the key) as 0."""
    return profiles.select(
        "vehicle_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ENERGY_FEATURES],
        F.coalesce(energy_per_trip_col(), F.lit(0.0)).alias("label"),
    )


def style_features(profiles: DataFrame) -> DataFrame:
    return profiles.select("vehicle_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in STYLE_FEATURES])


def fleet_size(profiles: DataFrame) -> DataFrame:
    return profiles.agg(F.count(F.lit(1)).alias("vehicles"))


def profile_table_check(profiles: DataFrame) -> DataFrame:
    """Per stored row: missing key, zero trips, missing features, rate consistency."""

    def rate_ok(rate: str, count: str):
        expected = ratio_2dp(count, "total_trips")
        stored = nan_to_null(rate)
        ok_pos = (F.col("total_trips") > 0) & (F.abs(stored - expected) <= F.lit(0.001))
        ok_zero = (F.col("total_trips") == 0) & F.col(rate).isNull()
        return F.coalesce(ok_pos, F.lit(False)) | F.coalesce(ok_zero, F.lit(False))

    return profiles.select(
        "vehicle_id",
        F.col("vehicle_id").isNull().alias("null_vehicle"),
        F.coalesce(F.col("total_trips") == 0, F.lit(False)).alias("zero_trips"),
        nan_to_null("avg_out_temp").isNull().alias("missing_temperature"),
        nan_to_null("total_energy_proxy").isNull().alias("missing_energy"),
        rate_ok("rapid_accel_per_trip", "rapid_accel_count").alias("rapid_rate_ok"),
        rate_ok("harsh_brake_per_trip", "harsh_brake_count").alias("harsh_rate_ok"),
    )


def upsert_profiles(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace stored rows of the same vehicle; NULL is one key of its own.

    The stored side is reduced with an anti join on the key: a shuffle of both
    tables by vehicle (or a broadcast of the fresh side when it is small), no
    per-row logic and no gathering of either table.
    """
    fresh = fresh.select(*PROFILE_COLUMNS).withColumn("source", F.lit("fresh"))
    kept = (
        stored.select(*PROFILE_COLUMNS)
        .alias("s")
        .join(fresh.select("vehicle_id").alias("f"), F.col("s.vehicle_id").eqNullSafe(F.col("f.vehicle_id")), "left_anti")
        .withColumn("source", F.lit("stored"))
    )
    return fresh.unionByName(kept)
