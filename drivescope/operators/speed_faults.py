"""Speed readings that got stuck, and how they change the picture of a vehicle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescope.functions.matching import join_on
from drivescope.operators.styles import driving_styles

STUCK_KMH = 255.0


def is_stuck() -> Column:
    """The highest speed that one byte can hold stands for no reading."""
    return F.coalesce(F.col("speed_kmh") == STUCK_KMH, F.lit(False))


def effect_of_stuck_readings(stuck: DataFrame, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Each vehicle's events and style from all samples beside those without stuck readings.

    ``stuck`` holds the stuck samples, ``raw`` and ``clean`` the vehicle profiles with and
    without them.  Styles are formed for both fleets on their own.  A vehicle of
    which nothing was left has NULL in its clean columns.
    """
    ids = stuck.where("sample_id is not null").select("vehicle_id", "sample_id").distinct()
    counts = ids.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("stuck_samples"))

    def summary(profiles: DataFrame, name: str) -> DataFrame:
        events = (F.col("rapid_accel_count") + F.col("harsh_brake_count")).alias(f"{name}_events")
        return driving_styles(profiles).select("vehicle_id", events, F.col("style").alias(f"{name}_style"))

    both = join_on(summary(raw, "raw"), summary(clean, "clean"), ["vehicle_id"], "left")
    return join_on(both, counts, ["vehicle_id"], "left").select(
        "vehicle_id", F.coalesce("stuck_samples", F.lit(0)).alias("stuck_samples"), "raw_events", "clean_events", "raw_style", "clean_style"
    )
