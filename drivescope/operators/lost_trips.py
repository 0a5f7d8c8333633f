"""Trips for samples that loggers left without a trip number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivescope.functions.numeric import nan_to_null
from drivescope.operators.steps import flagged_steps, time_bucket

PAUSE_MS = 1_800_000


def without_trip() -> Column:
    """Samples with a vehicle, a time and a speed, but no trip."""
    there = F.col("vehicle_id").isNotNull() & F.col("ts_ms").isNotNull() & nan_to_null("speed_kmh").isNotNull()
    return there & F.col("trip_id").isNull()


def trip_parts(telemetry: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """``vehicle_id, part, trip_no, first_ts_ms, last_ts_ms``: the trip that each stretch of ``pause_ms`` belongs to.

    A new trip starts after a pause of more than ``pause_ms``.  There can't be one within
    a stretch of that length, so its first and last sample say all about it, and a
    vehicle with very many samples still has few rows to put in order.
    """
    spans = telemetry.where(without_trip()).groupBy("vehicle_id", time_bucket(pause_ms).alias("part")).agg(
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")
    )
    in_order = Window.partitionBy("vehicle_id").orderBy("part")
    goes_on = F.col("first_ts_ms") - F.lag("last_ts_ms").over(in_order) <= pause_ms
    starts = spans.withColumn("_new", F.when(goes_on, 0).otherwise(1))
    return starts.withColumn("trip_no", F.sum("_new").over(in_order)).drop("_new")


def recovered_trips(telemetry: DataFrame, parts: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One row per recovered trip: its time, its samples, and the kept and flagged ones among them.

    ``parts`` is the result of ``trip_parts`` over the same telemetry.
    """
    part, trip = ["vehicle_id", "part"], ["vehicle_id", "trip_no"]
    lost = telemetry.where(without_trip())
    names = parts.select(*part, "trip_no")
    times = parts.groupBy(*trip).agg(F.min("first_ts_ms").alias("first_ts_ms"), F.max("last_ts_ms").alias("last_ts_ms"))
    ids = lost.select("vehicle_id", time_bucket(pause_ms).alias("part"), "sample_id").where("sample_id is not null").distinct()
    samples = ids.join(names, part).select(*trip, "sample_id").distinct().groupBy(*trip).agg(F.count(F.lit(1)).alias("samples"))
    kept = flagged_steps(lost).groupBy("vehicle_id", time_bucket(pause_ms).alias("part")).agg(
        F.count(F.lit(1)).alias("kept_samples"),
        F.sum("is_rapid_accel").alias("rapid_accel_count"),
        F.sum("is_harsh_brake").alias("harsh_brake_count"),
    )
    counts = ["kept_samples", "rapid_accel_count", "harsh_brake_count"]
    kept = kept.join(names, part).groupBy(*trip).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    found = times.join(samples, trip, "left").join(kept, trip, "left").fillna(0, ["samples", *counts])
    return found.select(*trip, "first_ts_ms", "last_ts_ms", "samples", *counts)


def new_trip_ids(recovered: DataFrame, telemetry: DataFrame) -> DataFrame:
    """``vehicle_id, trip_no, trip_id``: a number for each recovered trip that no other trip has.

    The numbers depend on how the rows are spread; store them before use.
    """
    above = F.coalesce(telemetry.select(F.max("trip_id")).scalar(), F.lit(0)) + 1
    return recovered.select("vehicle_id", "trip_no", F.monotonically_increasing_id().alias("_n")).select(
        "vehicle_id", "trip_no", (above + F.col("_n")).alias("trip_id")
    )


def with_recovered_trips(telemetry: DataFrame, parts: DataFrame, ids: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """The telemetry, with the new trip ids on samples that had none; all other rows as they were."""
    numbers = parts.join(ids, ["vehicle_id", "trip_no"]).select("vehicle_id", "part", "trip_id")
    lost = telemetry.where(without_trip()).drop("trip_id").withColumn("part", time_bucket(pause_ms))
    return telemetry.where(~without_trip()).unionByName(lost.join(numbers, ["vehicle_id", "part"]).drop("part"))
