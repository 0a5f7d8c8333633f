"""One driving profile per vehicle from its kept, flagged steps.

The aggregation runs in two combinable levels: partial totals per (vehicle,
trip), then per vehicle.  The distinct trip count falls out of the first level,
so no distinct aggregate has to gather a vehicle's trips in one place, and a
vehicle holding a large share of all samples is reduced map-side before any
shuffle.  Sums are exact decimals (see functions.numeric), so the same partial
totals can also be merged incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescope.functions.numeric import exact_mean, exact_sum, ratio_2dp, resum, round_half_up
from drivescope.operators.steps import SAMPLE_ORDER, flagged_steps
from drivescope.schemas import ACCEL_THRESHOLD_MPS2, DEFAULT_BUCKET_MS, PROFILE_COLUMNS

# Partial totals: count columns add as integers, sum columns as exact decimals.
COUNT_PARTS = ["kept_n", "rapid_n", "harsh_n", "temp_n", "maf_n"]
SUM_PARTS = ["speed_sum", "temp_sum", "maf_sum"]


def step_partials(flagged: DataFrame, keys: Sequence[str], more: Sequence[Column] = ()) -> DataFrame:
    """Partial profile totals of flagged kept steps, per ``keys``, and ``more`` aggregates."""
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("kept_n"),
        F.sum("is_rapid_accel").cast("bigint").alias("rapid_n"),
        F.sum("is_harsh_brake").cast("bigint").alias("harsh_n"),
        F.count("out_temp_c").alias("temp_n"),
        F.count("maf_gps").alias("maf_n"),
        exact_sum("speed_kmh").alias("speed_sum"),
        exact_sum("out_temp_c").alias("temp_sum"),
        exact_sum("maf_gps").alias("maf_sum"),
        *more,
    )


def merge_partials(partials: DataFrame, keys: Sequence[str], trips: bool = True) -> DataFrame:
    """Add partial totals up to ``keys``; with ``trips`` also count distinct non-NULL
    trip_id among the input rows (each input row being one trip or a piece of one)."""
    aggs = [F.sum(c).cast("bigint").alias(c) for c in COUNT_PARTS] + [resum(c).alias(c) for c in SUM_PARTS]
    if trips:
        aggs.append(F.count(F.when(F.col("kept_n") > 0, F.col("trip_id"))).alias("total_trips"))
    return partials.groupBy(*keys).agg(*aggs)


def finish_profiles(vehicle_totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Turn per-vehicle totals into the nine profile columns, and ``keep`` further ones."""
    return vehicle_totals.where(F.col("kept_n") > 0).select(
        F.col("vehicle_id").cast("bigint"),
        F.col("total_trips").cast("bigint"),
        exact_mean("speed_sum", "kept_n").alias("avg_speed_kmh"),
        F.col("rapid_n").cast("bigint").alias("rapid_accel_count"),
        F.col("harsh_n").cast("bigint").alias("harsh_brake_count"),
        exact_mean("temp_sum", "temp_n").alias("avg_out_temp"),
        F.when(F.col("maf_n") > 0, round_half_up(F.col("maf_sum"))).alias("total_energy_proxy"),
        ratio_2dp("rapid_n", "total_trips").alias("rapid_accel_per_trip"),
        ratio_2dp("harsh_n", "total_trips").alias("harsh_brake_per_trip"),
        *keep,
    )


def profiles_from_steps(flagged: DataFrame) -> DataFrame:
    trips = step_partials(flagged, ["vehicle_id", "trip_id"])
    return finish_profiles(merge_partials(trips, ["vehicle_id"]))


def vehicle_profiles(
    telemetry: DataFrame,
    order: Sequence[str] = SAMPLE_ORDER,
    threshold: float = ACCEL_THRESHOLD_MPS2,
    bucket_ms: int | None = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """One profile row per vehicle (NULL vehicle too) that has a kept step.

    Columns: vehicle_id, total_trips, avg_speed_kmh, rapid_accel_count,
    harsh_brake_count, avg_out_temp, total_energy_proxy, rapid_accel_per_trip,
    harsh_brake_per_trip.  Copies and resent rows change nothing: a copy shares
    its twin's timestamp, so its step is 0 s long and never kept.
    """
    return profiles_from_steps(flagged_steps(telemetry, order, threshold, bucket_ms=bucket_ms)).select(
        *PROFILE_COLUMNS
    )


def _vehicle_totals(telemetry: DataFrame, bucket_ms: int | None) -> DataFrame:
    flagged = flagged_steps(telemetry, SAMPLE_ORDER, bucket_ms=bucket_ms)
    return merge_partials(step_partials(flagged, ["vehicle_id", "trip_id"]), ["vehicle_id"])


def trip_counts(telemetry: DataFrame, bucket_ms: int | None = DEFAULT_BUCKET_MS) -> DataFrame:
    """Distinct non-NULL trips with at least one kept step, per vehicle."""
    return _vehicle_totals(telemetry, bucket_ms).select("vehicle_id", "total_trips")


def vehicle_mean_speed(telemetry: DataFrame, bucket_ms: int | None = DEFAULT_BUCKET_MS) -> DataFrame:
    return _vehicle_totals(telemetry, bucket_ms).select(
        "vehicle_id", exact_mean("speed_sum", "kept_n").alias("avg_speed_kmh")
    )


def vehicle_event_counts(telemetry: DataFrame, bucket_ms: int | None = DEFAULT_BUCKET_MS) -> DataFrame:
    return _vehicle_totals(telemetry, bucket_ms).select(
        "vehicle_id",
        F.col("rapid_n").alias("rapid_accel_count"),
        F.col("harsh_n").alias("harsh_brake_count"),
    )


def vehicle_mean_temperature(telemetry: DataFrame, bucket_ms: int | None = DEFAULT_BUCKET_MS) -> DataFrame:
    return _vehicle_totals(telemetry, bucket_ms).select(
        "vehicle_id", exact_mean("temp_sum", "temp_n").alias("avg_out_temp")
    )


def vehicle_energy_proxy(telemetry: DataFrame, bucket_ms: int | None = DEFAULT_BUCKET_MS) -> DataFrame:
    return _vehicle_totals(telemetry, bucket_ms).select(
        "vehicle_id", F.when(F.col("maf_n") > 0, round_half_up(F.col("maf_sum"))).alias("total_energy_proxy")
    )


def approx_vehicle_trip_counts(
    telemetry: DataFrame, rsd: float = 0.01, bucket_ms: int | None = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Estimated distinct trips per vehicle with HyperLogLog++ sketches.

    For fleets where exact distinct counting per vehicle is too costly, each task
    keeps one small sketch per vehicle and sketches merge in the shuffle.  With
    the default relative standard deviation of 1 %, estimates stay within 5 %
    (and within 2 for small counts, which HyperLogLog++ counts exactly).  The set
    of vehicles is exact; a vehicle with no keyed trip gets exactly 0.
    """
    flagged = flagged_steps(telemetry, SAMPLE_ORDER, bucket_ms=bucket_ms)
    return flagged.groupBy("vehicle_id").agg(
        F.approx_count_distinct("trip_id", rsd).cast("bigint").alias("approx_trips")
    )
