"""Load checks on raw telemetry before profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def telemetry_load_audit(telemetry: DataFrame) -> DataFrame:
    """Per vehicle (NULL as its own): rows, repeated deliveries, incomplete samples,
    NaN speeds, unkeyed trips and the arrival time span.

    ``all_trips_null`` marks vehicles whose per-trip rates cannot be formed, so
    they can be reported before the profile job divides by their trips.  The
    distinct sample count is a two-level aggregation (vehicle and sample first),
    so a vehicle holding a large share of the rows is combined map-side.
    """
    speed = F.col("speed_kmh")
    nan_speed = F.isnan(speed) & speed.isNotNull()
    incomplete = speed.isNull() | nan_speed | F.col("ts_ms").isNull()
    per_sample = telemetry.groupBy("vehicle_id", "sample_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(incomplete, 1)).alias("inc"),
        F.count(F.when(nan_speed, 1)).alias("nan"),
        F.count(F.when(F.col("trip_id").isNull(), 1)).alias("null_trip"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    per_vehicle = per_sample.groupBy("vehicle_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_samples"),
        F.sum("inc").cast("bigint").alias("incomplete_rows"),
        F.sum("nan").cast("bigint").alias("nan_speed_rows"),
        F.sum("null_trip").cast("bigint").alias("null_trip_rows"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )
    return per_vehicle.select(
        "vehicle_id",
        "rows",
        "distinct_samples",
        (F.col("rows") - F.col("distinct_samples")).alias("repeated_rows"),
        "incomplete_rows",
        "nan_speed_rows",
        "null_trip_rows",
        (F.col("null_trip_rows") == F.col("rows")).alias("all_trips_null"),
        "first_received",
        "last_received",
    )
