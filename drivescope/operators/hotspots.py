"""Where vehicles accelerate or brake hard: events by map cell beside the traffic there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescope.operators.steps import SAMPLE_ORDER, complete_samples, flagged_steps
from drivescope.schemas import TELEMETRY_COLUMNS

CELLS_PER_DEGREE = 100


def driving_event_hotspots(telemetry: DataFrame) -> DataFrame:
    """Kept samples, vehicles and events for each cell of a hundredth of a degree.

    Samples without a position, or with one that is not on the map, share a row with NULL
    cells.  A busy cell is first reduced to one row per vehicle, and before that within each
    task, so it never gathers in one place.
    """
    samples = complete_samples(telemetry, TELEMETRY_COLUMNS, keep=[*SAMPLE_ORDER, "latitude", "longitude"])
    # NaN is larger than any number, so it is not on the map either.
    on_map = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    cell = lambda degrees: F.when(on_map, F.floor(F.col(degrees) * F.lit(float(CELLS_PER_DEGREE)))).cast("int")
    steps = flagged_steps(samples, complete=True).withColumns({"lat_cell": cell("latitude"), "lon_cell": cell("longitude")})
    events = {"rapid_accel_count": "is_rapid_accel", "harsh_brake_count": "is_harsh_brake"}
    by_vehicle = steps.groupBy("lat_cell", "lon_cell", "vehicle_id").agg(
        F.count(F.lit(1)).alias("samples"), *[F.sum(flag).alias(name) for name, flag in events.items()]
    )
    cells = by_vehicle.groupBy("lat_cell", "lon_cell").agg(
        F.sum("samples").alias("samples"), F.count("vehicle_id").alias("vehicles"), *[F.sum(name).alias(name) for name in events]
    )
    share = (F.col("rapid_accel_count") + F.col("harsh_brake_count")) / F.col("samples") * F.lit(1000.0)
    return cells.withColumn("events_per_1000", share)
