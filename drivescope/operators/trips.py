"""Operators by trip: profiles, distance driven, and the range that a trip's conditions leave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescope.functions.matching import join_on
from drivescope.functions.numeric import exact_mean, nan_to_null, round_half_up, safe_divide
from drivescope.operators.profiles import step_partials
from drivescope.operators.scenarios import kwh_per_100km
from drivescope.operators.steps import KEYS, flagged_steps
from drivescope.schemas import BASE_KWH_PER_100KM


def trip_profiles(telemetry: DataFrame) -> DataFrame:
    """One profile per (vehicle, trip) with a kept step.

    NULL is a key like any other, so a vehicle's samples without a trip share one row.  Means
    and the energy proxy take the readings that are there, rounded half up to two decimals.
    """
    times = [F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")]
    trips = step_partials(flagged_steps(telemetry), KEYS, more=times)
    return trips.select(
        *KEYS,
        F.col("kept_n").alias("kept_samples"),
        "first_ts_ms",
        "last_ts_ms",
        exact_mean("speed_sum", "kept_n").alias("avg_speed_kmh"),
        F.col("rapid_n").alias("rapid_accel_count"),
        F.col("harsh_n").alias("harsh_brake_count"),
        exact_mean("temp_sum", "temp_n").alias("avg_out_temp"),
        F.when(F.col("maf_n") > 0, round_half_up(F.col("maf_sum"))).alias("energy_proxy"),
    )


def trip_range(trips: DataFrame, stored_profiles: DataFrame) -> DataFrame:
    """The share of the range at base consumption that each trip's conditions leave.

    Speed and temperature are the trip's own; the habit is the vehicle's stored rate of rapid
    accelerations.  Trips without a habit, or with another input missing, stay with a NULL factor.
    """
    habits = stored_profiles.select("vehicle_id", "rapid_accel_per_trip").dropDuplicates(["vehicle_id"])
    conditions = {c: nan_to_null(c) for c in ("avg_speed_kmh", "avg_out_temp", "rapid_accel_per_trip")}
    joined = trips.join(habits, "vehicle_id", "left").withColumns(conditions).withColumn("kwh_per_100km", kwh_per_100km())
    return joined.select(*KEYS, *conditions, "kwh_per_100km", safe_divide(F.lit(BASE_KWH_PER_100KM), "kwh_per_100km").alias("range_factor"))


def distance_and_air() -> list:
    """Sums over kept steps: kilometres, grams of air, and the kilometres with an air reading.

    A sample's readings hold for the whole step that ends with it.
    """
    km = F.col("speed_kmh") * F.col("delta_t_sec") / F.lit(3600.0)
    return [
        F.sum(km).alias("distance_km"),
        F.sum(F.col("maf_gps") * F.col("delta_t_sec")).alias("air_g"),
        F.sum(F.when(F.col("maf_gps").isNotNull(), km)).alias("air_km"),
    ]


def style_energy_per_km(styled: DataFrame, trips: DataFrame) -> DataFrame:
    """Air flow per kilometre by driving style.

    ``styled`` has every vehicle's style, ``trips`` the sums of ``distance_and_air`` by trip.
    Vehicles without an air-flow sensor count in ``vehicles`` and ``distance_km`` only.
    """
    sums = ["distance_km", "air_g", "air_km"]
    driven = trips.groupBy("vehicle_id").agg(*[F.sum(c).alias(c) for c in sums])
    by_style = join_on(styled.select("vehicle_id", "style"), driven, ["vehicle_id"]).groupBy("style")
    totals = by_style.agg(F.count(F.lit(1)).alias("vehicles"), *[F.sum(c).alias(c) for c in sums])
    return totals.select("style", "vehicles", "distance_km", "air_g", safe_divide("air_g", "air_km").alias("air_g_per_km"))
