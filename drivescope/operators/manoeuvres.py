"""Whole manoeuvres from flagged samples, and what they say about a vehicle's risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivescope.functions.numeric import safe_divide
from drivescope.operators.steps import KEYS, time_bucket
from drivescope.schemas import DEFAULT_BUCKET_MS


def driving_manoeuvres(flagged: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per longest run of successive kept samples of a trip with the same flag.

    ``flagged`` holds the kept steps of ``flagged_steps``.  A manoeuvre starts at the
    predecessor of its first sample and ends with its last one.  Runs are first formed
    within time buckets; then only the first and last run of each bucket are joined
    across their edges.  So samples without a vehicle or trip don't gather in one task.
    """
    events = flagged.where("is_rapid_accel = 1 or is_harsh_brake = 1").select(
        *KEYS,
        time_bucket(bucket_ms).alias("_part"),
        F.when(F.col("is_rapid_accel") == 1, "rapid_accel").otherwise("harsh_brake").alias("event_type"),
        F.col("prev_ts_ms").alias("start_ts_ms"),
        F.col("ts_ms").alias("end_ts_ms"),
        F.col("prev_speed_kmh").alias("start_speed_kmh"),
        F.col("speed_kmh").alias("end_speed_kmh"),
        F.lit(1).cast("bigint").alias("samples"),
        F.col("accel_mps2").alias("peak_accel_mps2"),
    )
    part = Window.partitionBy(*KEYS, "_part")
    inside = (F.col("_run") > 1) & (F.col("_run") < F.max("_run").over(part))
    runs = _joined(events).withColumn("_part", F.when(inside, F.col("_part")))
    return _joined(runs.drop("_run")).drop("_part", "_run")


def _joined(pieces: DataFrame) -> DataFrame:
    """Join pieces of one ``_part`` of a trip where one starts as the one before ends, with the same flag."""
    in_order = Window.partitionBy(*KEYS, "_part").orderBy("start_ts_ms")
    before = lambda column: F.lag(column).over(in_order)
    goes_on = (before("end_ts_ms") == F.col("start_ts_ms")) & (before("event_type") == F.col("event_type"))
    numbered = pieces.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*KEYS, "_part", "_run", "event_type").agg(
        F.min("start_ts_ms").alias("start_ts_ms"),
        F.max("end_ts_ms").alias("end_ts_ms"),
        F.min_by("start_speed_kmh", "start_ts_ms").alias("start_speed_kmh"),
        F.max_by("end_speed_kmh", "end_ts_ms").alias("end_speed_kmh"),
        F.sum("samples").alias("samples"),
        F.max_by("peak_accel_mps2", F.abs("peak_accel_mps2")).alias("peak_accel_mps2"),
    )


def manoeuvres_and_distance(flagged: DataFrame) -> DataFrame:
    """Kilometres driven and manoeuvres of each type, per vehicle with a key."""
    keyed = flagged.where("vehicle_id is not null")
    driven = keyed.groupBy("vehicle_id").agg(F.sum(F.col("speed_kmh") * F.col("delta_t_sec") / F.lit(3600.0)).alias("distance_km"))
    counted = driving_manoeuvres(keyed).groupBy("vehicle_id").agg(
        F.count_if(F.col("event_type") == "rapid_accel").alias("rapid_accels"),
        F.count_if(F.col("event_type") == "harsh_brake").alias("harsh_brakes"),
    )
    return driven.join(counted, "vehicle_id", "left").fillna(0, ["rapid_accels", "harsh_brakes"])


def relative_risk(vehicles: DataFrame) -> DataFrame:
    """Manoeuvres per 100 km of each vehicle, against the fleet's and by rank.

    ``vehicles`` has the rows of ``manoeuvres_and_distance``, best stored, as it is read
    three times.  A vehicle that covered no distance has no figures and counts in none.
    """
    manoeuvres = F.col("rapid_accels") + F.col("harsh_brakes")
    rate = F.when(F.col("distance_km") > 0, manoeuvres / F.col("distance_km"))
    driven = vehicles.where("distance_km > 0")
    fleet = driven.select(safe_divide(F.sum(manoeuvres), F.sum("distance_km"))).scalar()
    rated = vehicles.withColumns({"per_100km": F.round(rate * 100, 2), "relative_risk": safe_divide(rate, fleet)})
    return rated.join(_share_below(rated, "per_100km"), "per_100km", "left").select(
        "vehicle_id", "distance_km", "rapid_accels", "harsh_brakes", "per_100km", "relative_risk", "lower_pct"
    )


def _share_below(rows: DataFrame, value: str) -> DataFrame:
    """For each distinct value, the percentage of rows with a smaller one.

    Values are counted first, then added up within whole numbers and over these."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_whole", F.floor(value))
    earlier = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wholes = counts.groupBy("_whole").agg(F.sum("_n").alias("_n")).select("_whole", earlier(Window.orderBy("_whole")).alias("_below"))
    within = counts.withColumn("_within", earlier(Window.partitionBy("_whole").orderBy(value)))
    total = rows.select(F.count(value)).scalar()
    return within.join(wholes, "_whole").select(value, ((F.col("_below") + F.col("_within")) * 100.0 / total).alias("lower_pct"))
