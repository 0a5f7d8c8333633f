"""From raw samples to kept, flagged steps.

Order of the cleaning matters and is kept as the profile job defines it:
incomplete samples go first, then each sample is paired with its predecessor in
its (vehicle, trip), then steps with an unusable time difference are dropped.  A
sample dropped for its gap still served as the predecessor of the next one.

Predecessor search without hot groups
-------------------------------------
A plain window partitioned by (vehicle, trip) puts a whole group in one task, and
one group can be huge: every sample of a vehicle whose trip key is missing, or
every sample with no vehicle key.  Two searches avoid this.

``near_steps`` serves everything that only needs usable steps.  Of the samples that
share a timestamp only the first can be kept, and only the last precedes the next
one, so they are first reduced to one row per timestamp.  These rows are cut into
time buckets.  A row close enough to the end of its bucket to precede a usable step
in the next one is sent there too.  A task then sorts at most one row per
millisecond of a bucket, and the telemetry is read once.

``previous_sample`` pairs every sample, however far apart.  It counts exact copies
first, and carries each bucket's last sample into the next non-empty bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from drivescope.functions import kinematics as K
from drivescope.functions.numeric import nan_to_null
from drivescope.schemas import ACCEL_THRESHOLD_MPS2, DEFAULT_BUCKET_MS, MAX_GAP_S, TELEMETRY_COLUMNS

KEYS = ["vehicle_id", "trip_id"]
# Tie-breakers for samples of one trip that share a timestamp.  A sample
# delivered twice sorts its first delivery first, so a later delivery is only
# ever a 0 s step after it and changes nothing.
SAMPLE_ORDER = ("sample_id", "received_at")
READING_ORDER = ("speed_kmh", "out_temp_c", "maf_gps")


def clean_readings(telemetry: DataFrame) -> DataFrame:
    """Turn NaN readings into NULL."""
    return telemetry.withColumns({c: nan_to_null(c) for c in ("speed_kmh", "out_temp_c", "maf_gps")})


def complete_samples(
    telemetry: DataFrame, columns: Sequence[str] = TELEMETRY_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Samples that have both a speed and a timestamp; NaN readings become NULL.

    Copies stay as they are: the later steps see them as repeats of a timestamp.
    ``keep`` names extra columns to carry along when present (tie-breakers).
    """
    wanted = list(columns) + [c for c in keep if c not in columns]
    cols = [c for c in wanted if c in telemetry.columns]
    return clean_readings(telemetry.select(*cols)).where(
        F.col("speed_kmh").isNotNull() & F.col("ts_ms").isNotNull()
    )


def time_bucket(bucket_ms: int, ts: str = "ts_ms"):
    """Exact integer bucket number of a millisecond timestamp."""
    return F.expr(f"({ts} - pmod({ts}, {int(bucket_ms)})) div {int(bucket_ms)}")


def previous_sample(
    samples: DataFrame, order: Sequence[str] = SAMPLE_ORDER, bucket_ms: int | None = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Add prev_ts_ms and prev_speed_kmh: the sample just before in its (vehicle, trip).

    Samples are ordered by ts_ms, then by ``order`` (ascending, NULL first); NULL
    keys form a group of their own.  The first sample of a group gets NULLs.
    ``samples`` must already be complete (see complete_samples).  With
    ``bucket_ms=None`` a plain window per (vehicle, trip) is used.
    """
    order = [c for c in order if c in samples.columns]
    if bucket_ms is None:
        return _with_previous(samples, Window.partitionBy(*KEYS).orderBy("ts_ms", *order))

    body = samples.groupBy(*samples.columns).agg(F.count(F.lit(1)).alias("_copies"))
    body = body.withColumn("_bucket", time_bucket(bucket_ms))
    readings = ["ts_ms", *order, *[c for c in ("speed_kmh",) if c not in order]]
    last = body.groupBy(*KEYS, "_bucket").agg(F.max(F.struct(*readings)).alias("_last"))
    following = F.lead("_bucket").over(Window.partitionBy(*KEYS).orderBy("_bucket"))
    carried = last.select(*KEYS, following.alias("_bucket"), "_last.*").where("_bucket is not null")
    in_bucket = Window.partitionBy(*KEYS, "_bucket").orderBy("ts_ms", *order)
    paired = _with_previous(body.unionByName(carried, allowMissingColumns=True), in_bucket)
    # A further copy comes right after its twin.
    first = F.col("_copy") == 1
    return (
        paired.where("_copies is not null")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
        .select(
            *samples.columns,
            F.when(first, F.col("prev_ts_ms")).otherwise(F.col("ts_ms")).alias("prev_ts_ms"),
            F.when(first, F.col("prev_speed_kmh")).otherwise(F.col("speed_kmh")).alias("prev_speed_kmh"),
        )
    )


def _with_previous(rows: DataFrame, window: WindowSpec, speed: str = "speed_kmh") -> DataFrame:
    return rows.withColumns({"prev_ts_ms": F.lag("ts_ms").over(window), "prev_speed_kmh": F.lag(speed).over(window)})


def near_steps(
    samples: DataFrame,
    order: Sequence[str] = SAMPLE_ORDER,
    max_gap_s: float = MAX_GAP_S,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """The first sample of each timestamp of a (vehicle, trip), with its predecessor.

    prev_ts_ms and prev_speed_kmh are those of previous_sample where the predecessor
    is less than ``max_gap_s`` away.  Beyond that they are NULL or still too far away,
    so the step is not usable in either case.  ``_samples`` counts the samples that
    share the timestamp.  ``samples`` must already be complete.  ``keys`` tell trips apart.
    """
    order = [c for c in order if c in samples.columns]
    others = [c for c in samples.columns if c not in (*keys, "ts_ms", *order)]
    times = samples.groupBy(*keys, "ts_ms").agg(
        F.min(F.struct(*order, *others)).alias("_first"),
        F.max(F.struct(*order, F.col("speed_kmh").alias("_speed")))["_speed"].alias("_last_speed"),
        F.count(F.lit(1)).alias("_samples"),
    )
    reach = F.expr(f"(pmod(ts_ms, {int(bucket_ms)}) + {math.ceil(max_gap_s * 1000)}) div {int(bucket_ms)}")
    own = F.col("_ahead") == 0
    dealt = times.withColumn("_ahead", F.explode(F.sequence(F.lit(0).cast("bigint"), reach))).select(
        *keys,
        "ts_ms",
        "_last_speed",
        (time_bucket(bucket_ms) + F.col("_ahead")).alias("_part"),
        F.when(own, F.col("_first")).alias("_first"),
        F.when(own, F.col("_samples")).alias("_samples"),
    )
    in_part = Window.partitionBy(*keys, "_part").orderBy("ts_ms")
    paired = _with_previous(dealt, in_part, "_last_speed").where("_samples is not null")
    columns = [F.col(c) if c in (*keys, "ts_ms") else F.col(f"_first.{c}") for c in samples.columns]
    return paired.select(*columns, "prev_ts_ms", "prev_speed_kmh", "_samples")


def step_deltas(steps: DataFrame) -> DataFrame:
    """Add delta_t_sec and delta_v_mps; NULL on the first sample of a group."""
    return steps.withColumns({"delta_t_sec": K.delta_t_sec(), "delta_v_mps": K.delta_v_mps()})


def kept_steps(steps: DataFrame, max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """Steps with 0 < delta_t_sec < max_gap_s."""
    return steps.where(K.usable_step("delta_t_sec", max_gap_s))


def step_acceleration(steps: DataFrame) -> DataFrame:
    return steps.withColumn("accel_mps2", K.acceleration())


def flag_rapid_accel(steps: DataFrame, threshold: float = ACCEL_THRESHOLD_MPS2) -> DataFrame:
    return steps.withColumn("is_rapid_accel", K.is_rapid_accel("accel_mps2", threshold))


def flag_harsh_brake(steps: DataFrame, threshold: float = ACCEL_THRESHOLD_MPS2) -> DataFrame:
    return steps.withColumn("is_harsh_brake", K.is_harsh_brake("accel_mps2", threshold))


def flagged_steps(
    telemetry: DataFrame,
    order: Sequence[str] = SAMPLE_ORDER,
    threshold: float = ACCEL_THRESHOLD_MPS2,
    max_gap_s: float = MAX_GAP_S,
    bucket_ms: int | None = DEFAULT_BUCKET_MS,
    complete: bool = False,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """The whole step chain: complete samples, predecessor, deltas, kept steps,
    acceleration and both flags.  ``complete=True`` skips the completeness filter
    for input that already passed it, ``bucket_ms=None`` uses one plain window per trip."""
    samples = telemetry if complete else complete_samples(telemetry, TELEMETRY_COLUMNS, keep=order)
    if bucket_ms is None:
        steps = step_deltas(previous_sample(samples, order, bucket_ms))
    else:
        steps = step_deltas(near_steps(samples, order, max_gap_s, bucket_ms, keys).drop("_samples"))
    kept = step_acceleration(kept_steps(steps, max_gap_s))
    return flag_harsh_brake(flag_rapid_accel(kept, threshold), threshold)


def driving_event_steps(
    telemetry: DataFrame,
    order: Sequence[str] = SAMPLE_ORDER,
    threshold: float = ACCEL_THRESHOLD_MPS2,
    bucket_ms: int | None = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """The event log: every kept step flagged as rapid acceleration or harsh braking."""
    steps = flagged_steps(telemetry, order, threshold, bucket_ms=bucket_ms)
    return event_rows(steps)


def event_type() -> Column:
    """The kind of event that a flagged step is; NULL for other steps."""
    return (
        F.when(F.col("is_rapid_accel") == 1, F.lit("rapid_accel"))
        .when(F.col("is_harsh_brake") == 1, F.lit("harsh_brake"))
    )


def event_rows(flagged: DataFrame) -> DataFrame:
    return (
        flagged.withColumn("event_type", event_type())
        .where(F.col("event_type").isNotNull())
        .select(
            "sample_id", "vehicle_id", "trip_id", "ts_ms", "speed_kmh", "delta_t_sec", "accel_mps2", "event_type"
        )
    )


def step_drop_reasons(
    telemetry: DataFrame,
    order: Sequence[str] = SAMPLE_ORDER,
    max_gap_s: float = MAX_GAP_S,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Count every sample as kept or by the reason the profile job drops it."""
    samples = complete_samples(telemetry, TELEMETRY_COLUMNS, keep=order)
    steps = step_deltas(near_steps(samples, order, max_gap_s, bucket_ms))
    trips = steps.groupBy(*KEYS).agg(
        F.count_if(K.usable_step("delta_t_sec", max_gap_s)).alias("kept"),
        F.count(F.lit(1)).alias("times"),
        F.sum("_samples").alias("samples"),
    )
    totals = trips.agg(
        F.count(F.lit(1)).alias("first_in_trip"),
        F.sum(F.col("samples") - F.col("times")).alias("equal_timestamp"),
        F.sum(F.col("times") - F.col("kept") - 1).alias("long_gap"),
        F.sum("kept").alias("kept"),
    )
    unusable = F.col("speed_kmh").isNull() | F.isnan("speed_kmh") | F.col("ts_ms").isNull()
    incomplete = telemetry.agg(F.count_if(unusable).alias("incomplete"))
    return _as_rows(incomplete).union(_as_rows(totals))


def _as_rows(counts: DataFrame) -> DataFrame:
    """The columns of a one-row table as rows of ``reason, samples``."""
    pairs = [F.struct(F.lit(c).alias("reason"), F.coalesce(c, F.lit(0)).cast("bigint").alias("samples")) for c in counts.columns]
    return counts.select(F.inline(F.array(*pairs)))


def deduplicate_telemetry(telemetry: DataFrame) -> DataFrame:
    """One row per sample_id: the first received delivery, every column as stored.

    Deliveries of a sample with equal received_at must be copies, as each column is
    taken on its own.  That keeps the aggregation hash-based and combinable before the
    shuffle, so a sample delivered many times never gathers in one task.
    """
    others = [c for c in telemetry.columns if c not in ("sample_id", "received_at")]
    return (
        telemetry.groupBy("sample_id")
        .agg(*[F.min_by(c, "received_at").alias(c) for c in others], F.min("received_at").alias("received_at"))
        .select(*telemetry.columns)
    )
