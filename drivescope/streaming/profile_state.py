"""Incremental vehicle profiles: fold new samples into stored state, late ones too.

A late sample can change which samples of its trip are kept, so profiles cannot
simply be added up batch by batch.  The state keeps partial totals per *unit*,
one (vehicle, trip, time bucket) as in the batch predecessor search, and only
units whose result can change are recomputed:

* the units that received samples (N),
* the next non-empty unit of each, whose first sample may get a new predecessor,
* (read only) the unit before each of those, to supply that predecessor.

Recomputing a unit reads the stored samples of at most three buckets of one
(vehicle, trip), so the work of a batch follows the size of the batch and the
bucket length, never the length of a trip's history.  The affected vehicles'
profiles are then re-added from their unit totals (exact decimals, so the
result equals the batch job for any split into batches).

State layout under ``state_dir``:

* ``samples/batch=<id>/_day=<d>/`` complete samples received by each batch,
* ``units/_day=<d>/`` and ``events/_day=<d>/`` live tables, partitioned by day of
  bucket; a batch rewrites only the days it touches,
* ``profiles/batch=<id>/`` the profiles that each batch changed,
* ``work/batch=<id>/`` what the batch staged (new day partitions),
* ``log/<id>@<name>.json`` the commit record of each batch (rows consumed,
  received_at range), written last.  Stream batches are named by their source and
  number; a name that has a record is skipped, so replays change nothing.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivescope.functions.matching import join_on, rows_with
from drivescope.operators.profiles import COUNT_PARTS, SUM_PARTS, finish_profiles, merge_partials, step_partials
from drivescope.operators.steps import (
    KEYS,
    SAMPLE_ORDER,
    complete_samples,
    event_type,
    flagged_steps,
    time_bucket,
)
from drivescope.schemas import DEFAULT_BUCKET_MS, PROFILE_COLUMNS, PROFILE_SCHEMA, TELEMETRY_COLUMNS
from drivescope.session import list_names, path_exists, read_text, write_text

UNIT = [*KEYS, "_bucket"]
# What an event tells besides its unit, time and type.
EVENT_VALUES = ["sample_id", "speed_kmh", "delta_t_sec", "accel_mps2"]


class ProfileState:
    """Vehicle profiles kept current from batches of telemetry rows."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        order: Sequence[str] = SAMPLE_ORDER,
        bucket_ms: int = DEFAULT_BUCKET_MS,
        with_events: bool = False,
    ):
        self.spark = spark
        self.dir = state_dir
        self.order = list(order)
        self.bucket_ms = bucket_ms
        self.with_events = with_events
        base = [c for c in TELEMETRY_COLUMNS if c != "sample_id" or "sample_id" in self.order]
        self.columns = base + [c for c in self.order if c not in base]

    # ------------------------------------------------------------ storage

    def _path(self, *parts: str) -> str:
        return os.path.join(self.dir, *parts)

    def committed(self) -> list[int]:
        names = list_names(self.spark, self._path("log"))
        return sorted(int(n.split("@")[0]) for n in names if n.endswith(".json"))

    def _names(self) -> set[str]:
        return {n.split("@")[1][:-5] for n in list_names(self.spark, self._path("log")) if n.endswith(".json")}

    def consumed_to(self) -> str | None:
        """The latest received_at that a committed batch of rows had, as text."""
        found = [n for n in list_names(self.spark, self._path("log")) if n.endswith(".json")]
        records = (json.loads(read_text(self.spark, self._path("log", n))) for n in found)
        return max((r["received_to"] for r in records if r.get("received_to")), default=None)

    def _latest(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def _read_live(self, name: str, schema: str) -> DataFrame:
        path = self._path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def profiles(self) -> DataFrame:
        """One row per vehicle: its profile from the last batch that changed it."""
        latest = self._latest()
        if latest is None:
            return self.spark.createDataFrame([], PROFILE_SCHEMA)
        with_batch = T.StructType([*PROFILE_SCHEMA.fields, T.StructField("batch", T.LongType())])
        written = self.spark.read.schema(with_batch).parquet(self._path("profiles")).where(F.col("batch") <= latest)
        last = F.max_by(F.struct(*PROFILE_COLUMNS[1:]), "batch").alias("last")
        return written.groupBy("vehicle_id").agg(last).select("vehicle_id", "last.*")

    def events(self) -> DataFrame:
        return self._read_live("events", self._event_schema()).where("event_type is not null").drop("_day")

    def _event_schema(self):
        return (
            "sample_id bigint, vehicle_id bigint, trip_id bigint, ts_ms bigint, speed_kmh double, "
            "delta_t_sec double, accel_mps2 double, event_type string, _bucket bigint, _day bigint"
        )

    def _unit_schema(self):
        counts = ", ".join(f"{c} bigint" for c in COUNT_PARTS)
        sums = ", ".join(f"{c} decimal(38,10)" for c in SUM_PARTS)
        return f"vehicle_id bigint, trip_id bigint, _bucket bigint, {counts}, {sums}, _day bigint"

    def _day(self, bucket):
        per_day = max(1, 86_400_000 // self.bucket_ms)
        return F.floor(bucket / F.lit(per_day)).cast("bigint")

    def _materialize(self, df: DataFrame, batch_id: int, name: str, schema=None) -> DataFrame:
        path = self._path("work", f"batch={batch_id}", name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(schema or df.schema).parquet(path)

    def _publish(self, batch_id: int, name: str, schema: str) -> None:
        """Replace the day partitions staged by this batch in the live table.

        Only the days the batch touched are rewritten (dynamic partition
        overwrite), so the cost follows the batch, not the table.  Staged files
        stay until the batch commits, so a replay can publish them again.
        """
        staged = self._path("work", f"batch={batch_id}", name)
        (
            self.spark.read.schema(schema)
            .parquet(staged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_day")
            .parquet(self._path(name))
        )

    # ------------------------------------------------------------ refresh

    def apply(self, rows: DataFrame, batch_id: int | None = None, source: str = "") -> bool:
        """Fold one batch of telemetry rows into the state; False if it already ran.

        A stream's batches are known by ``source``, such as its checkpoint folder, and
        their number there; a batch without a number is always new.  It stages the new
        content of every day partition it changes, marks the stage complete, publishes
        the staged days into the live unit and event tables, and finally writes its
        commit record.  A batch that stopped after staging is finished by the next call.
        """
        self.finish()
        done = self.committed()
        number = done[-1] + 1 if done else 0
        name = f"{md5(source.encode()).hexdigest()[:12]}-{batch_id}" if batch_id is not None else f"batch-{number}"
        if name in self._names():
            return False
        record = {"batch": number, "name": name, "rows": F.count(F.lit(1))}
        if "received_at" in rows.columns:
            record["received_from"] = F.min("received_at").cast("string")
            record["received_to"] = F.max("received_at").cast("string")
        measured = {k: v.alias(k) for k, v in record.items() if k not in ("batch", "name")}
        record |= rows.agg(*measured.values()).first().asDict()
        self._stage(rows, number)
        write_text(self.spark, self._staged_mark(number), json.dumps(record))
        self.finish()
        return True

    def _staged_mark(self, number: int) -> str:
        return self._path("work", f"batch={number}", "_STAGED")

    def finish(self) -> None:
        """Publish and commit a batch that was staged but not committed, if there is one."""
        done = self.committed()
        number = done[-1] + 1 if done else 0
        if not path_exists(self.spark, self._staged_mark(number)):
            return
        record = read_text(self.spark, self._staged_mark(number))
        self._publish(number, "units", self._unit_schema())
        if self.with_events:
            self._publish(number, "events", self._event_schema())
        write_text(self.spark, self._path("log", f"{number}@{json.loads(record)['name']}.json"), record)

    def _stage(self, rows: DataFrame, batch_id: int) -> None:
        new = complete_samples(rows, self.columns).withColumn("_bucket", time_bucket(self.bucket_ms))
        new = new.withColumn("_day", self._day(F.col("_bucket")))
        schema = new.schema
        new.write.mode("overwrite").partitionBy("_day").parquet(self._path("samples", f"batch={batch_id}"))
        new = self.spark.read.schema(schema).parquet(self._path("samples", f"batch={batch_id}")).drop("_day")

        units_live = self._read_live("units", self._unit_schema())
        fresh_units = new.select(*UNIT).distinct().withColumn("_new", F.lit(True))
        known = rows_with(units_live.select(*UNIT), fresh_units, KEYS).withColumn("_new", F.lit(False))
        units = known.unionByName(fresh_units).groupBy(*UNIT).agg(F.max("_new").alias("_new"))
        by_group = Window.partitionBy(*KEYS).orderBy("_bucket")
        units = units.withColumn("_affected", F.col("_new") | F.coalesce(F.lag("_new").over(by_group), F.lit(False)))
        units = units.withColumn(
            "_needed", F.col("_affected") | F.coalesce(F.lead("_affected").over(by_group), F.lit(False))
        )
        units = units.withColumn("_day", self._day(F.col("_bucket")))
        # Small tables (one row per unit) are written once and read back, so the
        # later steps neither recompute them nor depend on their lineage.
        units = self._materialize(units, batch_id, "unit_flags")
        affected = units.where("_affected").select(*UNIT, "_day")
        needed = units.where("_needed").select(*UNIT, "_day")
        # Days whose partitions change; one number per day, so the list is small.
        days = [r[0] for r in affected.select("_day").distinct().collect()]

        # Every new sample is in a needed unit.  Of earlier batches only few are, so only these are looked up.
        # The store is partitioned by day of bucket; only days with a needed unit are read.
        needed_days = [r[0] for r in needed.select("_day").distinct().collect()]
        with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        stored = self.spark.read.schema(with_batch).parquet(self._path("samples"))
        earlier = stored.where((F.col("batch") != batch_id) & F.col("_day").isin(needed_days)).drop("batch")
        samples = new.drop("_bucket").unionByName(rows_with(earlier, needed, [*UNIT, "_day"]).drop("_bucket", "_day"))
        flagged = flagged_steps(samples, self.order, bucket_ms=self.bucket_ms, complete=True).withColumn(
            "_bucket", time_bucket(self.bucket_ms)
        )
        if self.with_events:
            # One pass gives totals and events: each event is a group of its own, beside the other steps of its unit.
            flagged = flagged.withColumn("event_type", event_type())
            event_ts = F.when(F.col("event_type").isNotNull(), F.col("ts_ms"))
            values = [F.max(c).alias(c) for c in EVENT_VALUES]
            found = step_partials(flagged.withColumn("_event_ts", event_ts), [*UNIT, "event_type", "_event_ts"], values)
            found = self._materialize(rows_with(found, affected, UNIT), batch_id, "flagged")
            parts = merge_partials(found, UNIT, trips=False)
        else:
            parts = step_partials(flagged, UNIT)
        zero = {c: F.lit(0).cast("bigint") for c in COUNT_PARTS}
        recomputed = (
            join_on(affected, parts, UNIT, "left")
            .select(*UNIT, *[F.coalesce(c, zero[c]).alias(c) for c in COUNT_PARTS], *SUM_PARTS, "_day")
        )
        touched = F.col("_day").isin(days)
        staged_units = rows_with(units_live.where(touched), affected, UNIT, "left_anti").unionByName(recomputed)
        staged_units = self._materialize(staged_units, batch_id, "units", self._unit_schema())

        # Profiles of the affected vehicles from the units as they will be published.
        units_after = units_live.where(~touched).unionByName(staged_units)
        vehicles = affected.select("vehicle_id").distinct()
        trips = merge_partials(rows_with(units_after, vehicles, ["vehicle_id"]), KEYS, trips=False)
        fresh = finish_profiles(merge_partials(trips, ["vehicle_id"])).select(*PROFILE_COLUMNS)
        fresh.write.mode("overwrite").parquet(self._path("profiles", f"batch={batch_id}"))

        if self.with_events:
            ev = found.where("event_type is not null").withColumnRenamed("_event_ts", "ts_ms")
            ev = ev.withColumn("_day", self._day(F.col("_bucket")))
            events_live = self._read_live("events", self._event_schema())
            old = rows_with(events_live.where(touched & F.col("event_type").isNotNull()), affected, UNIT, "left_anti")
            # A day whose last event is gone still needs a row, or publishing would leave it as it was.
            empty = affected.select("_day").distinct()
            staged = old.unionByName(ev.select(*old.columns)).unionByName(empty, allowMissingColumns=True)
            self._materialize(staged, batch_id, "events", self._event_schema())


def incremental_profiles(
    spark: SparkSession,
    telemetry: DataFrame,
    state_dir: str,
    cuts: Sequence,
    order: Sequence[str] = SAMPLE_ORDER,
) -> DataFrame:
    """Bring the state up to date with ``telemetry`` and return the profiles.

    One batch runs for each interval of received_at between consecutive ``cuts``, from
    the last received_at that an earlier refresh has consumed.  Rows of that very
    time are read again, because more of them may have come since; a sample that
    comes twice changes no profile.
    """
    state = ProfileState(spark, state_dir, order)
    state.finish()
    received = F.col("received_at")
    kind = telemetry.schema["received_at"].dataType
    last = state.consumed_to()
    bounds = [F.lit(c).cast(kind) for c in cuts]
    if last is not None:
        start = F.lit(last).cast(kind)
        later = spark.range(1).select(*[(b > start).alias(str(i)) for i, b in enumerate(bounds)]).first() if bounds else []
        bounds = [start, *[b for b, after in zip(bounds, later) if after]]
    else:
        bounds = [None, *bounds]
    for lo, hi in zip(bounds, [*bounds[1:], None]):
        rows = telemetry if lo is None else telemetry.where(received >= lo)
        state.apply(rows if hi is None else rows.where(received < hi))
    return state.profiles()


def daily_cuts(telemetry: DataFrame) -> list:
    """Midnights between the first and last received_at: one batch per day."""
    span = telemetry.agg(
        F.date_trunc("day", F.min("received_at")).alias("a"), F.max("received_at").alias("b")
    ).first()
    if span["a"] is None:
        return []
    import datetime as dt

    out, t = [], span["a"] + dt.timedelta(days=1)
    while t <= span["b"]:
        out.append(t)
        t += dt.timedelta(days=1)
    return out
