"""A history of vehicle profiles: what each vehicle's profile was at the end of every day.

Uploads come late, so a day's profile is made of all samples received up to that day.  For
each unit, one (vehicle, trip, time bucket), the history works out the totals as of every day
on which samples came that matter to it, and enters the change from one such day to the next
in a ledger.  A profile is then the sum of a vehicle's entries up to a day.

New rows may belong to any day, also one that is already recorded.  The units that they touch
are worked out anew from the stored samples; their old entries are booked back and the new
ones added.  So every table only grows, each run writes folders of its own, and the result
doesn't depend on how the rows were dealt to runs.

Tables under the history's folder, each with one folder a run: ``arrivals`` (every row's sample,
time and day received), ``samples`` (complete samples), ``units`` and ``trips`` (the ledger, in
detail and by trip), ``days`` (latest sample time by vehicle and day received) and ``history``
(the profiles that a run changed).  ``log`` has a record for each finished run, written last;
what an unfinished run left is ignored and written over by the next one.
"""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivescope.functions.matching import join_on, rows_with
from drivescope.operators.profiles import COUNT_PARTS, SUM_PARTS, finish_profiles, step_partials
from drivescope.operators.steps import KEYS, complete_samples, flagged_steps, time_bucket
from drivescope.schemas import DEFAULT_BUCKET_MS, MAX_GAP_S, PROFILE_COLUMNS, PROFILE_SCHEMA, TELEMETRY_COLUMNS
from drivescope.session import list_names, path_exists, read_text, write_text

DAY_MS = 86_400_000
PARTS = [*COUNT_PARTS, *SUM_PARTS]
UNIT = [*KEYS, "bucket"]
_KEY_TYPES = "vehicle_id bigint, trip_id bigint"
_PART_TYPES = ", ".join([*[f"{c} bigint" for c in COUNT_PARTS], *[f"{c} decimal(38,10)" for c in SUM_PARTS]])
SCHEMAS = {
    "arrivals": "vehicle_id bigint, sample_id bigint, ts_ms bigint, received_day date",
    "samples": f"sample_id bigint, {_KEY_TYPES}, ts_ms bigint, speed_kmh double, out_temp_c double, maf_gps double, "
    "received_at timestamp_ntz, received_day date, sample_day bigint",
    "units": f"{_KEY_TYPES}, bucket bigint, received_day date, {_PART_TYPES}, sample_day bigint",
    "trips": f"{_KEY_TYPES}, received_day date, {_PART_TYPES}",
    "days": "vehicle_id bigint, received_day date, latest_ms bigint",
    "history": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PROFILE_SCHEMA)
    + ", received_day date, late_samples bigint",
}
#: Tables whose files are kept apart by a column that runs select by.
SPLIT_BY = {"arrivals": "received_day", "samples": "sample_day", "units": "sample_day"}


def _added(df: DataFrame, keys: list[str], sign: int = 1) -> DataFrame:
    """The sum of ledger entries by ``keys``."""
    counts = [(sign * F.sum(c)).cast("bigint").alias(c) for c in COUNT_PARTS]
    return df.groupBy(*keys).agg(*counts, *[(sign * F.sum(c)).cast("decimal(38,10)").alias(c) for c in SUM_PARTS])


class ProfileHistory:
    """Profiles by vehicle and day received, kept under ``folder``.  One run writes at a time."""

    def __init__(self, spark: SparkSession, folder: str, bucket_ms: int = DEFAULT_BUCKET_MS):
        self.spark = spark
        self.folder = folder
        self.bucket_ms = bucket_ms

    # ------------------------------------------------------------ storage

    def runs(self) -> int:
        """How many runs have finished."""
        return len([n for n in list_names(self.spark, os.path.join(self.folder, "log")) if n.endswith(".json")])

    def _record(self, run: int) -> str:
        return os.path.join(self.folder, "log", f"{run}.json")

    def _read(self, name: str, before: int) -> DataFrame:
        """A table as the runs before a number left it."""
        path = os.path.join(self.folder, name)
        schema = f"{SCHEMAS[name]}, run int"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).where(F.col("run") < before)

    def _write(self, df: DataFrame, name: str, run: int) -> DataFrame:
        path = os.path.join(self.folder, name, f"run={run}")
        columns = [c.split(" ")[0] for c in SCHEMAS[name].split(", ")]
        writer = df.select(*columns).write.mode("overwrite")
        if name in SPLIT_BY:
            writer = writer.partitionBy(SPLIT_BY[name])
        writer.parquet(path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    # ------------------------------------------------------------ results

    def table(self) -> DataFrame:
        """One row per vehicle and day on which rows of it were received, from its first profile on:
        the profile as of that day's end, and ``late_samples``, the new samples older than one
        that had come on an earlier day."""
        values = [*PROFILE_COLUMNS[1:], "late_samples"]
        latest = self._read("history", self.runs()).groupBy("vehicle_id", "received_day")
        return latest.agg(F.max_by(F.struct(*values), "run").alias("latest")).select("vehicle_id", "received_day", "latest.*")

    def received_to(self) -> str | None:
        """The latest ``received_at`` of all rows so far, as text."""
        records = (json.loads(read_text(self.spark, self._record(i))) for i in range(self.runs()))
        return max((r["received_to"] for r in records if r["received_to"]), default=None)

    # ------------------------------------------------------------ runs

    def refresh(self, telemetry: DataFrame) -> None:
        """Add what was received since the last refresh.

        Rows of the very last moment are read again, as more of them may have come; copies
        change nothing.  For rows with an earlier ``received_at`` use ``add``.
        """
        last = self.received_to()
        self.add(telemetry if last is None else telemetry.where(F.col("received_at") >= F.lit(last).cast("timestamp_ntz")))

    def add(self, rows: DataFrame) -> None:
        """Add telemetry rows of any days, in any order."""
        run = self.runs()
        rows = rows.withColumn("received_day", F.to_date("received_at"))
        arrivals = self._write(rows, "arrivals", run)
        span = arrivals.agg(F.min("received_day").alias("since"), F.count(F.lit(1)).alias("rows")).first()
        received_to = rows.agg(F.max("received_at").cast("string")).first()[0]
        if span["rows"]:
            units = self._write(self._changed_units(rows, run), "units", run)
            self._write(_added(units, [*KEYS, "received_day"]), "trips", run)
            days = arrivals.groupBy("vehicle_id", "received_day").agg(F.max("ts_ms").alias("latest_ms"))
            self._write(self._changed_profiles(self._write(days, "days", run), span["since"], run), "history", run)
        write_text(self.spark, self._record(run), json.dumps({"rows": span["rows"], "received_to": received_to}))

    def _changed_units(self, rows: DataFrame, run: int) -> DataFrame:
        """Ledger entries for the units that new rows touch, less their earlier entries."""
        bucket, gap = time_bucket(self.bucket_ms), math.ceil(MAX_GAP_S * 1000)
        day = F.floor(F.col("ts_ms") / F.lit(DAY_MS)).cast("bigint").alias("sample_day")
        complete = complete_samples(rows, TELEMETRY_COLUMNS, keep=["received_at", "received_day"])
        new = self._write(complete.select("*", day), "samples", run)

        # A sample matters to its own bucket and to those that begin less than the longest gap later.
        reach = F.expr(f"(pmod(ts_ms, {self.bucket_ms}) + {gap}) div {self.bucket_ms}")
        matters = F.explode(F.sequence(bucket, bucket + reach)).alias("bucket")
        touched = new.select(*KEYS, matters).distinct()
        near = F.col("sample_day").isin(self._sample_days(touched, gap))
        samples = self._read("samples", run + 1).where(near).drop("run", "sample_day")
        samples = rows_with(samples.select("*", matters), touched, UNIT)

        # The unit as of each day on which something came for it.
        as_of = samples.select(*UNIT, F.col("received_day").alias("as_of")).distinct()
        seen = join_on(samples, as_of, UNIT).where("received_day <= as_of").drop("received_day")
        version = [*UNIT, "as_of"]
        flagged = flagged_steps(seen, bucket_ms=self.bucket_ms, complete=True, keys=version).where(F.col("bucket") == bucket)
        totals = step_partials(flagged, version)
        earlier = Window.partitionBy(*UNIT).orderBy("as_of")
        change = [(F.coalesce(c, F.lit(0)) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in PARTS]
        entries = totals.select(*UNIT, F.col("as_of").alias("received_day"), *change)
        entry = [*UNIT, "received_day"]
        before = rows_with(self._read("units", run).where(near), touched, UNIT)
        changed = _added(_added(entries, entry).unionByName(_added(before, entry, -1)), entry)
        unit_day = F.floor(F.col("bucket") * self.bucket_ms / F.lit(DAY_MS)).cast("bigint").alias("sample_day")
        return changed.where(" or ".join(f"{c} <> 0" for c in PARTS)).select("*", unit_day)

    def _sample_days(self, units: DataFrame, gap: int) -> list[int]:
        """Days that hold samples which matter to the units: a short list, one number a day."""
        start = F.col("bucket") * self.bucket_ms
        times = units.select(F.explode(F.array(start - gap, start, start + self.bucket_ms - 1)).alias("ms"))
        return [r["day"] for r in times.select(F.floor(F.col("ms") / F.lit(DAY_MS)).cast("bigint").alias("day")).distinct().collect()]

    def _changed_profiles(self, new_days: DataFrame, since, run: int) -> DataFrame:
        """The profiles of vehicles with new rows, from the day of the first of these rows on."""
        day = ["vehicle_id", "received_day"]
        vehicles = new_days.groupBy("vehicle_id").agg(F.min("received_day").alias("since"))
        trips = _added(rows_with(self._read("trips", run + 1), vehicles, ["vehicle_id"]), [*KEYS, "received_day"])
        # A trip counts from the day on which it first has a kept step.
        begun = trips.where("kept_n > 0 and trip_id is not null").groupBy(*KEYS).agg(F.min("received_day").alias("received_day"))
        came = rows_with(self._read("days", run + 1), vehicles, ["vehicle_id"]).groupBy(*day).agg(F.max("latest_ms").alias("latest_ms"))
        changes = (
            _added(trips, day)
            .unionByName(begun.groupBy(*day).agg(F.count("*").alias("total_trips")), allowMissingColumns=True)
            .unionByName(came, allowMissingColumns=True)
            .groupBy(*day)
            .agg(*[F.sum(c).alias(c) for c in [*PARTS, "total_trips"]], F.max("latest_ms").alias("latest_ms"))
        )
        to_date = Window.partitionBy("vehicle_id").orderBy("received_day")
        until = to_date.rowsBetween(Window.unboundedPreceding, -1)
        as_of = changes.select(
            *day,
            *[F.coalesce(F.sum(c).over(to_date), F.lit(0)).alias(c) for c in [*COUNT_PARTS, "total_trips"]],
            *[F.sum(c).over(to_date).alias(c) for c in SUM_PARTS],
            F.max("latest_ms").over(until).alias("latest_before"),
        )
        as_of = join_on(as_of, vehicles, ["vehicle_id"]).where("received_day >= since")
        late = self._late_samples(as_of.select(*day, "latest_before"), since, run)
        found = join_on(finish_profiles(as_of, keep=["received_day"]), late, day, "left")
        return found.withColumn("late_samples", F.coalesce("late_samples", F.lit(0)))

    def _late_samples(self, days: DataFrame, since, run: int) -> DataFrame:
        """Per vehicle and day: new samples older than one that came on an earlier day."""
        arrivals = self._read("arrivals", run + 1)
        recent = arrivals.where(F.col("received_day") >= F.lit(since))
        behind = join_on(recent, days, ["vehicle_id", "received_day"]).where("ts_ms < latest_before")
        behind = behind.select("vehicle_id", "received_day", "sample_id").distinct()
        sample = ["vehicle_id", "sample_id"]
        first = rows_with(arrivals, behind, sample).groupBy(*sample).agg(F.min("received_day").alias("received_day"))
        return rows_with(behind, first, [*sample, "received_day"]).groupBy("vehicle_id", "received_day").agg(F.count("*").alias("late_samples"))
