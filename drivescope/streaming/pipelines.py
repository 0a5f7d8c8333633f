"""Structured Streaming jobs: profiles, events, CSV ingest and scenario scoring.

Each job reads a file stream and hands every micro-batch to ``foreachBatch``.
Spark's checkpoint records which files each batch took, and every sink here is
idempotent per batch id (a batch writes to its own folder, or is skipped when
its commit record exists), so a restart from the checkpoint loses nothing and
counts nothing twice.  ``available_now`` runs process everything present and
stop, which is also how tests drive them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from drivescope.operators import energy_model, scenarios
from drivescope.operators.steps import READING_ORDER, SAMPLE_ORDER
from drivescope.sources import csv_telemetry
from drivescope.streaming.profile_state import ProfileState


#: The file source forgets, and then skips, files older than this against the newest one.
MAX_FILE_AGE = "36500d"
#: Text that a batch of uploads takes.  Uploads are many small files, and a batch has a fixed cost.
UPLOAD_BYTES_PER_BATCH = 256 << 20


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def telemetry_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Telemetry Parquet files landing in ``folder``, a few files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", max_file_age)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def stream_profiles(
    spark: SparkSession,
    source: DataFrame,
    state_dir: str,
    checkpoint: str,
    order: Sequence[str] = SAMPLE_ORDER,
    with_events: bool = False,
    available_now: bool = True,
) -> ProfileState:
    """Keep vehicle profiles (and optionally the event log) current from a stream
    of telemetry rows; late rows revise the profiles they touch."""
    state = ProfileState(spark, state_dir, order, with_events=with_events)
    _run(source, lambda df, batch_id: state.apply(df, batch_id, checkpoint), checkpoint, available_now)
    return state


def stream_driving_events(spark: SparkSession, source: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """The rapid-acceleration and harsh-braking log, revised as late samples arrive."""
    state = stream_profiles(spark, source, state_dir, checkpoint, with_events=True)
    return state.events().drop("_bucket")


def csv_upload_stream(
    spark: SparkSession, folder: str, bytes_per_batch: int = UPLOAD_BYTES_PER_BATCH, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """Lines of '.csv' files landing anywhere under ``folder`` (with file metadata).

    A batch takes as many waiting files as ``bytes_per_batch`` allows, at least one, so the
    number of batches follows the size of the uploads and not the number of files."""
    return (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{csv_telemetry.CSV_SUFFIX}")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", max_file_age)
        .option("lineSep", "\n")
        .load(folder)
        .select("value", "_metadata")
    )


def _parsed_batch(spark: SparkSession, folder: str, batch: DataFrame) -> DataFrame:
    lines = csv_telemetry.lines_of_text(batch, csv_telemetry._root_path(spark, folder))
    return csv_telemetry.parse_telemetry_lines(csv_telemetry.stored_lines(spark, lines))


def ingest_csv_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    bytes_per_batch: int = UPLOAD_BYTES_PER_BATCH,
):
    """Append the typed records of every new CSV file under ``folder`` to ``table``.

    Each micro-batch takes whole files (the file source never splits a file
    across batches), so a file's header is always in the batch that parses it.
    """

    def handle(batch: DataFrame, batch_id: int):
        _parsed_batch(spark, folder, batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    _run(csv_upload_stream(spark, folder, bytes_per_batch), handle, checkpoint, available_now)
    return spark.read.parquet(table).drop("batch")


def stream_csv_profiles(
    spark: SparkSession, folder: str, state_dir: str, checkpoint: str, bytes_per_batch: int = UPLOAD_BYTES_PER_BATCH
) -> DataFrame:
    """Profiles kept current as CSV files land in ``folder``."""
    state = ProfileState(spark, state_dir, READING_ORDER)

    def handle(batch: DataFrame, batch_id: int):
        state.apply(_parsed_batch(spark, folder, batch), batch_id, checkpoint)

    _run(csv_upload_stream(spark, folder, bytes_per_batch), handle, checkpoint)
    return state.profiles()


def score_scenario_stream(
    spark: SparkSession, source: DataFrame, model: PipelineModel, table: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Score what-if requests as they arrive: model prediction beside the formula
    consumption and cost.  Rows are scored independently; each batch writes its
    own folder, so a replayed batch replaces its own output."""
    kwh = scenarios.kwh_per_100km()

    def handle(batch: DataFrame, batch_id: int):
        scored = energy_model.score(model, batch)
        scored.select(
            "scenario_id",
            "predicted_energy",
            kwh.alias("kwh_per_100km"),
            scenarios.cost_per_100km(kwh).alias("cost_per_100km"),
        ).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    _run(source, handle, checkpoint, available_now)
    return spark.read.parquet(table).drop("batch")


def scenario_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", max_file_age)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )

