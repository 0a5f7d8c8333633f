"""The profile table: Parquet, replaced as a whole on every write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivescope.schemas import PROFILE_COLUMNS, PROFILE_SCHEMA


def write_profiles(profiles: DataFrame, path: str, files: int | None = 1) -> None:
    """Replace ``path`` with the profiles as Parquet, in ``files`` part files.

    One file (the default) suits a table of one row per vehicle; ``files=None``
    keeps the partitioning of the input.  ``repartition`` rather than
    ``coalesce`` keeps the aggregation that produced the profiles parallel.
    """
    out = profiles.select(*PROFILE_COLUMNS)
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").parquet(path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)
