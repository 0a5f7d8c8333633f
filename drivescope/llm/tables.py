"""Intermediate tables, groups within sorted partitions, and pairs of blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescope.session import new_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new place in the session's shared folder and read it back.

    Later steps then start from these files, also after executors are lost.  The
    files stay for as long as results may read them; clear the folder by age.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of the rows, or all if there are fewer: those whose key has a low hash."""
    share = size / max(1, rows.count())
    return rows.where(F.pmod(F.xxhash64(F.lit(share < 1), key), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))


def once_each(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row for each key.  Only rows whose key repeats are shuffled; null keys don't repeat."""
    repeated = rows.groupBy(key).count().where("count > 1").drop("count")
    return rows.join(repeated, key, "left_anti").union(rows.join(repeated, key, "left_semi").dropDuplicates(key).select(rows.columns))


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal integer keys in a sorted partition, one table each."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


def in_block_pairs(members: DataFrame, group: str, item: str, weight: str, limit: int) -> DataFrame:
    """Deal each group's members to blocks of about ``limit`` weight and pair the blocks.

    Adds ``block``, ``left_block`` and ``right_block``.  Rows with equal group,
    left and right block belong to one comparison: of a block with itself, or of
    two blocks.  So any two members of a group meet in exactly one comparison, and
    no comparison holds much more than twice the limit, however large the group is.
    """
    size = members.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(float(limit))).cast("int").alias("blocks"))
    return (
        members.join(size, group)
        .withColumn("block", F.pmod(F.xxhash64(item), F.greatest("blocks", F.lit(1))).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
        .withColumn("left_block", F.least("block", "other"))
        .withColumn("right_block", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
