"""Mixing sources to target shares of words with whole copies of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivescope.llm import words as W
from drivescope.llm.tables import groups, once_each, stored

WEIGHTS = (3.0, 1.0, 2.0)
LEAF_DOCS = 4096
FAN_IN = 64


def n_words(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``source_no`` and ``target`` to ``sources(source, source_size, ...)``.

    The sources share ``share`` times all words by weight, but none gets more than
    ``most`` times its own; what is over goes to the others by weight.  That is one
    level L with target = min(most * size, L * weight), and L is the largest of the
    levels that follow from filling the first k sources by size over weight.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)
    full = F.lit(float(most)) * F.col("source_size")
    above = Window.orderBy(full / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(above), F.lit(0.0))
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - before(full)) / (
        F.sum("weight").over(everything) - before(F.col("weight"))
    )
    return (
        sources.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("target", F.least(full, F.max("level").over(everything) * F.col("weight")))
        .drop("weight", "level")
    )


def _settle(size: list[int], part: list[float], draw: list[float], last: bool) -> list[float]:
    """Make all parts but at most one 0 or 1, their sum in words unchanged.

    Each step moves words between two documents until one has none or all of its
    own.  The direction is drawn so that every document's expected part stays as it is.
    ``last``: the one that is left is drawn as well.
    """
    part, held = part[:], -1
    for j, s in enumerate(size):
        if s == 0:
            part[j] = 0.0
        if not 0.0 < part[j] < 1.0:
            continue
        if held < 0:
            held = j
            continue
        a, b, room = part[held] * size[held], part[j] * s, size[held]
        up, down = min(b, room - a), min(a, s - b)
        if draw[j] * (up + down) < down:
            a, b, ends = a + up, b - up, b <= room - a
            part[held], part[j] = (a / room, 0.0) if ends else (1.0, b / s)
        else:
            a, b, ends = a - down, b + down, a <= s - b
            part[held], part[j] = (0.0, b / s) if ends else (a / room, 1.0)
        if not 1e-9 < part[held] < 1 - 1e-9:
            part[held] = float(round(part[held]))
            held = j
        if not 1e-9 < part[j] < 1 - 1e-9:
            part[j] = float(round(part[j]))
            held = held if held != j else -1
    if last and held >= 0:
        part[held] = float(draw[held] * 65536 % 1 < part[held])  # digits that no step above has used
    return part


def _round(step: int, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["source_no", "leaf"]):
            draw = W.mix(table.column("draw").to_numpy().view(np.uint64) + np.uint64(step)) / 2.0**64
            part = _settle(table.column("size").to_pylist(), table.column("part").to_pylist(), draw.tolist(), last)
            yield from table.set_column(table.schema.get_field_index("part"), "part", pa.array(part, pa.float64())).to_batches()

    return run


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often to take each document so that sources reach their target shares.

    The sources, in code point order with null last, have the given weights in turn
    and share ``share`` times all words; no source gets more than ``most`` times its
    words.  Every document of a source has the same expected number of copies,
    target / source size.  Returns for each row ``doc_id, text_key, source, size,
    source_size, target, copies, taken``: words, its source's words and target, whole
    copies, and words taken.  Documents without words are taken 0 times.  Null ids and
    repeated rows are treated as rows of their own.  Reruns give the same mix.

    The whole part of the expected copies is taken.  The fractions are rounded
    dependently: leaves of a few thousand documents each leave one fraction, and
    a tree of further rounds joins these, so a source misses its target by less than
    one document.  Large documents come first and the last fraction is a small one.
    """
    rows = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source", n_words("text").alias("size")), "sizes"
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = stored(targets(sources, weights, share, most), "sources")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    left = (
        rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("draw", F.xxhash64("doc_id", "text_key"))
        .withColumn("leaf", F.pmod("draw", F.ceil(F.col("docs") / F.lit(LEAF_DOCS))))
        .withColumn("whole", F.floor(expected))
        .withColumn("part", expected - F.floor(expected))
        .drop("of", "docs")
    )
    leaves = -(-(sources.agg(F.max("docs")).first()[0] or 1) // LEAF_DOCS)
    settled, step = None, 0
    while True:
        last = leaves <= 1
        after = stored(
            left.repartition("source_no", "leaf")
            .sortWithinPartitions("source_no", "leaf", F.desc("size"), "doc_id", "text_key")
            .mapInArrow(_round(step, last), left.schema),
            "mix",
        )
        whole = after.where("part in (0.0, 1.0)")
        settled = whole if settled is None else settled.union(whole)
        if last:
            break
        left = after.where("part not in (0.0, 1.0)").withColumn("leaf", F.floor(F.col("leaf") / F.lit(FAN_IN)))
        leaves, step = -(-leaves // FAN_IN), step + 1
    copies = (F.col("whole") + F.col("part")).cast("int")
    return settled.select(
        "doc_id", "text_key", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each row as often as ``mix_sources`` says.

    Rows with the same id, text and source count as one, taken as often as all of them.
    """
    copies = mix_sources(docs, **settings).groupBy("doc_id", "text_key", "source").agg(F.sum("copies").cast("int").alias("copies"))
    chosen = copies.where("copies > 0").select(F.struct("doc_id", "text_key", "source").alias("chosen"), "copies")
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"), "source")
    once = once_each(docs.select(key.alias("chosen"), F.struct(*docs.columns).alias("row")), ["chosen"])
    return once.join(chosen, "chosen").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
