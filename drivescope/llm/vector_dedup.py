"""Near-duplicate vectors by cosine, with one-bit codes in front of the exact check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescope.llm import rotation_codes as R
from drivescope.llm import words as W
from drivescope.llm.components import components
from drivescope.llm.tables import groups, in_block_pairs, stored

BANDS, BAND_BYTES = 32, 2
BLOCK_VECTORS = 1000
SPREADS = 6.0


def _keys(codes: np.ndarray) -> np.ndarray:
    """The bands of packed codes, as one small number each."""
    return np.ascontiguousarray(codes[:, : BANDS * BAND_BYTES]).view(f"u{BAND_BYTES}")


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims, label = batch.column("dims").to_numpy(), batch.column("label").to_numpy().astype(np.uint64)
        bands = np.zeros((len(dims), BANDS), np.uint64)
        for d in np.unique(dims):
            at = np.flatnonzero(dims == d)
            codes, _ = R.encode(R.rotate(R.unit(R.matrix(pa.table(batch.take(pa.array(at)))))))
            bands[at] = W.mix(_keys(codes) + (np.arange(BANDS, dtype=np.uint64) << np.uint64(16)) + (np.uint64(d) << np.uint64(32)))
        bands = W.mix(bands + W.mix(label)[:, None])
        offsets = pa.array(np.arange(len(dims) + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("first"), pa.ListArray.from_arrays(offsets, W.signed(bands.ravel()))], names=["first", "bands"]
        )


def _compare(least: float):
    """For each vector of a comparison: how many rows it is linked to there, and the smallest id that links reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["band", "left_block", "right_block"]):
            if table.num_rows < 2:
                continue
            ids, copies, block = (table.column(c).to_numpy() for c in ("first", "copies", "block"))
            units = R.unit(R.matrix(table))
            rotated = R.rotate(units)
            codes, factors = R.encode(rotated)
            cosine, spread = R.estimate(rotated, codes, factors)
            a, b = np.nonzero(cosine >= least - SPREADS * spread * np.sqrt(1 - least**2))
            if block.min() != block.max():
                apart = block[a] != block[b]
                a, b = a[apart], b[apart]
            a, b = a[a < b], b[a < b]
            linked = np.zeros(len(a), bool)
            keys, own = _keys(codes), table.column("band_no").to_numpy()[0]
            for k in range(0, len(a), 65536):
                i, j = a[k : k + 65536], b[k : k + 65536]
                linked[k : k + 65536] = ((units[i] * units[j]).sum(axis=1) >= least) & ((keys[i] == keys[j]).argmax(axis=1) == own)
            a, b = a[linked], b[linked]
            if not len(a):
                continue
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            top, before = ids.copy(), None
            while before is None or (top != before).any():
                before = top.copy()
                smaller = np.minimum(top[a], top[b])
                np.minimum.at(top, a, smaller)
                np.minimum.at(top, b, smaller)
            at = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at]), pa.array(links[at].astype(np.int64)), pa.array(top[at])], names=["first", "links", "top"]
            )

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more.

    Returns for each row of ``vectors(vec_id, embedding, label)``: ``vec_id, n_links,
    component_id, kept``, that is the number of other vectors it is linked to, the
    smallest id that links reach, and whether that is its own.  Rows without a label
    or id, and vectors that are null, empty or zero or have a null or non-finite
    component, are linked with nothing and kept.  Vectors of different length are never
    linked.  Equal rows count as one vector.  Other columns are not read.

    Equal vectors of a label form one class from the start.  Classes whose rotated
    one-bit codes agree in one of 32 bands of 16 bits are compared: the codes'
    estimates, unbiased and with a known spread, rule most pairs out, and what may reach
    the bound is computed in full.  A pair at 0.98 shares no band once in a million.
    A pair is counted in the first band it shares.  Large buckets are compared in
    pairs of blocks, and return one row a vector, not a row a pair.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))
    members = stored(R.usable(rows.where("label is not null")), "vectors")
    ids = members.select("label", "same", "vec_id").distinct()
    classes = stored(ids.groupBy("label", "same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "classes")
    distinct = members.join(classes, ["label", "same"]).where("vec_id = first")
    distinct = stored(distinct.select("label", "same", "first", "copies", "embedding", "dims").dropDuplicates(["label", "same"]), "distinct")
    bands = distinct.select("first", "label", "embedding", "dims").mapInArrow(_bands, "first long, bands array<long>")
    bands = stored(bands.select("first", F.posexplode("bands").alias("band_no", "band")), "bands")
    shared = bands.groupBy("band").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high").select("band")
    met = bands.join(shared, "band").withColumn("one", F.lit(1))
    blocks = ["band", "left_block", "right_block"]
    found = stored(
        in_block_pairs(met, "band", "first", "one", BLOCK_VECTORS)
        .join(distinct.select("first", "copies", "embedding"), "first")
        .repartition(*blocks)
        .sortWithinPartitions(*blocks)
        .mapInArrow(_compare(least), "first long, links long, top long"),
        "links",
    )
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    copies = members.join(classes.where("copies > 1"), ["label", "same"]).select(F.col("vec_id").alias("a"), F.col("first").alias("b"))
    groups_found = components(found.select(F.col("first").alias("a"), F.col("top").alias("b")).union(copies))
    by_id = (
        ids.join(classes, ["label", "same"])
        .join(links, "first", "left")
        .groupBy("vec_id")
        .agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(by_id, "vec_id", "left")
        .join(groups_found.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            component.cast("long").alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )
