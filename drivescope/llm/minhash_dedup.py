"""Near-duplicate documents by fast similarity sketches and exact comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescope.llm import words as W
from drivescope.llm.components import components
from drivescope.llm.tables import groups, stored

BANDS, ROWS = 32, 4
BLOCK_SHINGLES = 200_000


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles, A-Z in lower case."""
    h = W.hashes((text or b"").lower().split())
    start = np.arange(max(len(h) - size + 1, min(len(h), 1)))
    return np.unique(W.Ranges(h).hash(start, np.minimum(start + size, len(h))))


def sketch(items: np.ndarray, coordinates: int) -> np.ndarray:
    """A similarity sketch: two sets agree in a coordinate with a chance of their similarity.

    In each round every item falls into one hashed bin, and a bin keeps the smallest
    value of the first round that reached it.  After as many rounds as there are
    bins, round ``coordinates + b`` puts all items into bin ``b``, so every bin fills.
    """
    bins = np.full(coordinates, np.iinfo(np.uint64).max, np.uint64)
    n, t = np.uint64(coordinates), 0
    while t < 2 * coordinates and (t == 0 or bins.max() == np.iinfo(np.uint64).max):
        rounds = np.arange(t, min(2 * coordinates, t + max(1, 512 // len(items))), dtype=np.uint64)
        h = W.mix(items[None, :] + W.mix(rounds + np.uint64(1))[:, None])
        at = np.where(rounds[:, None] < n, h % n, rounds[:, None] % n)
        np.minimum.at(bins, at.ravel().astype(np.int64), ((rounds[:, None] << np.uint64(52)) | (h >> np.uint64(12))).ravel())
        t = int(rounds[-1]) + 1
    return bins


def _sketches(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.arange(bands) * rows + rows
        for batch in batches:
            count, same, keys = [], [], []
            for text in W.texts(batch):
                items = shingles(text, size)
                count.append(len(items))
                same.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
                keys.append(W.Ranges(sketch(items, bands * rows)).hash(last - rows, last) + np.arange(bands, dtype=np.uint64) if len(items) else None)
            flat = [k for k in keys if k is not None]
            offsets = np.r_[0, np.cumsum([0 if k is None else bands for k in keys])].astype(np.int32)
            values = W.signed(np.concatenate(flat)) if flat else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(same, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), values)],
                names=["doc_id", "n_shingles", "same", "bands"],
            )

    return run


def _compare(size: int, percent: int):
    """Links within one comparison: from each text to the smallest id it is joined to there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for table in groups(batches, ["leader", "left_block", "right_block"]):
            sets = [shingles(t, size) for t in table.column("text").cast(pa.binary()).to_pylist()]
            some = np.flatnonzero([len(s) > 0 for s in sets])
            ids, block, left, right = (table.column(c).to_numpy()[some] for c in ("doc_id", "block", "left_block", "right_block"))
            if len(ids) < 2 or (left[0] != right[0] and block.min() == block.max()):
                continue
            top = _joined(ids, block, [sets[i] for i in some], percent)
            linked = ids != top
            a.append(ids[linked])
            b.append(top[linked])
            if sum(map(len, a)) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return run


def _joined(ids: np.ndarray, block: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest id among those that links in this comparison reach."""
    order = np.lexsort((ids, [len(s) for s in sets]))
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.r_[0, np.cumsum(sizes)]
    values, code = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    own, side = np.zeros(len(values), bool), block[order]
    two_blocks = side.min() != side.max()
    top = np.arange(len(order))

    def root(i: int) -> int:
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    asking = range(len(order) - 1)
    if two_blocks:  # the block with fewer members asks, the other one answers
        asking = np.flatnonzero(side == min(np.unique(side), key=lambda b: (side == b).sum()))
    for i in asking:
        # Sets that are much smaller or larger share too little.
        start = int(np.searchsorted(sizes, sizes[i] * percent / 100)) if two_blocks else i + 1
        end = int(np.searchsorted(sizes, sizes[i] * 100 / percent, "right"))
        if end <= start:
            continue
        own[code[starts[i] : starts[i + 1]]] = True
        common = np.add.reduceat(own[code[starts[start] : starts[end]]], starts[start:end] - starts[start], dtype=np.int64)
        own[code[starts[i] : starts[i + 1]]] = False
        linked = 100 * common >= percent * (sizes[i] + sizes[start:end] - common)
        if two_blocks:
            linked &= side[start:end] != side[i]
        for j in np.flatnonzero(linked) + start:
            x, y = root(int(i)), root(int(j))
            if ids[order[x]] > ids[order[y]]:
                x, y = y, x
            top[y] = x
    out = np.empty(len(ids), ids.dtype)
    out[order] = [ids[order[root(i)]] for i in range(len(order))]
    return out


def _meet(members: DataFrame, limit: int) -> DataFrame:
    """Deal the members of each leader so that those marked ``few`` meet all others, and each other.

    Few and others go to blocks of about ``limit`` shingles of their own.  Rows with equal
    leader, left and right block belong to one comparison, of a block with itself or of two.
    Two blocks of others never meet, so with few of the few the rows grow in proportion.
    """
    blocks = lambda which: F.coalesce(F.ceil(F.sum(F.when(which, F.col("n_shingles"))) / F.lit(float(limit))), F.lit(0)).cast("int")
    few = F.col("few")
    sizes = members.groupBy("leader").agg(blocks(few).alias("f"), blocks(~few).alias("o")).where("f > 0")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.greatest(F.col(n), F.lit(1))).cast("int")
    return (
        members.join(sizes, "leader")
        .withColumn("block", F.when(few, own("f")).otherwise(F.col("f") + own("o")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(few, F.col("f") + F.col("o")).otherwise(F.col("f")) - 1)))
        .select("doc_id", "leader", "block", F.least("block", "other").alias("left_block"), F.greatest("block", "other").alias("right_block"))
    )


def _links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links of the ``few`` with the other members of their leaders: at most one a member and comparison."""
    comparison = ["leader", "left_block", "right_block"]
    return (
        docs.where("doc_id is not null").select("doc_id", "text")
        .join(_meet(members, BLOCK_SHINGLES).hint("merge"), "doc_id")
        .repartition(*comparison)
        .sortWithinPartitions(*comparison)
        .mapInArrow(_compare(size, percent), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles agree to ``percent`` or more.

    Two texts are linked if 100 * common shingles >= ``percent`` * all their
    shingles.  Returns for each row ``doc_id, n_shingles, component_id, kept``:
    the smallest id that links reach, and whether that is the document itself.

    A text with fewer words than a shingle counts as one shingle; a null or empty
    text has none and is linked with nothing.  Rows with the same ``doc_id`` count
    as one document.  A row without ``doc_id`` is linked with nothing and kept.
    Other columns are not read.

    Texts with equal shingle sets are one class from the start.  Class members share
    bands of a similarity sketch (32 bands of 4 coordinates miss a pair at 0.8 once in
    twenty million) with the class of smallest id in a bucket, its leader.  Full sets
    decide, in two steps: all classes are compared with their leaders first.  Those that
    links now join to a leader need no links among themselves, so only the rest is
    compared with all that follow the same leader.  A large group of copies costs
    its size, not its square, unless many members are unlike their leader.
    """
    sketches = stored(
        docs.select("doc_id", "text").mapInArrow(
            _sketches(shingle_words, BANDS, ROWS), "doc_id long, n_shingles long, same binary, bands array<long>"
        ),
        "sketches",
    )
    sets = sketches.where("doc_id is not null and same is not null")
    classes = stored(sets.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "classes")
    firsts = sets.join(classes.select("same", F.col("first").alias("doc_id")), ["same", "doc_id"])
    bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    followers = bands.join(leaders.drop("last"), "band").select("leader", "doc_id").distinct()
    weights = firsts.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    followers = stored(followers.join(weights, "doc_id"), "followers")
    copies = sets.join(classes.where("first < last"), "same").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    near = _links(docs, followers.withColumn("few", F.col("doc_id") == F.col("leader")), shingle_words, percent)
    found = components(near.union(copies))
    joined_to = lambda c: F.coalesce(f"{c}_group", c)
    named = followers.join(found.toDF("doc_id", "doc_id_group"), "doc_id", "left").join(found.toDF("leader", "leader_group"), "leader", "left")
    apart = named.select("leader", "doc_id", "n_shingles", (joined_to("doc_id") != joined_to("leader")).alias("few"))
    apart = stored(apart, "apart")
    if not apart.where("few").isEmpty():
        found = components(_links(docs, apart, shingle_words, percent).union(found))
    component = F.coalesce("component", "doc_id")
    return sketches.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
