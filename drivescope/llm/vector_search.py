"""Nearest neighbours by cosine: a scan of one-bit codes, then exact reranking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivescope.llm import rotation_codes as R
from drivescope.llm.tables import groups, stored

QUERY_BLOCK, VECTOR_BLOCK = 1024, 16384
QUERIES_AT_ONCE = 64
SPREADS = 4.0


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch.column("dims").to_numpy()
        code, factor = [b""] * len(dims), np.zeros(len(dims))
        for d in np.unique(dims):
            at = np.flatnonzero(dims == d)
            packed, factor[at] = R.encode(R.rotate(R.unit(R.matrix(pa.table(batch.take(pa.array(at)))))))
            for i, c in zip(at.tolist(), packed):
                code[i] = c.tobytes()
        yield batch.append_column("code", pa.array(code, pa.binary())).append_column("factor", pa.array(factor))


def _scan(wanted: int):
    """For each query of a comparison, its nearest ``wanted`` vectors there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["dims", "query_block", "vector_block"]):
            is_query = table.column("is_query").to_numpy(zero_copy_only=False)
            queries, vectors = table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))
            if not queries.num_rows or not vectors.num_rows:
                continue
            codes = np.frombuffer(b"".join(vectors.column("code").to_pylist()), np.uint8).reshape(vectors.num_rows, -1)
            q_id, v_id = queries.column("first").to_numpy(), vectors.column("first").to_numpy()
            units = R.unit(R.matrix(vectors))
            for k in range(0, len(q_id), QUERIES_AT_ONCE):
                asked = R.unit(R.matrix(queries.slice(k, QUERIES_AT_ONCE)))
                cosine, spread = R.estimate(R.rotate(asked), codes, vectors.column("factor").to_numpy())
                error = SPREADS * spread * np.sqrt(np.clip(1 - cosine**2, 0.01, 1))
                low, high = cosine - error, cosine + error
                least = np.partition(low, -wanted, axis=1)[:, -wanted] if len(v_id) > wanted else np.full(len(low), -np.inf)
                q, v = np.nonzero(high >= least[:, None])
                score = np.einsum("ij,ij->i", asked[q], units[v])
                order = np.lexsort((v_id[v], -score, q))
                q, v, score = q[order], v[order], score[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < wanted
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_id[k + q[best]]), pa.array(v_id[v[best]]), pa.array(score[best])], names=["query", "vector", "score"]
                )

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of each query by cosine: ``query_id, rank, vec_id, score``.

    Queries are the rows of ``vectors(vec_id, embedding)`` for which ``is_query``
    holds; candidates are all rows with another id.  Nearest come first, ties in order
    of ``vec_id``; with fewer candidates, all are returned.  Vectors that are null,
    empty or zero, or have a null or non-finite component, and rows without an id take
    no part.  Vectors are compared with those of the same length.  Equal rows count once.

    Equal vectors are searched for, and found, once, however many rows have them.
    Blocks of queries meet blocks of vectors.  There the one-bit codes give every
    cosine an estimate and error bounds, and only vectors whose upper bound reaches the
    k-th best lower bound are compared in full.  At four spreads a bound fails once in 30,000
    estimates.  Every code is scanned for every query, so no index has to be fitted.
    """
    wanted = k + 1  # a query finds itself
    rows = vectors.select(
        "vec_id", F.col("embedding").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    coded = "vec_id long, embedding array<double>, is_query boolean, dims int, same binary, code binary, factor double"
    rows = stored(R.usable(rows).mapInArrow(_encode, coded), "codes")
    ids = rows.select("same", "vec_id", "is_query").distinct()
    members = ids.withColumn("n", F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))).where(F.col("n") <= wanted)
    members = stored(members.select("same", "vec_id", "n"), "members")
    first = members.where("n = 1").select("same", F.col("vec_id").alias("first"))
    asked = ids.where("is_query").select("same", F.col("vec_id").alias("query_id"))
    distinct = stored(
        rows.select("same", "vec_id", "embedding", "dims", "code", "factor")
        .join(first.withColumnRenamed("first", "vec_id"), ["same", "vec_id"])
        .dropDuplicates(["same"])
        .withColumnRenamed("vec_id", "first")
        .join(asked.select("same").distinct().withColumn("asked", F.lit(True)), "same", "left"),
        "vectors",
    )
    counts = distinct.agg(F.count("*"), F.count("asked")).first()
    vector_blocks, query_blocks = -(-counts[0] // VECTOR_BLOCK) or 1, -(-counts[1] // QUERY_BLOCK) or 1
    own = lambda blocks: F.pmod(F.xxhash64("same"), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    none = F.lit(None)
    scanned = distinct.select(
        "dims", F.lit(False).alias("is_query"), "first", "embedding", "code", "factor",
        own(vector_blocks).alias("vector_block"), each(query_blocks).alias("query_block"),
    )
    asking = distinct.where("asked").select(
        "dims", F.lit(True).alias("is_query"), "first", "embedding", none.cast("binary").alias("code"), none.cast("double").alias("factor"),
        each(vector_blocks).alias("vector_block"), own(query_blocks).alias("query_block"),
    )
    blocks = ["dims", "query_block", "vector_block"]
    scored = (
        scanned.unionByName(asking)
        .repartition(*blocks)
        .sortWithinPartitions(*blocks)
        .mapInArrow(_scan(wanted), "query long, vector long, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vector")
    scored = scored.withColumn("n", F.row_number().over(best)).where(F.col("n") <= wanted).drop("n")
    hits = (
        scored.join(first.toDF("query_same", "query"), "query")
        .join(asked.toDF("query_same", "query_id"), "query_same")
        .join(first.toDF("same", "vector"), "vector")
        .join(members.select("same", "vec_id"), "same")
        .where("vec_id <> query_id")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
