"""Ranked search for words, over an index that keeps documents of like length together.

What an occurrence of a term is worth depends on the term, on how often the document has it
and on the document's length, which enters only through a small whole number, the normaliser.
Documents with one normaliser are a stratum.  In a stratum a posting's worth depends on the
term and its count alone, so it is worked out once for each count.  The largest count and the
smallest normaliser of neighbouring strata bound every score there: a query visits them from
the highest bound down and stops at the first that can't reach its best results so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivescope.llm import words as W
from drivescope.llm.tables import stored

#: Queries are searched in groups whose distinct terms have about this many bytes together.
QUERY_BYTES = 32 << 20
#: Neighbouring strata are bounded together until they have this many documents.
VISIT_DOCS = 512
# Only ASCII letters and digits and all characters beyond ASCII are part of terms; A-Z become a-z.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in their order."""
    return (text or b"").translate(_FOLD).split()


class Queries(NamedTuple):
    """A group of queries: their ids, all their terms, and each query's terms by number."""

    ids: list
    vocabulary: dict[bytes, int]
    asked: list[np.ndarray]


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(terms(t))) for t in W.texts(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.binary()))], names=["id", "terms"])


def _groups(queries: DataFrame) -> Iterator[Queries]:
    """The queries in groups of bounded size.  Rows with one id are one query."""
    queries = queries.toDF("id", "text")
    kind = queries.schema["id"].dataType.simpleString()
    found = queries.mapInArrow(_distinct_terms, f"id {kind}, terms array<binary>")
    found = stored(found.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")), "queries")
    size = found.agg(F.sum(F.expr("aggregate(terms, 0L, (n, t) -> n + octet_length(t) + 8)"))).first()[0] or 0
    groups = -(-size // QUERY_BYTES)
    for group in range(groups):
        ids, vocabulary, asked = [], {}, []
        for row in found.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect():
            ids.append(row["id"])
            asked.append(np.array([vocabulary.setdefault(bytes(t), len(vocabulary)) for t in row["terms"]], np.int64))
        if vocabulary:
            yield Queries(ids, vocabulary, asked)


def _count_terms(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.vocabulary
        for batch in batches:
            sizes, hits = [], []
            for text in W.texts(batch):
                found = terms(text)
                sizes.append(len(found))
                hits.append([known[t] for t in found if t in known])
            doc = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
            term = np.fromiter((t for h in hits for t in h), np.int64, len(doc))
            posting, times = np.unique(doc * len(known) + term, return_counts=True)
            rows = pa.array(np.searchsorted(posting, np.arange(len(hits) + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(rows, pa.array(posting % len(known), pa.int32())),
                    pa.ListArray.from_arrays(rows, pa.array(times, pa.int32())),
                ],
                names=["doc_id", "n_terms", "terms", "times"],
            )

    return run


class _Best:
    """The best results of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = [np.zeros(0, np.int64)] * queries
        self.doc = [np.zeros(0, np.int64)] * queries

    def least(self, query: int) -> int:
        """The score that a further result needs."""
        return self.score[query][-1] if len(self.score[query]) == self.k else 1

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.least(query))
        score = np.append(self.score[query], scores[good].astype(np.int64))
        doc = np.append(self.doc[query], docs[good])
        order = np.lexsort((doc, -score))[: self.k]
        self.score[query], self.doc[query] = score[order], doc[order]


def _visits(batch: pa.RecordBatch, weight: np.ndarray):
    """Runs of strata: their documents, postings by term, and the most that each term is worth."""
    norm, docs = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("norm", "doc_id"))
    strata = np.flatnonzero(np.append(True, norm[1:] != norm[:-1]))
    cuts, last = [0], 0
    for at in [*strata[1:].tolist(), len(norm)]:
        if at - last >= VISIT_DOCS or at == len(norm):
            cuts.append(at)
            last = at
    lists = batch.column("terms"), batch.column("times")
    offsets = np.append(0, np.cumsum(lists[0].value_lengths().to_numpy(zero_copy_only=False)))
    term, times = (c.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in lists)
    for a, b in zip(cuts[:-1], cuts[1:]):
        part = slice(offsets[a], offsets[b])
        doc = np.repeat(np.arange(b - a), np.diff(offsets[a : b + 1]))
        m, t, n = norm[a:b][doc], term[part], times[part]
        order = np.lexsort((n, m, t))
        doc, m, t, n = doc[order], m[order], t[order], n[order]
        new = np.append(True, (t[1:] != t[:-1]) | (m[1:] != m[:-1]) | (n[1:] != n[:-1]))[: len(t)]
        first = np.flatnonzero(new)
        worth = weight[t[first]] * (1_000_000_000 * n[first] // (1000 * n[first] + 8 * m[first]))
        most = np.zeros(len(weight))
        np.maximum.at(most, t[first], worth)
        worth = np.repeat(worth, np.diff(np.append(first, len(t)))).astype(float)
        yield docs[a:b], doc, worth, np.searchsorted(t, np.arange(len(weight) + 1)), most


def _search(shared, weight: np.ndarray, k: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = _Best(len(queries.ids), k)
        for batch in batches:
            visits = list(_visits(batch, weight)) if batch.num_rows else []
            for q, asked in enumerate(queries.asked):
                bounds = np.array([most[asked].sum() for *_, most in visits])
                for i in np.argsort(-bounds):
                    if bounds[i] < best.least(q):
                        break
                    docs, doc, worth, place, _ = visits[i]
                    held = [slice(a, b) for a, b in zip(place[asked], place[asked + 1]) if a < b]
                    scores = np.bincount(np.concatenate([doc[s] for s in held]), np.concatenate([worth[s] for s in held]), len(docs))
                    best.add(q, scores, docs)
        found = [(i, d, s) for i, ds, ss in zip(queries.ids, best.doc, best.score) for d, s in zip(ds.tolist(), ss.tolist())]
        if found:
            ids, docs, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(docs), pa.array(scores)], names=["query_id", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text``, ``queries`` an id and a text, in this order; other columns of
    ``docs`` are not read.  Only scores above 0 count; equal ones go by ``doc_id``.  With N
    documents that have terms, L terms in all and n in one document, its normaliser m is
    10 + 90nN div L.  A term that df documents have weighs floor(1000 ln((2N + 2) / (2df + 1))),
    and tf occurrences are worth that times 10^9 tf div (1000 tf + 8m).

    Null and empty texts have no terms: such documents are never found, and such queries find
    nothing.  Query rows with one id are one query.  Each row of a repeated document counts and
    may be returned; rows without ``doc_id`` count but are not returned.  The index holds all
    documents and the terms that are asked for.
    """
    spark = docs.sparkSession
    kind = queries.schema[0].dataType
    results = spark.createDataFrame([], f"query_id {kind.simpleString()}, doc_id long, score long")
    for group in _groups(queries):
        shared = spark.sparkContext.broadcast(group)
        counts = docs.select("doc_id", "text").mapInArrow(_count_terms(shared), "doc_id long, n_terms long, terms array<int>, times array<int>")
        index = stored(counts.where("n_terms > 0"), "term-counts")
        n, length = index.agg(F.count("*"), F.sum("n_terms")).first()
        if not n:
            return results.select("query_id", F.lit(1).alias("rank"), "doc_id", "score")
        weight = np.zeros(len(group.vocabulary), np.int64)
        for term, df in index.select(F.explode("terms")).groupBy("col").count().collect():
            weight[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
        norm = F.expr(f"10 + (90 * n_terms * {n}L) div {length}L").alias("norm")
        strata = index.where("doc_id is not null and size(terms) > 0").select("doc_id", norm, "terms", "times")
        strata = strata.repartitionByRange("norm", "doc_id").sortWithinPartitions("norm")
        id_type = pa.RecordBatch.from_pylist([{"id": i} for i in group.ids]).schema.field("id").type
        results = results.union(strata.mapInArrow(_search(shared, weight, k, id_type), results.schema))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return results.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
