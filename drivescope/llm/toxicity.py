"""Toxicity of texts by a factorization machine over hashed terms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescope.llm.tables import bounded_sample

TERM_BITS = 24
SAMPLE_DOCS = 20_000
FACTORS = 4
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a text, in lower case and without what is around them."""
    words = set(_WORD.findall((text or "").lower()))
    mask = (1 << TERM_BITS) - 1
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(w) & mask for w in words), np.int64, len(words)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Machine:
    """score = bias + sum of weights + sum over pairs of terms of the product of their factors."""

    known: np.ndarray  # term hashes, ascending
    bias: float
    weight: np.ndarray
    factor: np.ndarray  # terms x factors

    def score(self, found: np.ndarray) -> float:
        at = np.searchsorted(self.known, found)
        at = at[at < len(self.known)] if len(self.known) else at[:0]
        hit = at[np.isin(self.known[at], found)]
        v = self.factor[hit]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v * v).sum())
        return float(_sigmoid(self.bias + self.weight[hit].sum() + pairs))


def _surprising(count: np.ndarray, toxic: np.ndarray, share: float, spreads: float, least_docs: int) -> np.ndarray:
    """Where the toxic part of ``count`` documents is further from ``share`` than chance explains."""
    off = np.abs(toxic - count * share) >= spreads * np.sqrt(count * share * (1 - share))
    return off & (count >= least_docs)


def informative(
    docs: list[np.ndarray], label: np.ndarray, spreads: float = 5.0, least_docs: int = 5, doubt: float = 20.0
) -> tuple[np.ndarray, np.ndarray]:
    """Terms whose documents have another share of toxic ones than chance explains.

    Among the documents of each such term the same question is asked again, with that term's
    share as the usual one.  So a term that tells nothing by itself is kept if it does beside
    another.  With each term come its log odds, as if ``doubt`` more documents of the usual
    share had it.
    """
    flat = np.concatenate([*docs, np.zeros(0, np.int64)])
    known, code = np.unique(flat, return_inverse=True)
    ends = np.cumsum([0, *map(len, docs)])
    doc = np.repeat(np.arange(len(docs)), np.diff(ends))
    count, toxic = np.bincount(code, minlength=len(known)), np.bincount(code, label[doc], len(known))
    share = label.mean()
    keep = _surprising(count, toxic, share, spreads, least_docs)
    beside = np.zeros(len(known), bool)
    by_term = np.argsort(code, kind="stable")
    places = np.cumsum(np.append(0, count))
    for term in np.flatnonzero(keep):
        having = doc[by_term[places[term] : places[term + 1]]]
        its = float(label[having].mean())
        if not 0 < its < 1:
            continue  # no other term can change what is always so
        others = np.concatenate([code[ends[d] : ends[d + 1]] for d in having])
        several, each = np.unique(others, return_counts=True)
        bad = np.bincount(np.searchsorted(several, others), np.repeat(label[having], np.diff(ends)[having]), len(several))
        beside[several[_surprising(each, bad, its, spreads, 4 * least_docs)]] = True
    keep |= beside
    odds = np.log((toxic + doubt * share) / (count - toxic + doubt * (1 - share))) - np.log(share / (1 - share))
    return known[keep], odds[keep]


def fit(docs: list[np.ndarray], label: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-3) -> Machine:
    """Fit a machine to the term hashes and 0/1 labels of some documents.

    Weights start from each term's own log odds and are held to them.  They learn faster
    than factors, which so explain only what single terms leave over.
    Without both labels there is nothing to tell apart, and every text gets the share of toxic ones.
    """
    rng = np.random.default_rng(11)
    share = float(np.clip(label.mean() if len(label) else 0.0, 1e-6, 1 - 1e-6))
    known, odds = informative(docs, label) if 0 < label.sum() < len(label) else (np.zeros(0, np.int64), np.zeros(0))
    m = Machine(known, float(np.log(share / (1 - share))), odds.copy(), rng.normal(0, 0.05, (len(known), FACTORS)))
    if not len(known):
        return m
    at = [np.flatnonzero(np.isin(known, d, assume_unique=True)) for d in docs]
    row, col = np.repeat(np.arange(len(at)), [len(a) for a in at]), np.concatenate(at)
    n, size = len(docs), len(known)
    total = lambda w, to, k: np.stack([np.bincount(to, w[:, f], k) for f in range(w.shape[1])], axis=1)
    state = [np.zeros_like(x) for x in (m.weight, m.weight, m.factor, m.factor)]
    bias = np.zeros(2)
    for t in range(1, steps + 1):
        v = m.factor[col]
        sums = total(v, row, n)
        pairs = 0.5 * ((sums**2).sum(axis=1) - np.bincount(row, (v * v).sum(axis=1), n))
        off = (_sigmoid(m.bias + np.bincount(row, m.weight[col], n) + pairs) - label) / n
        slopes = (
            np.bincount(col, off[row], size) + decay * (m.weight - odds) / size,
            total(off[row][:, None] * (sums[row] - v), col, size) + decay * m.factor / size,
        )
        for k, (value, slope) in enumerate(zip((m.weight, m.factor), slopes)):
            first, second = state[2 * k], state[2 * k + 1]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            value -= (rate, rate / 10)[k] * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        bias += (0.1, 0.01) * (np.array([off.sum(), off.sum() ** 2]) - bias)
        m.bias -= rate * (bias[0] / (1 - 0.9**t)) / (np.sqrt(bias[1] / (1 - 0.99**t)) + 1e-8)
    return m


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [terms(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array([f.astype(np.int32).tobytes() for f in found], pa.binary())], names=["toxic", "terms"]
        )


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Machine:
    """Fit a machine to ``text`` and ``toxic`` of up to about ``sample_docs`` labelled documents."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(bounded_sample(labels, "doc_id", sample_docs))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "toxic", "text")
    once = rows.mapInArrow(_terms, "toxic int, terms binary").groupBy("terms").agg(F.max("toxic").alias("toxic"))  # copies count once
    found = {bytes(r.terms): r.toxic for r in once.collect()}
    texts = sorted(found)
    return fit([np.frombuffer(t, np.int32).astype(np.int64) for t in texts], np.array([float(found[t] > 0) for t in texts]))


def _score(machine: Machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.score(terms(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, least: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs(doc_id, text)``.

    ``score`` is the probability that ``labels(doc_id, toxic)`` would mark the text, and
    ``predicted`` is 1 from ``least`` on.  Only labels of ids for which ``learn_from``
    holds are used.  The whole text counts, each word once: terms add their weights, and
    pairs of terms add what their factors have in common, so that an insult beside
    those it is aimed at can weigh more than both.  Null and empty texts get the score of
    a text without known terms, repeated rows the same score each.  Other columns are not read.
    """
    machine = learn(docs, labels.select("doc_id", "toxic").where(learn_from))
    scored = docs.select("doc_id", "text").mapInArrow(_score(machine), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
