"""Ranked search against a plain count of every term in every document, with made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from drivescope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, queries, k):
    counts = [(i, Counter(words(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = {}
    for q in {q for q, _ in queries}:
        asked = {t for i, text in queries if i == q for t in words(text)}
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c
            )
            if score and i is not None:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            found[q, rank] = (i, -score)
    return found


def ranked(spark, docs, queries, k):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as terms")
    rows = ranked_search.rank_documents(docs, spark.createDataFrame(queries, "item long, text string"), k).collect()
    assert len({(r["query_id"], r["rank"]) for r in rows}) == len(rows)
    return {(r["query_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rows}


@pytest.mark.parametrize("visit,size", [(512, 32 << 20), (5, 900)])
def test_equals_scores_of_all_documents(spark, monkeypatch, visit, size):
    monkeypatch.setattr(ranked_search, "VISIT_DOCS", visit)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", size)
    draw = random.Random(4)
    known = [f"Wort{i}" if i % 3 else f"été{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    text = lambda n: draw.choice([" ", ", ", "_", "\n"]).join(draw.choices(known, weights, k=n))
    docs = [(i, text(draw.choice([1, 3, 20, 50, 200]))) for i in range(500)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "?!"), (None, docs[7][1]), (2003, known[0] * 9000 + " " + text(20000))]
    queries = [(i, text(8)) for i in range(30)] + [(50, docs[7][1]), (51, None), (52, "-"), (53, "nowhere"), (54, known[5]), (54, known[6]), (None, "Wort1")]
    assert ranked(spark, docs, queries, 10) == plain(docs, queries, 10)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")], 3) == {}
    assert ranked(spark, [(1, "a b")], [], 3) == {}
    assert ranked(spark, [(1, None)], [(1, "a")], 3) == {}
