"""Vector search and near-duplicate vectors against plain numpy over small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivescope.llm import rotation_codes, vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, first long, same string"


def table(n=700, dims=24, seed=3):
    """Made-up vectors: random ones, near and exact copies, and rows with holes."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dims))
    for i in range(200, 330):
        x[i] = x[i % 7] + rng.normal(size=dims) * rng.choice([0.02, 0.1, 0.15, 0.22])
    x[330:380] = x[5]
    x[380:390] = x[6] * 3
    rows = [(i, [float(c) for c in v.astype(np.float32)], int(i % 3 if i < 200 else 1), 9, "s") for i, v in enumerate(x)]
    rows[400] = (400, rows[5][1], None, 9, "s")
    odd = [None, [], [0.0] * dims, [float("nan")] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1), [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + 50 * i, v, 1, 9, "s") for i, v in enumerate(odd)]
    return rows + [(None, rows[5][1], 1, 9, "s"), rows[7], rows[335]]


def valid(rows):
    found = {}
    for i, v, label, *_ in rows:
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v):
            found[i] = (np.array(v, np.float64), label)
    return found


def cosine(a, b):
    return a @ b / np.sqrt((a @ a) * (b @ b)) if len(a) == len(b) else -9


def test_links_equal_brute_force(spark):
    rows = table()
    have = valid(rows)
    links = {i: set() for i, *_ in rows if i is not None}
    for i in have:
        for j in have:
            if i < j and None is not have[i][1] == have[j][1] and cosine(have[i][0], have[j][0]) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    group = {i: i for i in links}
    for _ in links:
        for i in links:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == len(rows)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.where("vec_id is not null").collect()}
    assert got == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert max(map(len, links.values())) > 50


@pytest.mark.parametrize("blocks", [(1024, 16384), (4, 100)])
def test_nearest_against_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", blocks[1])
    rows = table()
    have = valid(rows)
    found = vector_search.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 5).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for q in (i for i in have if i % 10 == 0):
        best = sorted(((-round(cosine(have[q][0], have[j][0]), 12), j) for j in have if j != q and len(have[j][0]) == len(have[q][0])))[:5]
        assert len(got[q]) == len(best)
        assert all(s == pytest.approx(cosine(have[q][0], have[j][0]), abs=1e-12) for j, s in got[q])
        hits += len({j for _, j in best} & {j for j, _ in got[q]})
        total += len(best)
    assert hits >= 0.99 * total
    assert set(got) == {i for i in have if i % 10 == 0}


def test_estimates_are_unbiased_and_within_their_spread():
    rng = np.random.default_rng(0)
    x = rotation_codes.unit(rng.normal(size=(400, 64)))
    x[200:] = rotation_codes.unit(x[:200] + 0.08 * x[200:])
    rotated = rotation_codes.rotate(x)
    estimate, spread = rotation_codes.estimate(rotated, *rotation_codes.encode(rotated))
    true = x @ x.T
    error = (estimate - true) / (spread * np.sqrt(np.clip(1 - true**2, 1e-9, 1)))
    error = error[~np.eye(len(x), dtype=bool)]
    assert abs(error.mean()) < 0.05 and error.std() < 1.3 and np.abs(error).max() < 7


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_dedup.near_duplicate_vectors(none).count() == 0
    assert vector_search.nearest(none, F.lit(True)).count() == 0
