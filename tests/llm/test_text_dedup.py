"""Substring and near-duplicate removal against plain Python over small made-up texts."""

import hashlib
import random

import pytest

from drivescope.llm import minhash_dedup, substring_dedup

SCHEMA = "doc_id long, text string, lang string, seed string, leader long"


def corpus(seed):
    """Made-up texts that share passages, with nulls, empty texts, copies and clashing column names."""
    rng = random.Random(seed)
    word = lambda: rng.choice("aA bB cc dé e, f. gg hh ii jj kk ll mm nn".split()) + str(rng.randrange(9))
    shared = [[word() for _ in range(rng.randrange(8, 40))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randrange(0, 5)):
            words += rng.choice(shared) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(1, 25))]
        text = "".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in words)
        rows.append((i, text))
    base = [word() for _ in range(80)]
    for i in range(60, 75):
        near = base[:]
        near[rng.randrange(80)] = word()
        rows.append((i, " ".join(near)))
    rows += [(80, rows[3][1]), (81, rows[3][1].upper()), (82, None), (83, ""), (84, " \n"), (85, "one two"), (86, "One  two"), (None, rows[60][1])]
    rows += [rows[5], (90, " ".join(["same"] * 400)), (91, " ".join(["same"] * 300))]
    rng.shuffle(rows)
    return [(i, t, "en", "x", 7) for i, t in rows]


def words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("seed,common", [(1, 20_000), (2, 20_000), (1, 300), (2, 1)])
def test_repeats_equal_brute_force(spark, monkeypatch, seed, common):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    length, rows = 12, corpus(seed)
    first = {}
    for i, t, *_ in rows:
        w = words(t)
        for k in range(len(w) - length + 1):
            if i is not None:
                key = tuple(w[k : k + length])
                first[key] = min(first.get(key, i), i)
    expected = []
    for i, t, *_ in rows:
        w = words(t)
        gone = set()
        for k in range(len(w) - length + 1):
            if i is not None and first[tuple(w[k : k + length])] < i:
                gone.update(range(k, k + length))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        expected.append((i, len(w), len(gone), kept))
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA), length=length, carry=("lang", "leader"))
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {tuple(r.carried) for r in found.collect()} == {("en", 7)}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rows = corpus(3)
    sets = {}
    for i, t, *_ in rows:
        w = [x.lower() for x in words(t)]
        if i is not None:
            sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, min(len(w), 1)))}
    group = {i: i for i in sets}
    links = [
        (a, b)
        for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=size)
    got = found.where("doc_id is not null").distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }
    assert found.count() == len(rows)
    assert found.where("doc_id is null").first().kept


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.remove_repeats(none).count() == 0
    assert minhash_dedup.near_duplicates(none).count() == 0


def test_digest_of_words_kept(spark):
    from pyspark.sql import functions as F

    found = substring_dedup.remove_repeats(spark.createDataFrame([(1, "a  b\nc", "", "", 0), (2, None, "", "", 0)], SCHEMA))
    got = {r.doc_id: r.h for r in found.select("doc_id", F.sha2("kept_text", 256).alias("h")).collect()}
    assert got == {1: hashlib.sha256(b"a b c").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_texts_that_drift_away_from_their_first_copy(spark, monkeypatch):
    """Made-up texts, each with three more words changed, so that only neighbours are alike."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 300)
    text, rows = [f"w{k}" for k in range(100)], []
    for i in range(40):
        for k in range(2):
            text[(7 * i + 50 * k) % 100] = f"new{i}-{k}"
        rows.append((i, " ".join(text)))
    sets = [{tuple(t.split()[k : k + 4]) for k in range(97)} for _, t in rows]
    group = list(range(40))
    for _ in rows:
        for i in range(40):
            group[i] = min(group[j] for j in range(40) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == group
    assert group.count(0) > 2


def test_a_large_group_of_copies_costs_its_size(spark):
    dealt = []
    for n in (1000, 4000):
        members = spark.range(n).selectExpr("0L as leader", "id as doc_id", "100L as n_shingles", "id = 0 as few")
        dealt.append(minhash_dedup._meet(members, 10_000).count())
    assert dealt[1] < 4.2 * dealt[0] and dealt[0] < 1100
