"""Source mixing and sequence packing: targets, bounds and exact round trips."""

import random
from collections import defaultdict

import pytest

from drivescope.llm import packing, source_mix

SCHEMA = "doc_id long, text string, source string, leaf long, shard string"


def corpus(n=3000, seed=5):
    """Made-up texts of uneven sources, with nulls, empty texts, repeated rows and clashing names."""
    rng = random.Random(seed)
    rows = [
        (i, " ".join(["w"] * int(rng.paretovariate(1.1) * 5)), rng.choice(["a", "a", "a", "a", "Z", "b", "é", None]), 1, "s")
        for i in range(n)
    ]
    return rows + [(n, None, "a", 1, "s"), (n + 1, "", "only empty", 1, "s"), (None, "x y", "b", 1, "s"), rows[0], rows[0]]


def expected_targets(size, weights, share, most):
    """Give out the words by weight, cap, and share the excess again until none is above."""
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, full, left = dict.fromkeys(names, 0.0), set(), share * sum(size.values())
    while left > 1e-6 and len(full) < len(names):
        total = sum(weight[s] for s in names if s not in full)
        for s in names:
            if s not in full:
                target[s] += left * weight[s] / total
        left = 0.0
        for s in names:
            if target[s] >= most * size[s]:
                left += target[s] - most * size[s]
                target[s] = most * size[s]
                full.add(s)
    return target


@pytest.mark.parametrize("leaf", [64, 4096])
def test_sources_meet_their_targets(spark, monkeypatch, leaf):
    monkeypatch.setattr(source_mix, "LEAF_DOCS", leaf)
    monkeypatch.setattr(source_mix, "FAN_IN", 4)
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = source_mix.mix_sources(docs).collect()
    assert len(got) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size and r.taken == r.copies * r["size"]
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    expected = expected_targets(size, source_mix.WEIGHTS, 1.5, 2.0)
    for s in size:
        assert target[s] == pytest.approx(expected[s], rel=1e-9, abs=1e-6)
        assert abs(taken[s] - target[s]) <= max(r["size"] for r in got if r.source == s)
    again = source_mix.mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_taken_rows_are_those_of_the_mix(spark):
    docs = spark.createDataFrame(corpus(400), SCHEMA)
    taken = source_mix.take_mix(docs)
    assert taken.columns == docs.columns
    copies = source_mix.mix_sources(docs).groupBy().sum("copies").first()[0]
    assert taken.count() == copies


def test_copies_are_unbiased():
    """Over many draws a document's mean part is the part it came with."""
    rng = random.Random(1)
    size, part = [9, 7, 5, 3, 2, 2, 1], [0.3] * 7
    mean = [0.0] * 7
    for _ in range(20000):
        for k, x in enumerate(source_mix._settle(size, part, [rng.random() for _ in size], True)):
            assert x in (0.0, 1.0)
            mean[k] += x / 20000
    assert mean == pytest.approx(part, abs=0.02)


def test_every_word_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_WORDS", 20_000)
    lengths = (16, 64, 256)
    rows = corpus(2500)
    found = packing.pack_sequences(spark.createDataFrame(rows, SCHEMA), lengths).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.first_word, r.n_words))
        bins[r.sequence_id].append(r)
    words = defaultdict(list)
    for i, t, *_ in rows:
        if t:
            words[i].append(len(t.split()))
    for i, sizes in words.items():
        expected = sorted((k, min(256, n - k)) for n in sizes for k in range(0, n, 256))
        assert sorted(pieces.pop(i)) == expected
    assert not pieces
    waste = 0
    for rows in bins.values():
        rows.sort(key=lambda r: r.position)
        used = sum(r.n_words for r in rows)
        assert [r.position for r in rows] == [sum(x.n_words for x in rows[:k]) for k in range(len(rows))]
        assert {(r.sequence_length, r.sequence_words) for r in rows} == {(min(c for c in lengths if c >= used), used)}
        waste += rows[0].sequence_length - used
    assert waste < 0.02 * sum(r.n_words for r in found)


def test_lengths_are_chosen_for_the_pieces_to_come():
    cost = lambda sizes, lengths: sum(map(packing.sequence_cost, packing.pack(sizes, lengths)[2]))
    # Two made-up sets: pieces that fill the smaller length, and pairs that fill the larger one.
    assert packing.pack([500] * 4, (512, 2048))[2] == [2048]
    assert packing.pack([500], (512, 2048))[2] == [512]
    assert sorted(packing.pack([1500, 1020, 1020, 548], (1024, 2048))[2]) == [2048, 2048]
    assert sorted(packing.pack([1000] * 3, (1024, 2048))[2]) == [1024, 2048]
    rng = random.Random(8)
    for _ in range(30):
        sizes = sorted((min(4096, int(rng.paretovariate(0.9) * 60)) for _ in range(400)), reverse=True)
        assert cost(sizes, packing.LENGTHS) <= 1.01 * min(cost(sizes, (c, 4096)) for c in packing.LENGTHS)


def test_texts_come_back_from_sequences(spark):
    texts = ["one  two\nthree ", " a b\tc d e f g\n\nh i j ", None, "", " ", "x", "x"]
    docs = spark.createDataFrame([(i // 2, t, "s", 1, "q") for i, t in enumerate(texts)], SCHEMA)
    found = packing.training_sequences(docs, (2, 4)).collect()
    pieces = defaultdict(list)
    for r in found:
        assert r.sequence_words == len(r.text.split()) == sum(p.n_words for p in r.pieces) <= r.sequence_length
        for p in r.pieces:
            pieces[p.doc_id, p.row].append((p.first_word, r.text.split()[p.position : p.position + p.n_words]))
    rebuilt = sorted([w for _, part in sorted(parts) for w in part] for parts in pieces.values())
    assert rebuilt == sorted(t.split() for t in texts if t and t.split())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert source_mix.mix_sources(none).count() == 0
    assert source_mix.take_mix(none).count() == 0
    assert packing.pack_sequences(none).count() == 0
