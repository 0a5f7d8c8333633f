"""Removal of long word sequences that an earlier document already has."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescope.llm import words as W
from drivescope.llm.tables import stored

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LENGTH = 50
SEED_WORDS = 12
#: Anchors with more than one in this many of all occurrences are common; so fewer than this many are.
COMMON = 20_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, where its leftmost smallest one is."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = at[:-step], at[step:]
        at = np.where(values[a] <= values[b], a, b)
        reach += step
    return at


def _seeds(length: int, seed_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(W.texts(batch)):
                words = (text or b"").split()
                if len(words) < length:
                    continue
                h = W.hashes(words)
                start = np.arange(len(h) - seed_words + 1)
                grams = W.Ranges(h).hash(start, start + seed_words)
                anchor = _smallest(grams, length - seed_words + 1)
                first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
                count = np.diff(np.r_[first, len(anchor)])
                at = anchor[first]
                around = W.mix(W.Ranges(h, 1).hash(first, first + count + length - 1) + (at - first).astype(np.uint64))
                rows.append(np.full(len(first), i))
                found.append((grams[at], around, first, count))
            if not found:
                continue
            take = pa.array(np.concatenate(rows))
            seed, around, first, count = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(take), batch.column("text_key").take(take), W.signed(seed), W.signed(around), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["doc_id", "text_key", "seed", "around", "first", "windows"],
            )

    return run


def _maximal_repeats(around: np.ndarray, earliest: np.ndarray):
    """Runs of neighbouring anchors that all have common surroundings seen in an earlier document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, key, here, first, windows = (c.to_numpy() for c in batch.columns)
            at = np.minimum(np.searchsorted(around, here), len(around) - 1)
            covered = np.flatnonzero((around[at] == here) & (doc > earliest[at]))
            if not len(covered):
                continue
            doc, key, first, windows = doc[covered], key[covered], first[covered], windows[covered]
            goes_on = (doc[1:] == doc[:-1]) & (key[1:] == key[:-1]) & (first[1:] == first[:-1] + windows[:-1])
            start = np.flatnonzero(np.append(True, ~goes_on))
            columns = [doc[start], key[start], first[start], np.add.reduceat(windows, start, dtype=np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "text_key", "first", "windows"])

    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, (text, runs) in enumerate(zip(W.texts(batch), batch.column("runs").to_pylist())):
                ranges = W.Ranges(W.hashes(text.split()), 1)
                seed, first, count = (np.array([r[k] for r in runs], np.int64) for k in ("seed", "first", "windows"))
                start = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                rows.append(np.full(len(start), i))
                found.append((np.repeat(seed, count), ranges.hash(start, start + length), start))
            if not found:
                continue
            take = pa.array(np.concatenate(rows))
            seed, window, start = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(take), batch.column("text_key").take(take), pa.array(seed), W.signed(window), pa.array(start.astype(np.int32))],
                names=["doc_id", "text_key", "seed", "window", "first"],
            )

    return run


def _rest(text: bytes, keep: list[int]) -> bytes:
    """The kept words with the spaces that follow them."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    return b"".join(text[starts[i] : starts[i + 1]] for i in keep)


def _cut(length: int, own_spacing: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, runs in zip(W.texts(batch), batch.column("runs").to_pylist()):
                words = (text or b"").split()
                total.append(len(words))
                whole = text or b""
                if runs:
                    edge = np.zeros(len(words) + 1, np.int64)
                    first = np.array([r["first"] for r in runs])
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + np.array([r["windows"] for r in runs]) + length - 1, -1)
                    keep = np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()
                    whole = _rest(whole, keep) if own_spacing else whole
                    words = [words[i] for i in keep]
                removed.append(total[-1] - len(words))
                kept.append(whole if own_spacing else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), batch.column("carried")],
                names=["doc_id", "n_words", "n_removed", "kept_text", "carried"],
            )

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, carry: tuple[str, ...] = (), own_spacing: bool = False) -> DataFrame:
    """Remove every word of a passage of ``length`` or more words that an earlier document has.

    Documents are ordered by ``doc_id``.  A word goes if one of the windows of
    ``length`` words over it also occurs in a document with a smaller id; windows
    are judged on the texts as they came in.  Repeats within one document stay.

    Returns ``doc_id, n_words, n_removed, kept_text`` (words joined by one space, or with
    the text's ``own_spacing``) for each row, and ``carried``, a struct of the ``carry`` columns.  Other columns are
    not read, whatever their names.  A null or empty text gives no words and an empty
    text.  A row without ``doc_id`` has no place in the order: it keeps all words and
    takes none from others.  Rows with the same ``doc_id`` don't take from each other.

    Seeds: each window names its smallest hash of twelve words as anchor, so equal
    windows meet at equal anchors, about one for every twenty words.  Extension: an
    anchor with the same surroundings in an earlier document is covered whole; only
    where surroundings differ, the ends of maximal repeats, are single windows
    compared, once for each different surrounding.  No pairs of documents are made,
    so the work grows with the text even if one passage is in a third of all documents.
    The surroundings of such passages are few; every task has a list of them and joins
    neighbouring ones into maximal repeats where it reads them, one row for each.
    """
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("string").alias("none"))
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", carried.alias("carried"))
    keyed = docs.where("doc_id is not null")
    key = "doc_id long, text_key long"
    seeds = stored(
        keyed.select("doc_id", "text_key", "text").mapInArrow(
            _seeds(length, SEED_WORDS), f"{key}, seed long, around long, first int, windows int"
        ),
        "seeds",
    )
    by_surrounding = seeds.groupBy("seed", "around").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.count("*").alias("times"))
    by_seed = by_surrounding.groupBy("seed").agg(
        F.min("earliest").alias("first_doc"), F.max("latest").alias("last_doc"), (F.count("*") > 1).alias("mixed")
    )
    useful = stored(by_surrounding.join(by_seed.where("first_doc < last_doc").select("seed", "mixed"), "seed").drop("latest"), "surroundings")
    run = ["doc_id", "text_key", "seed", "first", "windows"]
    common = useful.where(F.col("times") > seeds.count() / COMMON).select("seed", "around", "earliest")
    known = np.array([(r["around"], r["earliest"]) for r in common.collect()], np.int64).reshape(-1, 2)
    repeats = []
    rest = seeds
    if len(known):
        known = known[np.argsort(known[:, 0])]
        found = seeds.select("doc_id", "text_key", "around", "first", "windows")
        repeats.append(found.mapInArrow(_maximal_repeats(known[:, 0], known[:, 1]), f"{key}, first int, windows int"))
        same = [F.col(f"s.{c}") == F.col(f"c.{c}") for c in ("seed", "around")]
        rest = seeds.alias("s").join(F.broadcast(common.alias("c")), [*same, F.col("s.doc_id") > F.col("c.earliest")], "left_anti")
    shared = rest.join(useful.drop("times"), ["seed", "around"]).where("mixed or doc_id > earliest")
    shared = stored(shared.select(*run, "earliest"), "shared-seeds")

    text = keyed.select("doc_id", "text_key", "text", "carried")
    runs = F.collect_list(F.struct("seed", "first", "windows")).alias("runs")
    windows = stored(
        text.join(shared.where("doc_id = earliest").groupBy("doc_id", "text_key").agg(runs), ["doc_id", "text_key"])
        .select("doc_id", "text_key", "text", "runs")
        .mapInArrow(_windows(length), f"{key}, seed long, window long, first int"),
        "windows",
    )
    by_window = windows.groupBy("seed", "window").agg(F.min("doc_id").alias("earliest"))
    span = ["doc_id", "text_key", "first", "windows"]
    covered = shared.where("doc_id > earliest").select(span)
    for more in (windows.join(by_window, ["seed", "window"]).where("doc_id > earliest").withColumn("windows", F.lit(1)), *repeats):
        covered = covered.union(more.select(span))
    covered = covered.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "windows")).alias("runs"))
    out = f"doc_id long, n_words long, n_removed long, kept_text string, carried {docs.schema['carried'].dataType.simpleString()}"
    none = docs.where("doc_id is null").withColumn("runs", F.lit(None).cast("array<struct<first:int,windows:int>>"))
    with_runs = text.join(covered, ["doc_id", "text_key"], "left").select("doc_id", "text", "carried", "runs")
    return with_runs.union(none.select("doc_id", "text", "carried", "runs")).mapInArrow(_cut(length, own_spacing), out)
