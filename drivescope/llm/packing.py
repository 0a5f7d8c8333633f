"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescope.llm import words as W
from drivescope.llm.tables import groups, stored

LENGTHS = (512, 1024, 2048, 4096)
#: Words that are packed together.
SHARD_WORDS = 4_000_000
#: Stands between the pieces of a sequence's text.
BETWEEN = b"\n\n"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def sequence_cost(length: int, start: float = 64.0, attention: float = 65536.0) -> float:
    """Cost of one sequence in words: a fixed part, its length, and attention's square."""
    return start + length + length * length / attention


def pack(sizes: Sequence[int], lengths: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Put pieces, largest first, where they leave the least room.

    Returns each piece's bin and offset, and each bin's length.  For a piece that fits nowhere,
    every permitted length is filled on trial with the largest pieces still to come, and the
    one that costs least a word is opened.  At the end each bin shrinks to the least permitted
    length that holds its pieces.
    """
    smaller, words = [-s for s in sizes], [0, *accumulate(sizes)]

    def cost_a_word(length: int, piece: int) -> float:
        used, k = sizes[piece], piece + 1
        while (k := max(k, bisect_left(smaller, used - length))) < len(sizes):
            end = bisect_right(words, words[k] + length - used) - 1
            used, k = used + words[end] - words[k], end
        return sequence_cost(length) / used

    room: list[int] = []  # different amounts of room, ascending
    having: dict[int, list[int]] = {}  # the bins with so much room
    which, offset, used, length = [], [], [], []
    for piece, size in enumerate(sizes):
        k = bisect_left(room, size)
        if k < len(room):
            free = room[k]
            b = having[free].pop()
            if not having[free]:
                del having[free], room[k]
        else:
            free = min((c for c in lengths if c >= size), key=lambda c: (cost_a_word(c, piece), c))
            b = len(used)
            used.append(0)
            length.append(free)
        which.append(b)
        offset.append(used[b])
        used[b] += size
        if free > size:
            if free - size not in having:
                having[free - size] = []
                insort(room, free - size)
            having[free - size].append(b)
    return which, offset, [min(c for c in lengths if c >= u) for u in used]


def _cut(most: int, with_text: bool):
    """Pieces of up to ``most`` words.  A text's pieces put together give the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, first, count, parts = [], [], [], []
            for i, text in enumerate(W.texts(batch)):
                words = len((text or b"").split())
                starts = range(0, words, most)
                rows += [i] * len(starts)
                first += starts
                count += [min(most, words - k) for k in starts]
                if with_text and words:
                    places = [m.start() for m in _WORD.finditer(text)] if words > most else []
                    cuts = [0, *places[most::most], len(text)]
                    parts += [text[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            columns = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "row")]
            columns += [pa.array(first, pa.int64()), pa.array(count, pa.int64())]
            columns += [pa.array(parts, pa.binary())] * with_text
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "first_word", "n_words", "text"][: len(columns)])

    return run


def _pack(lengths: Sequence[int], with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["shard"]):
            size = table.column("n_words").to_numpy()
            which, offset, length = (np.array(x, np.int64) for x in pack(size.tolist(), lengths))
            filled = np.bincount(which, size).astype(np.int64)
            shard = table.column("shard")[0].as_py() << 32
            table = table.append_column("position", pa.array(offset)).drop_columns(["shard"])
            if with_text:
                yield _whole_sequences(table.take(np.lexsort((offset, which))), shard, np.bincount(which), length, filled)
                continue
            columns = {"sequence_id": shard + which, "sequence_length": length[which], "sequence_words": filled[which]}
            for name, values in columns.items():
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches()

    return run


def _whole_sequences(pieces: pa.Table, shard: int, count: np.ndarray, length: np.ndarray, filled: np.ndarray) -> pa.RecordBatch:
    """One row for each sequence from its pieces in order."""
    ends = np.append(0, np.cumsum(count))
    parts = pieces.column("text").to_pylist()
    texts = [BETWEEN.join(parts[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    about = pieces.drop_columns(["text"]).to_struct_array().combine_chunks()
    columns = {
        "sequence_id": pa.array(shard + np.arange(len(count))),
        "sequence_length": pa.array(length),
        "sequence_words": pa.array(filled),
        "text": pa.array(texts, pa.binary()).cast(pa.string()),
        "pieces": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), about),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _packed(docs: DataFrame, lengths: Sequence[int], with_text: bool) -> DataFrame:
    piece = "doc_id long, row long, first_word long, n_words long"
    place = "sequence_id long, sequence_length long, sequence_words long"
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    pieces = stored(rows.mapInArrow(_cut(max(lengths), with_text), piece + ", text binary" * with_text), "pieces")
    shards = -(-(pieces.agg(F.sum("n_words")).first()[0] or 1) // SHARD_WORDS)
    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64("row", "first_word"), F.lit(shards)))
        .repartition("shard")
        .sortWithinPartitions("shard", F.desc("n_words"), "row", "first_word")
        .mapInArrow(
            _pack(tuple(lengths), with_text),
            f"{place}, text string, pieces array<struct<{piece.replace(' ', ':').replace(',:', ',')}, position:long>>"
            if with_text
            else f"{piece}, position long, {place}",
        )
    )


def pack_sequences(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place the words of all documents in sequences of the permitted ``lengths``.

    Returns one row per piece: ``doc_id, row, first_word, n_words, position, sequence_id,
    sequence_length, sequence_words``.  A document longer than the largest length is cut into
    pieces of that length and a rest; every word is placed once for each row of its document,
    and ``row`` tells such rows apart.  Null and empty texts have no words and no pieces.
    Repeated rows and null ids are placed like any others.  Other columns are not read.

    Pieces are dealt at random into shards of some million words, each packed by itself; a
    shard wastes at most a few sequences, so more shards cost nothing.
    """
    return _packed(docs, lengths, with_text=False)


def training_sequences(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """The same as one row per sequence, with its text.

    ``sequence_id, sequence_length, sequence_words, text, pieces``: the text has the pieces in
    order, an empty line between them, and ``pieces`` says where each comes from and at which
    word of the sequence it begins (``position``).
    """
    return _packed(docs, lengths, with_text=True)
