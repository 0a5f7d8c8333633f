"""Byte-level BPE: texts to token ids and back.

Texts are cut into words, numbers, punctuation and white space first, then each piece
is merged on its own.  The cutting rule is the usual one for byte-level vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It runs as a small automaton over classes of characters.  What a stretch of text does to
the automaton is a function from state to state, and such functions can be joined in any
grouping.  So a whole batch of texts is cut with a few array operations: stretches side by
side first, then their joint effect, then the state before every character.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescope.llm import words as W

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Texts are cut together until they have this many bytes; a longer text is cut alone.
TOGETHER = 1 << 20
#: Pieces whose ids a task remembers, and the longest of them.
REMEMBERED, REMEMBERED_BYTES = 300_000, 64
#: Pieces of up to this many bytes are merged in a plain list.
SHORT = 64
NO_RANK = 1 << 31

# Classes of characters, and what the automaton reads: a white space before something else
# ends its run, a blank there joins what follows, and an apostrophe may begin a short form.
LETTER, NUMBER, OTHER, SPACE, LAST_BLANK, LAST_SPACE, APOSTROPHE_1, APOSTROPHE_2 = range(8)
# States: a new piece must begin, inside a run of a class, after a joining blank, and with
# one or two letters of a short form to come.
FRESH, LETTERS, NUMBERS, OTHERS, SPACES, JOINED, ONE_LEFT, TWO_LEFT = range(8)
#: Added to what is read at the first character of a text: nothing before it matters.
FIRST = 8

# Characters with the property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SHORT_FORMS = ["s", "t", "m", "d", "re", "ve", "ll"]


def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8
    )
    classes[WHITE_SPACE] = SPACE
    return classes


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece begins, for each thing read and state before."""
    after = np.zeros((16, 8), np.uint8)
    begins = np.ones((16, 8), bool)
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE: SPACES, LAST_BLANK: JOINED, LAST_SPACE: FRESH}
    for read, state in runs.items():
        after[read] = state
    for read in (LETTER, NUMBER, OTHER):
        begins[read, [runs[read], JOINED]] = False
    begins[SPACE, SPACES] = False
    after[LETTER, ONE_LEFT], after[LETTER, TWO_LEFT] = FRESH, ONE_LEFT
    begins[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    for read, state in ((APOSTROPHE_1, ONE_LEFT), (APOSTROPHE_2, TWO_LEFT)):
        after[read] = state
        after[read, [OTHERS, JOINED]] = OTHERS
        begins[read, [OTHERS, JOINED]] = False
    after[FIRST:], begins[FIRST:] = after[:FIRST, :1], True
    return after.reshape(-1), begins.reshape(-1)


_AFTER, _BEGINS = _automaton()


def _states_before(read: np.ndarray) -> np.ndarray:
    """The automaton's state before each thing read."""
    width = int(len(read) ** 0.5) + 1
    stretches = np.zeros(width * -(-len(read) // width), np.uint8)
    stretches[: len(read)] = read << 3
    steps = np.ascontiguousarray(stretches.reshape(-1, width).T)
    effect = np.tile(np.arange(8, dtype=np.uint8), (steps.shape[1], 1))
    for step in steps:
        effect = _AFTER[step[:, None] + effect]
    state, enter = FRESH, []
    for row in effect.tolist():
        enter.append(state)
        state = row[state]
    states = np.array(enter, np.uint8)
    before = np.empty_like(steps)
    for i, step in enumerate(steps):
        before[i] = states
        states = _AFTER[step + states]
    return before.T.reshape(-1)[: len(read)]


def piece_starts(data: bytes, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces begin in the bytes of several texts that lie one after the other."""
    if not data:
        return np.zeros(0, np.int64)
    chars = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    n = len(chars)
    first = np.zeros(n + 3, bool)
    first[np.searchsorted(at, text_starts)] = True
    first[n:] = True
    read = np.full(n + 2, SPACE, np.uint8)
    read[:n] = classes[chars]
    space = read == SPACE
    last = space[:n] & ~space[1 : n + 1] & ~first[1 : n + 1]
    read[:n][last] = np.where(chars[last] == ord(" "), LAST_BLANK, LAST_SPACE)
    quote = np.flatnonzero((chars == ord("'")) & ~first[1 : n + 1])
    if len(quote):
        follow = np.append(chars, [0, 0])
        for form in SHORT_FORMS:
            fits = follow[quote + 1] == ord(form[0])
            if len(form) == 2:
                fits &= (follow[quote + 2] == ord(form[1])) & ~first[quote + 2]
            read[quote[fits]] = APOSTROPHE_1 if len(form) == 1 else APOSTROPHE_2
    read = read[:n] + first[:n] * np.uint8(FIRST)
    return at[_BEGINS[(read << 3) + _states_before(read)]]


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The ids of one piece: the pair of neighbours with the lowest rank is joined first, the
    leftmost one of equals."""
    if piece in ranks:
        return (ranks[piece],)
    if len(piece) > SHORT:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < NO_RANK:
        i = pairs.index(lowest)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_RANK)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_RANK)
    return tuple(map(ranks.__getitem__, parts))


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same with a heap of pairs, so that a piece of any length takes little more time a byte."""
    size = len(piece)
    end = list(range(1, size + 1))
    begin = list(range(size))  # where the part that ends before i + 1 begins
    pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, left, stop = heapq.heappop(pairs)
        right = end[left]
        if not 0 < right < size or end[right] != stop:
            continue  # one of the two has been joined with another part
        end[left], end[right], begin[stop - 1] = stop, 0, left
        if stop < size and (joined := piece[left : end[stop]]) in ranks:
            heapq.heappush(pairs, (ranks[joined], left, end[stop]))
        if left and (joined := piece[begin[left - 1] : stop]) in ranks:
            heapq.heappush(pairs, (ranks[joined], begin[left - 1], stop))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return tuple(ids)


class _Pieces(dict):
    """The ids of pieces, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> tuple[int, ...]:
        ids = merge(piece, self.ranks)
        if len(piece) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def _read_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def _together(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Runs of texts to cut together."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TOGETHER:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _encoder(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, classes = shared.value
        classes = np.frombuffer(classes, np.uint8)
        ranks = _read_ranks(content)
        width = _token_bytes(ranks)[1]
        known = _Pieces(ranks)
        for batch in batches:
            texts = [t or b"" for t in W.texts(batch)]
            for a, b in _together(texts):
                data = b"".join(texts[a:b])
                text_ends = np.cumsum([len(t) for t in texts[a:b]])
                text_starts = np.append(0, text_ends[:-1])
                starts = piece_starts(data, text_starts, classes)
                cuts = [*starts.tolist(), len(data)]
                found = [known[data[i:j]] for i, j in zip(cuts[:-1], cuts[1:])]
                ids = np.fromiter(chain.from_iterable(found), np.int32)
                token_starts = np.cumsum(np.append(0, width[ids]))[:-1]
                rows = np.append(np.searchsorted(token_starts, text_starts), len(ids)).astype(np.int32)
                token_starts = token_starts - np.repeat(text_starts, np.diff(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.ListArray.from_arrays(rows, pa.array(ids)),
                        pa.ListArray.from_arrays(rows, pa.array(token_starts.astype(np.int32))),
                    ],
                    names=["doc_id", "ids", "starts"],
                )

    return run


def _token_bytes(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens one after the other, and each id's length and place there."""
    width = np.zeros(max(ranks.values()) + 1, np.int64)
    tokens = sorted(ranks, key=ranks.get)
    width[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
    return np.frombuffer(b"".join(tokens), np.uint8), width, np.cumsum(width) - width


def _decoder(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, width, place = _token_bytes(_read_ranks(shared.value[0]))
        for batch in batches:
            texts = []
            for ids, starts in zip(batch.column("ids"), batch.column("starts")):
                if not ids.is_valid:
                    texts.append(None)
                    continue
                ids, starts = (x.values.to_numpy(zero_copy_only=False) for x in (ids, starts))
                if not len(ids):
                    texts.append(b"")
                    continue
                n = width[ids]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                text = np.zeros(starts[-1] - starts[0] + n[-1], np.uint8)
                text[np.repeat(starts - starts[0], n) + step] = letters[np.repeat(place[ids], n) + step]
                texts.append(text.tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return run


def vocabulary(spark: SparkSession, rank_file: str):
    """A rank file (a token in base 64 and its rank on each line) and the classes of characters,
    sent once to each executor.  Their size doesn't depend on the texts."""
    with open(rank_file, "rb") as f:
        return spark.sparkContext.broadcast((f.read(), character_classes().tobytes()))


def encode(docs: DataFrame, tokens) -> DataFrame:
    """``doc_id``, the token ``ids`` of the whole text and the byte at which each token ``starts``.

    ``tokens`` comes from ``vocabulary``.  Special tokens are ordinary text.  A null or empty
    text has no tokens.  Each row is encoded on its own, so repeated rows, null ids and empty
    tables need no care; other columns are not read.
    """
    docs = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_encoder(tokens), f"doc_id {doc_id}, ids array<int>, starts array<int>")


def decode(encoded: DataFrame, tokens) -> DataFrame:
    """Add ``decoded``: the bytes that the tokens stand for, each at the place where it starts.

    A stretch cut out of both arrays gives the bytes of that stretch.  Null ids give null.
    """
    encoded = encoded.select("doc_id", "ids", "starts")
    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(_decoder(tokens), f"doc_id {doc_id}, ids array<int>, starts array<int>, decoded binary")
