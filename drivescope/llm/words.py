"""Words of a text and their hashes, for code that runs inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  ``bytes.split()`` cuts at exactly these six.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The texts of a batch as UTF-8 bytes; null stays None."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of a base and of its inverse, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = 1 << max(12, int(n).bit_length())
        b = int(_BASES[base])
        both = []
        for x in (b, pow(b, -1, 1 << 64)):
            factors = np.full(size, np.uint64(x))
            factors[0] = 1
            both.append(np.multiply.accumulate(factors))
        have = _powers[base] = (both[0], both[1])
    return have


class Ranges:
    """Hashes of any word ranges of one text, each in constant time."""

    def __init__(self, word_hashes: np.ndarray, base: int = 0):
        n = len(word_hashes)
        up, self._down = _power(base, n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(word_hashes * up[:n], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the ranges from each start up to, not including, each end."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as an Arrow column of the type that Spark has."""
    return pa.array(np.ascontiguousarray(x, np.uint64).view(np.int64))
