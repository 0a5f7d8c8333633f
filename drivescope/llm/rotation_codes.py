"""One-bit codes of randomly rotated vectors, and cosines estimated from them.

A unit vector is rotated at random and only the signs of its coordinates are kept,
packed into bytes, together with one correction factor: the product of the vector
with its own code.  The product of another vector with the code, divided by that
factor, is an unbiased estimate of the cosine, and its error has a known spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

BITS = 512
ROUNDS = 3


def code_bits(dims: int) -> int:
    """Length of the codes of vectors with so many components."""
    return max(BITS, 1 << (dims - 1).bit_length())


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision; scaled first, so that no square overflows."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def rotate(units: np.ndarray) -> np.ndarray:
    """The same random rotation for all: rounds of random signs and Hadamard transforms."""
    n, dims = units.shape
    bits = code_bits(dims)
    x = np.zeros((n, bits), np.float32)
    x[:, :dims] = units
    signs = np.random.default_rng(dims).choice(np.array([-1, 1], np.float32), (ROUNDS, bits))
    for k in range(ROUNDS):
        x *= signs[k] / np.float32(np.sqrt(bits))
        width = 1
        while width < bits:
            pairs = x.reshape(n, -1, 2, width)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, bits)
            width *= 2
    return x


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs, and each vector's product with its own code."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])


def estimate(rotated: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of each rotated vector with each code, and the spread of a
    code's estimates for a vector at right angles; nearer ones spread less."""
    bits = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    cosines = (rotated @ signs.T) / (np.float32(np.sqrt(bits)) * factors.astype(np.float32))
    return cosines, np.sqrt(np.maximum(0, 1 - factors**2) / (bits - 1)) / factors


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("embedding")
        keep, same = [], []
        for i, v in enumerate(vectors):
            if not v.is_valid or v.values.null_count:
                continue
            x = np.asarray(v.values, np.float64)
            if len(x) and np.isfinite(x).all() and x.any():
                keep.append(i)
                same.append(xxhash.xxh3_128_digest((x + 0.0).tobytes()))
        rows = batch.take(pa.array(keep, pa.int64()))
        lengths = [len(v.values) for v in rows.column("embedding")]
        yield rows.append_column("dims", pa.array(lengths, pa.int32())).append_column("same", pa.array(same, pa.binary()))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors(vec_id, embedding, ...)`` that have an id and a direction.

    Null, empty and zero vectors, and those with a null or non-finite component, go.
    Adds ``dims`` and ``same``, a digest that equal vectors share.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.where("vec_id is not null").mapInArrow(_usable, f"{schema}, dims int, same binary")


def matrix(table: pa.Table, column: str = "embedding") -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return np.asarray(table.column(column).combine_chunks().flatten(), np.float64).reshape(table.num_rows, -1)
