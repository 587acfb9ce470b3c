"""Word sequences as arrays of numbers: hashes of stretches, and batches of texts laid end to end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * BASE
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of a word sequence, from prefix sums of a polynomial modulo 2^64."""

    def __init__(self, names: np.ndarray):
        n = len(names) + 1
        powers, back = np.full(n, BASE), np.full(n, np.uint64(pow(int(BASE), -1, 2**64)))
        powers[0] = back[0] = 1
        self.back = np.multiply.accumulate(back)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(mixed(names) * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # Dividing by the power of the first word makes a hash the same at any place.
        return mixed((self.sums[b] - self.sums[a]) * self.back[a] ^ (b - a).astype(np.uint64))


def slices(batch: pa.RecordBatch, column: int,
           words_each: int = 1_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows a to b of a batch at a time, their word hashes end to end, and where each row's end."""
    lists = batch.column(column)
    offsets = np.asarray(lists.offsets).astype(np.int64)
    values = np.asarray(lists.values).view(np.uint64)
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + words_each, "right")) - 1)
        yield a, b, values[offsets[a]:offsets[b]], offsets[a + 1:b + 1] - offsets[a]
        a = b
