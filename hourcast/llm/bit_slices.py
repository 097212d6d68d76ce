"""Exact top-k search by weighted sums over a bit-sliced index.

Components are quantised to integers. A block of rows stores each component as
bit slices: one bitmap over all rows for each binary digit. A query's score of
every row is a weighted sum of components, added up with bitmap arithmetic into
slices of the sum. Going from the most significant slice downward, rows whose
digit is set stay ahead of the others until k rows are left; rows that tie on
the last place are settled by id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.vector_blocks import best_in_blocks, usable

BLOCK_ROWS = 16_384
LEVELS = 256


def packed(bits: np.ndarray) -> np.ndarray:
    """A bitmap of 64-bit words over the rows of a boolean array."""
    padded = np.zeros(-(-len(bits) // 64) * 64, bool)
    padded[: len(bits)] = bits
    return np.packbits(padded, bitorder="little").view(np.uint64)


def unpacked(bitmap: np.ndarray) -> np.ndarray:
    """The rows whose bit is set, ascending."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class BitSlicedIndex:
    """Bit slices of every column of an integer matrix, each column counted from its minimum."""

    def __init__(self, values: np.ndarray):
        self.rows = packed(np.ones(len(values), bool))
        self.slices = []
        for column in (values - values.min(axis=0)).T:
            digits = int(column.max()).bit_length()
            self.slices.append([packed(column >> d & 1 != 0) for d in range(digits)])
        # A negative weight adds the complement of the column instead.
        self.complements = [[~s for s in column] for column in self.slices]

    def weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of a sum that orders rows as ``values @ weights`` does."""
        digits: list[list[np.ndarray]] = [[]]
        for weight, plain, complement in zip(weights.tolist(), self.slices, self.complements):
            column = plain if weight > 0 else complement
            weight = abs(weight)
            while len(digits) < len(column) + weight.bit_length():
                digits.append([])
            for shift in range(weight.bit_length()):
                if weight >> shift & 1:
                    for d, bitmap in enumerate(column):
                        digits[shift + d].append(bitmap)
        result, d = [], 0
        while d < len(digits):
            bitmaps = digits[d]
            if d + 1 == len(digits) and len(bitmaps) > 1:
                digits.append([])
            while len(bitmaps) > 1:
                a, b = bitmaps.pop(), bitmaps.pop()
                differ = a ^ b
                if bitmaps:
                    c = bitmaps.pop()
                    digits[d + 1].append(a & b | c & differ)
                    differ = differ ^ c
                else:
                    digits[d + 1].append(a & b)
                # Sums wait at the other end, so that fresh bitmaps are added first.
                bitmaps.insert(0, differ)
            result.append(bitmaps[0] if bitmaps else np.zeros_like(self.rows))
            d += 1
        return result

    def top(self, weights: np.ndarray, k: int, without: int | None = None) -> np.ndarray:
        """The ``k`` rows with the largest weighted sums, the earliest rows of those tied on the last place."""
        tied = self.rows.copy()
        if without is not None:
            tied[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        ahead = np.zeros_like(tied)
        for digit in reversed(self.weighted_sum(weights)):
            set_ = tied & digit
            more = int(np.bitwise_count(ahead | set_).sum())
            if more > k:
                tied = set_
            else:
                ahead |= set_
                tied &= ~digit
                if more == k:
                    return unpacked(ahead)
        ahead = unpacked(ahead)
        return np.append(ahead, unpacked(tied)[: k - len(ahead)])


def top_scores(vectors: DataFrame, every: int = 50, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products for each vector whose id is divisible by ``every``.

    Each component x counts as ``floor(256 * x)``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id and a
    vector is not its own answer. Null vectors and those holding null or
    non-finite components take no part, zero vectors do. Rows that repeat an id
    count once, vectors only meet vectors of the same length.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & usable("vector", allow_zero=True))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(LEVELS * x.cast("double"))))

    def prepare(ids, values):
        index = BitSlicedIndex(values)

        def search(query_ids, queries):
            found = []
            for query_id, weights in zip(query_ids, queries):
                own = np.searchsorted(ids, query_id)
                own = int(own) if own < len(ids) and ids[own] == query_id else None
                at = index.top(weights, k, own)
                found.append((np.full(len(at), query_id), ids[at], values[at] @ weights))
            return tuple(np.concatenate(c) for c in zip(*found))

        return search

    return best_in_blocks(rows, F.col("id") % every == 0, prepare, "long", k, BLOCK_ROWS)
