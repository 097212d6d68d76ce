"""Vectorised splitting and hashing of text columns inside Arrow tasks.

A task sees its texts as one byte array with row offsets, so words are found
and hashed with array arithmetic instead of a Python loop over words. Texts
are taken in chunks of a few megabytes to bound memory; a single longer text
forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

# Constants of the 64-bit finaliser of splitmix64, and an odd multiplier.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class TextChunk:
    """Rows ``first`` to ``first + len(offsets) - 2`` of a batch as bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut a string column into chunks of whole texts; a null text is an empty one."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextChunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mixed(np.arange(start + 1, start + n + 1, dtype=np.uint64) * _GOLDEN) | np.uint64(1)


def runs(chunk: TextChunk, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes of one class, where class 0 separates and is dropped.

    Returns the runs' starts and ends, and for each row the index of its first
    run (with one entry more for the end).
    """
    kind = classes[chunk.data]
    edge = np.empty(len(kind) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[chunk.offsets] = True
    edge[0] = edge[-1] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    kept = kind[starts] != 0
    starts, ends = starts[kept], ends[kept]
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def run_hashes(chunk: TextChunk, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each run's bytes, equal for equal bytes wherever they stand.

    Each byte is mixed with its place in the run before the sums are taken, so
    words of regular structure clash no more often than random ones.
    ``fold`` maps each byte before hashing, for instance to lower case.
    """
    n = len(chunk.data)
    codes = np.arange(n, dtype=np.int64)
    begin = np.zeros(n, np.int64)
    begin[starts] = starts
    codes -= np.maximum.accumulate(begin)
    codes = codes << 8 | (chunk.data if fold is None else fold[chunk.data])
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(mixed(codes.view(np.uint64) * _GOLDEN + _MIX_1), out=prefix[1:])
    return mixed(prefix[ends] - prefix[starts] + (ends - starts).astype(np.uint64))


def byte_classes(**members: bytes) -> np.ndarray:
    """A class table: bytes listed under ``space`` are 0, other names count up from 2, the rest is 1."""
    table = np.ones(256, np.uint8)
    for k, name in enumerate(sorted(members, key=lambda m: m != "space")):
        table[np.frombuffer(members[name], np.uint8)] = 0 if name == "space" else k + 2
    return table


def lower_ascii() -> np.ndarray:
    """A byte map that lower-cases A to Z."""
    table = np.arange(256)
    table[65:91] += 32
    return table
