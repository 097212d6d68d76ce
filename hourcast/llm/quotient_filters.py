"""Counting quotient filters without loss: compact sorted tables of integer keys and counts.

A key of a known number of bits is permuted by an invertible function that
spreads keys evenly. Its upper bits, the quotient, are not stored but follow
from marks that end each quotient's run; its lower bits, the remainder, are
stored in full. So the filter gives back exact keys and counts, and filters
over one range merge like sorted lists.
"""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_ROUNDS = 2
# Counts up to this take one byte; larger ones follow in full.
_SMALL = 255


def permuted(keys: np.ndarray, bits: int) -> np.ndarray:
    """An invertible mix of keys below ``2 ** bits``, within the same range."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64(-(-bits // 2))
    for _ in range(_ROUNDS):
        keys = (keys * np.uint64(_FACTOR)) & mask
        keys = keys ^ (keys >> half)
    return keys


def restored(keys: np.ndarray, bits: int) -> np.ndarray:
    """The keys that :func:`permuted` mixed."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64(-(-bits // 2))
    inverse = np.uint64(pow(_FACTOR, -1, 1 << 64))
    for _ in range(_ROUNDS):
        keys = keys ^ (keys >> half)
        keys = (keys * inverse) & mask
    return keys


def packed(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of distinct ascending keys below ``2 ** bits`` with positive counts."""
    quotient_bits = min(bits, max(0, len(keys).bit_length() - 1))
    rest = bits - quotient_bits
    quotients = (keys >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(len(keys), np.int64)
    # A one for each key, then a zero for the end of each quotient's run.
    marks = np.zeros(len(keys) + (1 << quotient_bits), np.uint8)
    marks[np.arange(len(keys)) + quotients] = 1
    width = -(-rest // 8)
    remainders = (keys & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    large = counts >= _SMALL
    parts = (
        np.array([len(keys)], "<u4"),
        np.packbits(marks),
        remainders,
        np.where(large, _SMALL, counts).astype(np.uint8),
        counts[large].astype("<u8"),
    )
    return b"".join(part.tobytes() for part in parts)


def unpacked(data: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of a filter, keys ascending."""
    n = int(np.frombuffer(data, "<u4", 1)[0])
    quotient_bits = min(bits, max(0, n.bit_length() - 1))
    rest = bits - quotient_bits
    size = n + (1 << quotient_bits)
    at = 4 + -(-size // 8)
    marks = np.unpackbits(np.frombuffer(data, np.uint8, at - 4, 4), count=size)
    keys = (np.flatnonzero(marks) - np.arange(n)).astype(np.uint64) << np.uint64(rest) if rest < 64 else np.zeros(n, np.uint64)
    width = -(-rest // 8)
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    at += n * width
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    counts[counts == _SMALL] = np.frombuffer(data, "<u8", -1, at + n)
    return keys | remainders.view("<u8").ravel(), counts


def merged(tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One table of all keys, ascending, with the sums of their counts."""
    keys, counts = np.concatenate([k for k, _ in tables]), np.concatenate([c for _, c in tables])
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)
