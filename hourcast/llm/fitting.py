"""Shared parts of the text classifiers: samples, corpus sums, FTRL-proximal and calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLICE = 4096
_HASH_RANGE = 1 << 30


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row falls into one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold


def bounded_sample(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """At most ``size`` rows, spread evenly by a hash of the id; all rows if there are fewer."""
    share = size / max(1, rows.count())
    draw = F.pmod(F.xxhash64(id_column), F.lit(_HASH_RANGE))
    if share < 1:
        rows = rows.where(draw < int(share * _HASH_RANGE))
    return rows.orderBy(draw, id_column).limit(size)


def corpus_sum(rows: DataFrame, length: int, count: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all rows of a fixed-length vector that ``count`` computes for each batch.

    Every task adds up its own vector first; slices of these meet by slice
    number, so only ``length`` numbers reach the caller, whatever the input.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-length // _SLICE) * _SLICE)
        for batch in batches:
            total[:length] += count(batch)
        yield _slices(dict(enumerate(total.reshape(-1, _SLICE))))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[k] = totals.get(k, 0) + np.frombuffer(part.as_buffer())
        if totals:
            yield _slices(totals)

    schema = "slice int, part binary"
    slices = rows.mapInArrow(partial, schema).repartition(-(-length // _SLICE), "slice").mapInArrow(merged, schema)
    total = np.zeros(-(-length // _SLICE) * _SLICE)
    for row in slices.collect():
        total[row["slice"] * _SLICE : (row["slice"] + 1) * _SLICE] = np.frombuffer(row["part"])
    return total[:length]


def _slices(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(parts), pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())], ["slice", "part"]
    )


class FtrlProximal:
    """Follow-the-regularised-leader with a learning rate for each coordinate and an elastic-net penalty.

    A weight stays exactly zero until its accumulated gradient exceeds ``l1``.
    """

    def __init__(self, features: int, outputs: int, alpha: float, beta: float = 1.0, l1: float = 0.0, l2: float = 0.0):
        self.pull = np.zeros((features, outputs))
        self.squares = np.zeros((features, outputs))
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        shrunk = np.sign(pull) * self.l1 - pull
        return np.where(np.abs(pull) > self.l1, shrunk / ((self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2), 0.0)

    def update(self, at: np.ndarray, gradient: np.ndarray, weights: np.ndarray) -> None:
        squares = self.squares[at]
        grown = squares + gradient**2
        self.pull[at] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.alpha * weights
        self.squares[at] = grown


def temperature(logits: np.ndarray, answers: np.ndarray) -> float:
    """The divisor of the logits under which held-back answers are likeliest (logits: rows by classes)."""
    if not len(answers):
        return 1.0

    def loss(t: float) -> float:
        scaled = logits / t
        scaled = scaled - scaled.max(axis=1, keepdims=True)
        return float((np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(answers)), answers]).mean())

    return float(min(np.geomspace(0.05, 20, 121), key=loss))
