"""Toxicity scores by FTRL-proximal logistic regression over hashed word features.

A text's features are its distinct words, word pairs and pairs with one word
skipped between them. The L1 penalty leaves few non-zero weights, so the
model that travels to the tasks stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.fitting import FtrlProximal, bounded_sample
from hourcast.llm.text_arrays import TextChunk, lower_ascii, mixed, run_hashes, runs, text_chunks

FEATURE_BITS = 20
# Labelled documents that the regression is fitted on, at most.
SAMPLE_SIZE = 10_000
EPOCHS = 4


@dataclass
class ToxicityModel:
    """The non-zero weights by feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _word_bytes() -> np.ndarray:
    """Letters, digits and every byte beyond ASCII build words; all else separates."""
    table = np.zeros(256, np.uint8)
    table[128:] = table[48:58] = table[65:91] = table[97:123] = 1
    return table


def word_features(chunk: TextChunk) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words, pairs and skip pairs: all features, and each text's first and end position."""
    starts, ends, first = runs(chunk, _word_bytes())
    words = run_hashes(chunk, starts, ends, fold=lower_ascii())
    shift = np.uint64(64 - FEATURE_BITS)
    for gap in (0, 1, 2):
        codes = words if not gap else mixed(words[:-gap] * np.uint64(3) + words[gap:] * np.uint64(5) + np.uint64(gap))
        begin = np.minimum(first[:-1], len(codes))
        yield (codes >> shift).astype(np.int64), begin, np.maximum(begin, first[1:] - gap)


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for chunk in text_chunks(batch.column(2)):
            kinds = list(word_features(chunk))
            found += [np.unique(np.concatenate([f[a[k] : b[k]] for f, a, b in kinds])).astype(np.int32).tobytes() for k in range(chunk.rows)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["answer", "draw", "features"])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_size: int = SAMPLE_SIZE,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 0 or 1, at most ``sample_size`` of them."""
    labels = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).cast("int").alias("answer"))
    chosen = bounded_sample(labels, id_column, sample_size)
    texts = docs.select(id_column, F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(chosen), id_column).select("answer", F.xxhash64(id_column).alias("draw"), "text")
    rows = sample.mapInArrow(_distinct_features, "answer int, draw long, features binary").collect()
    size = 1 << FEATURE_BITS
    model = FtrlProximal(size + 1, 1, alpha=2.0, l1=6.0)
    rows.sort(key=lambda r: (r["draw"], r["features"]))
    for _ in range(EPOCHS):
        for row in rows:
            at, answer = np.append(np.frombuffer(row["features"], np.int32), size), row["answer"]
            weights = model.weights(at)
            error = 1 / (1 + np.exp(-weights.sum().clip(-30, 30))) - answer
            model.update(at, np.full_like(weights, error), weights)
    weights = model.weights()[:, 0]
    kept = np.flatnonzero(weights[:-1])
    return ToxicityModel(kept, weights[kept], float(weights[-1]))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; a null or empty text has the model's base probability."""
    return F.arrow_udf(_scorer(model), "double")(text)


def _scorer(model: ToxicityModel) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        weighted = weights != 0
        logits = [np.zeros(0)]
        for chunk in text_chunks(texts):
            hits = []
            for features, begin, end in word_features(chunk):
                at = np.flatnonzero(weighted[features])
                row = np.searchsorted(begin, at, side="right") - 1
                inside = at < end[row]
                hits.append(row[inside] << FEATURE_BITS | features[at[inside]])
            hits = np.unique(np.concatenate(hits))
            logits.append(np.bincount(hits >> FEATURE_BITS, weights[hits & ((1 << FEATURE_BITS) - 1)], minlength=chunk.rows))
        return pa.array(1 / (1 + np.exp(-(np.concatenate(logits) + model.bias).clip(-30, 30))))

    return score
