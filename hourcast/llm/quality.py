"""Text quality scores from random-indexing word vectors and a small neural network.

Every word owns a fixed sparse random vector. A word's context vector is the
sum of its neighbours' random vectors over the whole corpus, so words used
alike get similar vectors. A document is the mean of its words' vectors; a
network with one hidden layer turns it into a probability that a temperature
calibrates. Words are hashed to a fixed number of rows, which bounds the table
of vectors whatever the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.fitting import bounded_sample, corpus_sum, temperature
from hourcast.llm.text_arrays import TextChunk, byte_classes, mixed, run_hashes, runs, text_chunks

WORD_BITS = 13
DIMENSIONS = 32
HIDDEN = 24
# Labelled documents that the network is fitted on, at most.
SAMPLE_SIZE = 12_000
EPOCHS = 60


@dataclass
class QualityModel:
    """Word vectors, the scaling of pooled vectors, and the network's two layers."""

    words: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def word_rows(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """The vector row of each word or run of symbols, and each text's first position (and the end)."""
    symbols = bytes(c for c in range(33, 127) if not chr(c).isalnum())
    starts, ends, first = runs(chunk, byte_classes(space=b"\x20\x09\x0a\x0b\x0c\x0d", symbols=symbols))
    return (run_hashes(chunk, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64), first


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs of the non-zero components of each word's random vector."""
    draw = mixed(np.arange(2 << WORD_BITS, dtype=np.uint64) + np.uint64(11)).reshape(-1, 2)
    return (draw % np.uint64(DIMENSIONS)).astype(np.int64), np.where(draw >> np.uint64(63), 1.0, -1.0)


def _contexts(batch: pa.RecordBatch) -> np.ndarray:
    places, signs = _random_vectors()
    size = DIMENSIONS << WORD_BITS
    total = np.zeros(size)
    for chunk in text_chunks(batch.column(0)):
        rows, first = word_rows(chunk)
        joined = np.ones(len(rows), bool)
        joined[first[first < len(rows)]] = False
        right = np.flatnonzero(joined)
        for word, neighbour in ((rows[right], rows[right - 1]), (rows[right - 1], rows[right])):
            for k in (0, 1):
                total += np.bincount(word * DIMENSIONS + places[neighbour, k], signs[neighbour, k], minlength=size)
    return total


def pooled(chunk: TextChunk, words: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without words."""
    rows, first = word_rows(chunk)
    result = np.zeros((chunk.rows, words.shape[1]), np.float32)
    filled = np.flatnonzero(first[1:] > first[:-1])
    if len(filled):
        result[filled] = np.add.reduceat(words[rows], first[filled], axis=0)
        result[filled] /= (first[1:] - first[:-1])[filled, None]
    return result


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_size: int = SAMPLE_SIZE,
) -> QualityModel:
    """Build word vectors from every text and fit the network on documents that ``labels`` marks 0 or 1.

    At most ``sample_size`` labelled documents are used. Without any, every
    text scores one half.
    """
    contexts = corpus_sum(docs.select(text_column), DIMENSIONS << WORD_BITS, _contexts).reshape(-1, DIMENSIONS)
    words = (contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    labels = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).cast("int").alias("answer"))
    chosen = bounded_sample(labels, id_column, sample_size)
    texts = docs.select(id_column, F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(chosen), id_column).select("answer", F.xxhash64(id_column).alias("draw"), "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [v.tobytes() for chunk in text_chunks(batch.column(2)) for v in pooled(chunk, words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["answer", "draw", "vector"])

    rows = sorted(sample.mapInArrow(vectors, "answer int, draw long, vector binary").collect(), key=lambda r: (r["draw"], r["vector"]))
    x = np.array([np.frombuffer(r["vector"], np.float32) for r in rows], np.float64).reshape(-1, DIMENSIONS)
    y = np.array([r["answer"] for r in rows], int)
    mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(DIMENSIONS), np.ones(DIMENSIONS))
    return QualityModel(words, mean, spread, _fit_network((x - mean) / spread, y))


def _fit_network(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two dense layers trained with Adam on minibatches; the second is divided by the temperature."""
    draw = np.random.default_rng(0)
    layers = [draw.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.zeros(1)]
    layers[2][:] = draw.normal(0, HIDDEN**-0.5, (HIDDEN, 1)) if len(x) else 0
    held_back = np.arange(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), bool)
    train = np.flatnonzero(~held_back)
    slow, fast, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(EPOCHS):
        draw.shuffle(train)
        for at in np.array_split(train, -(-len(train) // 256)) if len(train) else []:
            hidden = np.tanh(x[at] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]).clip(-30, 30))) - y[at, None]) / len(at)
            back = error @ layers[2].T * (1 - hidden**2)
            step += 1
            for k, g in enumerate((x[at].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                g = g + 1e-4 * layers[k]
                slow[k] += 0.1 * (g - slow[k])
                fast[k] += 0.001 * (g**2 - fast[k])
                layers[k] -= 0.01 * (slow[k] / (1 - 0.9**step)) / (np.sqrt(fast[k] / (1 - 0.999**step)) + 1e-8)
    logits = np.tanh(x[held_back] @ layers[0] + layers[1]) @ layers[2] + layers[3]
    t = temperature(np.hstack([np.zeros_like(logits), logits]), y[held_back])
    return layers[0], layers[1], layers[2] / t, layers[3] / t


def quality_of(text: Column, model: QualityModel) -> Column:
    """The probability that a text is of good quality; null counts as an empty text."""
    return F.arrow_udf(_scorer(model), "double")(text)


def _scorer(model: QualityModel) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        first, shift, second, bias = model.layers
        logits = [np.zeros(0)]
        for chunk in text_chunks(texts):
            x = (pooled(chunk, model.words) - model.mean) / model.spread
            logits.append((np.tanh(x @ first + shift) @ second + bias)[:, 0])
        return pa.array(1 / (1 + np.exp(-np.concatenate(logits).clip(-30, 30))))

    return score
