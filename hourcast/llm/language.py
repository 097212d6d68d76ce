"""Language identification by sparse multinomial regression on character n-grams.

Character pairs and triples are hashed to a fixed number of features and
weighted by TF-IDF, with document frequencies counted over all documents that
may be learned from.
The regression is trained with FTRL-proximal under an elastic-net penalty and
its probabilities are calibrated with a temperature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.fitting import FtrlProximal, bounded_sample, corpus_sum, temperature
from hourcast.llm.text_arrays import TextChunk, text_chunks

FEATURES = 1 << 16
# Labelled documents that the regression is fitted on, at most.
SAMPLE_SIZE = 6_000
EPOCHS = 3
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Weights per feature and language, with inverse document frequencies and temperature folded in."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def char_ngrams(chunk: TextChunk) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For pairs and for triples: the feature at each character, and each text's first and end position."""
    starts = np.zeros(len(chunk.data) + 1, np.int64)
    np.cumsum((chunk.data & 0xC0) != 0x80, out=starts[1:])
    bounds = starts[chunk.offsets]
    chars = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = chars + np.uint32(32) * ((chars >= 65) & (chars <= 90))
    pair = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA77)
    triple = (pair[:-1] ^ (pair[:-1] >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + chars[2:] * np.uint32(0xC2B2AE3D)
    for n, code in ((2, pair), (3, triple)):
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x297A2D39)
        first = np.minimum(bounds[:-1], len(code))
        yield code >> np.uint32(16), first, np.maximum(first, bounds[1:] - n + 1)


def _document_features(column: pa.Array) -> Iterator[np.ndarray]:
    for chunk in text_chunks(column):
        (pairs, p0, p1), (triples, t0, t1) = char_ngrams(chunk)
        for k in range(chunk.rows):
            yield np.concatenate([pairs[p0[k] : p1[k]], triples[t0[k] : t1[k]]])


def _document_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    total, seen = np.zeros(FEATURES), np.zeros(FEATURES, bool)
    for features in _document_features(batch.column(0)):
        seen[features] = True
        total[seen] += 1
        seen[features] = False
    return total


def fit_language_model(
    docs: DataFrame,
    labelled: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    sample_size: int = SAMPLE_SIZE,
) -> LanguageModel:
    """Learn from the rows where ``labelled`` holds and the language is not null.

    Document frequencies cover every text where ``labelled`` holds; the
    regression sees at most ``sample_size`` of these rows. Rows that repeat an
    id are examples of their own. Without labelled rows the model knows no
    language and answers ``und``.
    """
    known = docs.where(labelled & F.col(language_column).isNotNull())
    frequencies = corpus_sum(known.select(text_column), FEATURES, _document_frequencies)
    idf = np.log((1 + known.select(id_column).count()) / (1 + frequencies)) + 0.1

    chosen = bounded_sample(known.select(id_column, language_column), id_column, sample_size).select(id_column)
    sample = known.join(F.broadcast(chosen), id_column, "left_semi").select(
        F.col(language_column).alias("language"), F.xxhash64(id_column).alias("draw"), text_column
    )
    rows = sorted(sample.mapInArrow(_counted, "language string, draw long, features binary, counts binary").collect(), key=lambda r: (r["draw"], r["features"]))
    languages = sorted({r["language"] for r in rows})
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), np.zeros(0))

    def example(row) -> tuple[np.ndarray, np.ndarray, int]:
        # Unpacked anew at each visit: unpacked rows would take several times their memory.
        at = np.frombuffer(row["features"], np.uint16).astype(np.int64)
        share = np.frombuffer(row["counts"], np.uint32) * idf[at]
        return at, 100 * share / max(share.sum(), 1e-9), languages.index(row["language"])

    held_back = rows[::5] if len(rows) >= 50 else []
    training = [r for k, r in enumerate(rows) if k % 5 or not held_back]

    model = FtrlProximal(FEATURES + 1, len(languages), alpha=0.1, l1=0.05, l2=0.1)
    for _ in range(EPOCHS):
        for at, x, answer in map(example, training):
            at, x = np.append(at, FEATURES), np.append(x, 1.0)
            weights = model.weights(at)
            odds = x @ weights
            odds = np.exp(odds - odds.max())
            odds /= odds.sum()
            odds[answer] -= 1
            model.update(at, x[:, None] * odds, weights)
    weights = model.weights()
    logits = np.array([x @ weights[at] + weights[-1] for at, x, _ in map(example, held_back)]).reshape(-1, len(languages))
    t = temperature(logits, np.array([languages.index(r["language"]) for r in held_back], int))
    return LanguageModel(languages, idf, 100 * weights[:-1] / t, weights[-1] / t)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, counts = [], []
        for found in _document_features(batch.column(2)):
            at, n = np.unique(found, return_counts=True)
            features.append(at.astype(np.uint16).tobytes())
            counts.append(n.astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(features, pa.binary()), pa.array(counts, pa.binary())],
            ["language", "draw", "features", "counts"],
        )


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language`` and ``score``, its calibrated probability.

    A null text or one without any letter is ``und`` with score 0.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    best = F.arrow_udf(_scorer(model), "language string, score double")(text)
    return F.when(text.rlike(r"\p{L}"), best).otherwise(
        F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    )


def _scorer(model: LanguageModel) -> Callable[[pa.Array], pa.Array]:
    tables = [np.ascontiguousarray(column, np.float32) for column in (model.idf[:, None] * model.weights).T]
    idf = model.idf.astype(np.float32)
    names, bias = np.array(model.languages), model.bias

    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(tables) + 1))]
        for chunk in text_chunks(texts):
            sums = np.zeros((chunk.rows, len(tables) + 1))
            for features, first, end in char_ngrams(chunk):
                for k, table in enumerate([*tables, idf]):
                    running = np.zeros(len(features) + 1)
                    np.cumsum(table[features], out=running[1:])
                    sums[:, k] += running[end] - running[first]
            found.append(sums)
        sums = np.concatenate(found)
        logits = sums[:, :-1] / np.maximum(sums[:, -1:], 1e-9) + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        return pa.StructArray.from_arrays([pa.array(names[best].tolist(), pa.string()), pa.array(1 / odds.sum(axis=1))], ["language", "score"])

    return score
