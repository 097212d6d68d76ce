"""One named job for each training-data operator over a folder of stored tables.

Each job reads ``documents``, ``labels`` or ``embeddings`` as Parquet, applies
its operator to every row and returns a compact result with checksums in place
of long outputs. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import (
    bit_slices,
    byte_pairs,
    collocations,
    exact_duplicates,
    language,
    near_duplicates,
    packing,
    quality,
    shuffling,
    toxicity,
    vantage_trees,
)
from hourcast.llm.fitting import in_fold

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
SHARDS = 8
# Least probability at which a document counts as toxic, and as of good quality.
TOXIC_FROM = 0.5
GOOD_FROM = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024 tokens."""
    tokens = byte_pairs.read_ranks(spark, _tokenizer("byte_bpe_50k.tiktoken"))
    placed = packing.pack_documents(_table(spark, tables_dir, "documents"), tokens, END_TOKEN, SEQUENCE_TOKENS)
    return placed.withColumnRenamed("checksum", "ids_crc32")


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order over eight shards whose row counts differ by one at most."""
    rows = shuffling.shuffle_into_shards(_table(spark, tables_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    return vantage_trees.nearest_vectors(_table(spark, tables_dir, "embeddings"))


def top_vector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest quantised scores of every 50th embedding."""
    return bit_slices.top_scores(_table(spark, tables_dir, "embeddings"))


def _judged(docs: DataFrame, score: Column, least: float) -> DataFrame:
    scored = docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of good quality, learned from four fifths of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality.fit_quality_model(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return _judged(docs, quality.quality_of(F.col("text"), model), GOOD_FROM)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learned from four fifths of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return _judged(docs, toxicity.toxicity_of(F.col("text"), model), TOXIC_FROM)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the bytes they decode to."""
    tokens = byte_pairs.read_ranks(spark, _tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, tables_dir, "documents").select("doc_id", byte_pairs.token_ids(F.col("text"), tokens).alias("ids"))
    both = encoded.select("doc_id", "ids", byte_pairs.decoded(F.col("ids"), tokens).alias("bytes"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's most likely language, learned from three quarters of the labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language.fit_language_model(docs, ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one to keep."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
