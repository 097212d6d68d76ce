"""From raw documents to packed training sequences, one stored table per stage.

``STAGES`` lists the stages in order. Each takes the session, the documents its
predecessor kept and the folder of input tables, and returns a DataFrame;
:func:`run` writes it as Parquet in the shared checkpoint folder and hands it,
read again, to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm import byte_pairs, language, near_duplicates, packing, toxicity
from hourcast.llm.jobs import END_TOKEN, SEQUENCE_TOKENS, TOXIC_FROM
from hourcast.session import new_workspace

# Documents whose most likely language is less probable than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5
# Documents that share this much of their shingles are near copies. At 80 percent
# the search for candidates misses a pair with probability 5e-5.
NEAR_COPY_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the labelled languages.

    Null texts, texts without letters and texts that fit no language well go.
    """
    model = language.fit_language_model(docs, F.lit(True))
    # A text of no known language has score 0.
    return docs.where(language.language_of(F.col("text"), model)["score"] >= LEAST_LANGUAGE_SCORE)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat both id and text one stays; rows without an id all stay.
    Different texts of one id are judged each on its own.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = near_duplicates.near_duplicates(docs.select(key.alias("key"), "text"), "key", percent=NEAR_COPY_PERCENT)
    gone = groups.where("not kept").select(F.col("key.doc_id").alias("gone_id"), F.col("key.text").alias("gone_text"))
    kept = docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_text"]), "left_anti")
    # The join has already brought equal rows together, so numbering them needs no further shuffle.
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    numbered = kept.select(F.struct(*docs.columns).alias("doc"), F.row_number().over(same).alias("copy"))
    return numbered.where("copy = 1 or doc.doc_id is null").select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all remaining documents in training sequences."""
    tokens = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack_documents(docs, tokens, END_TOKEN, SEQUENCE_TOKENS)


STAGES = [
    ("known_language", known_language),
    ("not_toxic", not_toxic),
    ("without_near_duplicates", without_near_duplicates),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
