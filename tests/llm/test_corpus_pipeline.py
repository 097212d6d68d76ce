"""The pipeline's stages on a small table: what goes, what stays, and the columns in between."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import tables_dir


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    folder = tables_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.columns == docs.columns and kept.count() > 0.8 * docs.count()
        docs = kept
    assert docs.where(F.col("text").isNull() | ~F.col("text").rlike(r"\p{L}")).count() == 0
    assert docs.select("text").distinct().count() == docs.count()
    packed = corpus_pipeline.packed(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_take_an_empty_table(spark):
    folder = tables_dir("odd")
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_repeated_rows_become_one(spark):
    # Texts made up for the test.
    rows = [(1, "the same row twice in a table"), (1, "the same row twice in a table"), (2, "the same row twice in a table")]
    rows += [(3, "one id with a first text"), (3, "one id with quite another second text"), (None, "no id"), (None, "no id"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept": F.lit("clash"), "copy": F.lit("clash"), "doc": F.lit("clash")})
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.where("kept = 'clash' and copy = 'clash' and doc = 'clash'").count() == 6
    found = sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()))
    assert found == [(0, "no id"), (0, "no id"), (1, rows[0][1]), (3, rows[3][1]), (3, rows[4][1]), (4, "")]


def test_near_copies_go_from_80_percent(spark):
    # Texts made up for the test: 80 common shingles of 96 (83 percent), and of 104 (77 percent).
    def text(name, own):
        return " ".join([f"{name}{k}" for k in range(84)] + [f"own{own}-{k}" for k in range(8 if name == "a" else 12)])

    docs = spark.createDataFrame([(1, text("a", 1)), (2, text("a", 2)), (3, text("b", 3)), (4, text("b", 4))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()) == [1, 3, 4]


def test_only_the_copied_text_of_a_repeated_id_goes(spark):
    # Texts made up for the test.
    copied, longer = "a text that another document has too", "a text of its own that no other document has at all"
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, longer), (3, "short")], "doc_id long, text string")
    found = sorted(map(tuple, corpus_pipeline.without_near_duplicates(spark, docs, "").collect()))
    assert found == [(1, copied), (2, longer), (3, "short")]
