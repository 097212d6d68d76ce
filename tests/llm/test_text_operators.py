"""Training-data operators on texts, against plain-Python versions on small invented rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from hourcast.llm import byte_pairs, jobs, language, near_duplicates, packing, quality, toxicity
from hourcast.llm.fitting import in_fold
from tests.conftest import tables_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Invented texts with the odd cases: null, empty, blank, short, repeated, very long, mixed scripts.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "One", "it's  what we'll say\n\n now", "漢字 mixed ÉTÉ 12½ 🙂", "a" * 70_000, "no end " * 20_000, " 's 'S !'s don't've",
]


def documents(spark, texts, ids=None):
    rows = [(i if ids is None else ids[i], t, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, bucket int")


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets, percent=85):
    lowest = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            old, new = max(lowest[a], lowest[b]), min(lowest[a], lowest[b])
            lowest = {i: new if c == old else c for i, c in lowest.items()}
    return lowest


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = list(ODD_TEXTS) + ["one", "ONE"]
    for _ in range(12):
        base = [draw.choice(vocabulary) for _ in range(draw.randrange(6, 120))]
        for _ in range(9):
            copy = list(base)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    expected = {(i, len(sets[i]), c, i == c) for i, c in components(sets).items()}
    assert {tuple(r) for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()} == expected


def test_texts_without_likely_copies_are_sorted_out_where_they_lie(spark):
    docs = spark.range(20_000).selectExpr("id", "repeat('long ', 100) text")
    found = near_duplicates._marked(docs, spark.range(0, 20_000, 10))
    assert "partitioning(id" not in found._jdf.queryExecution().executedPlan().toString()
    ids = {r.id for r in found.select("id").collect()}
    assert set(range(0, 20_000, 10)) <= ids and len(ids) < 2_100


def test_near_duplicates_among_many_texts_that_share_a_passage(spark):
    # Texts made up for the test: all share a passage, only the last two are near copies.
    passage = [f"p{k}" for k in range(404)]
    texts = [" ".join(passage + [f"o{i}-{k}" for k in range(58 + i % 9)]) for i in range(250)]
    texts += [" ".join(passage + [f"t{i}-{k}" for k in range(32)]) for i in range(2)]
    expected = components({i: shingles(t) for i, t in enumerate(texts)})
    assert expected == {i: min(i, 250) for i in range(252)}
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()} == expected


def test_copies_of_a_form_letter_need_few_comparisons(spark, monkeypatch):
    # Letters made up for the test: a fixed text with three fields, each filled with one of ten words.
    draw = random.Random(3)
    texts = []
    for _ in range(500):
        letter = [f"w{k}" for k in range(110)]
        for field in (20, 55, 90):
            letter.insert(field, f"field{field}is{draw.randrange(10)}")
        texts.append(" ".join(letter))
    compared = []
    confirmed = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda edges, *rest: compared.append(edges.count()) or confirmed(edges, *rest))
    monkeypatch.setattr(near_duplicates, "EDGES_PER_COPY", 20)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert found == components({i: shingles(t) for i, t in enumerate(texts)})
    assert sum(compared) < 15 * len(texts)


def thue_morse(letters, size=1024):
    return "".join(letters[k.bit_count() % 2] for k in range(size))


def test_words_of_regular_structure_stay_apart(spark):
    # Words made up for the test, which polynomial hashes confuse.
    words = [thue_morse("ab"), thue_morse("ba")]
    docs = documents(spark, [f"one two {w} three four five" for w in words])
    assert [r.kept for r in near_duplicates.near_duplicates(docs).collect()] == [True, True]
    ranks = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: k for k, t in enumerate(ranks)}, special_tokens={})
    found = [ids.tolist() for ids in byte_pairs.Encoder(ranks).encode(pa.array(words))]
    assert found == [reference.encode_ordinary(w) for w in words]


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "x", "a b c d e f"], [3, 3, None, 1])
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == [(1, 2, 1, True), (3, 2, 1, False)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokens(spark):
    return byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_encoding_equals_the_reference_library_and_decodes(spark, tokens):
    draw = random.Random(1)
    texts = ODD_TEXTS + ["".join(draw.choice(" \n\t'srevmldtTé1½!?漢 ab") for _ in range(draw.randrange(40))) for _ in range(3000)]
    oracle = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks={t: r for r, t in enumerate(tokens)}, special_tokens={})
    rows = documents(spark, texts).select("doc_id", byte_pairs.token_ids(F.col("text"), tokens).alias("ids"))
    for r in rows.withColumn("back", byte_pairs.decoded(F.col("ids"), tokens)).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == oracle.encode_ordinary(text)
        assert bytes(r.back).decode() == text


def test_round_trip_job(spark):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables_dir('odd')}/documents.parquet").collect()}
    rows = jobs.byte_pair_round_trip(spark, tables_dir("odd")).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in docs.items()}


def test_best_two_fit_uses_every_piece_once():
    draw = random.Random(2)
    for _ in range(200):
        capacity = draw.choice([7, 40, 1024])
        counts = {length: draw.randrange(1, 40) for length in draw.sample(range(1, capacity + 1), min(capacity, 30))}
        used = defaultdict(int)
        for layout, times in packing.best_two_fit(counts, capacity):
            assert sum(layout) <= capacity and times > 0
            for length in layout:
                used[length] += times
        assert used == counts
    # Greedy filling would leave 6 + 3 = 9 of 10; two pieces of 2 fill the bin.
    assert packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)


def test_packed_pieces_cover_all_tokens(spark, tokens):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ODD_TEXTS + ["same text"] * 50
    rows = packing.pack_documents(documents(spark, texts), tokens, 2, 64).toPandas()
    for doc_id, pieces in rows.groupby("doc_id"):
        ids = np.array(library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        pieces = pieces.sort_values("piece")
        assert pieces.piece.tolist() == list(range(len(pieces))) and (pieces.length[1:] == 64).all()
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all() and pieces.length.sum() == len(ids)
        assert [zlib.crc32(ids[s : s + n]) for s, n in zip(pieces.start, pieces.length)] == pieces.checksum.tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (rows.offset == ends - rows.length).all() and ends.max() <= 64
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) + 1
    assert packing.pack_documents(documents(spark, texts).limit(0), tokens, 2).count() == 0


def test_languages_of_held_out_documents(spark):
    found = jobs.document_languages(spark, tables_dir("sf0.01"))
    known = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    rows = found.join(known, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)


def test_classifiers_on_odd_and_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("lang", F.lit("xx"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), (F.col("doc_id") % 2).alias("quality"))
    speech = language.fit_language_model(docs, F.lit(True))
    harm, worth = toxicity.fit_toxicity_model(docs, labels), quality.fit_quality_model(docs, labels)
    text = F.col("text")
    rows = docs.select("doc_id", language.language_of(text, speech).alias("l"), toxicity.toxicity_of(text, harm).alias("t"), quality.quality_of(text, worth).alias("q")).collect()
    assert [r.l.language for r in sorted(rows)] == ["und"] * 3 + ["xx"] * (len(ODD_TEXTS) - 3)
    assert all(0 <= v <= 1 for r in rows for v in (r.l.score, r.t, r.q))
    nothing = docs.limit(0)
    assert language.fit_language_model(nothing, F.lit(True)).languages == []
    assert docs.select(quality.quality_of(text, quality.fit_quality_model(nothing, labels)).alias("q")).distinct().first().q == 0.5
    assert docs.select(toxicity.toxicity_of(text, toxicity.fit_toxicity_model(nothing, labels)).alias("t")).distinct().first().t == 0.5


def test_toxicity_finds_marked_words(spark):
    # Invented vocabulary: a text is labelled toxic if it holds the made-up word "grobnik".
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["ba", "lu", "ti", "ro", "ne", "ka"]) for _ in range(30)) + (" grobnik" if i % 4 == 0 else "") for i in range(600)]
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where(~in_fold("doc_id", 5, 0)))
    rows = docs.where(in_fold("doc_id", 5, 0)).select("doc_id", toxicity.toxicity_of(F.col("text"), model).alias("p")).collect()
    assert all((r.p >= 0.5) == (r.doc_id % 4 == 0) for r in rows)
    assert len(model.features) < 2000


def test_quality_of_held_out_documents(spark):
    scored = jobs.quality_scores(spark, tables_dir("sf0.01"))
    rows = scored.join(spark.read.parquet(f"{tables_dir('sf0.01')}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = [r.score for r in rows if r.quality], [r.score for r in rows if not r.quality]
    assert np.mean([g > b for g in good for b in bad]) >= 0.9
