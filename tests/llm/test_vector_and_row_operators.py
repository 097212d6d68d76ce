"""Vector searches, shuffling and quotation linking against brute force on small invented rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm import bit_slices, shuffling, vantage_trees
from hourcast.llm.components import connected_components
from hourcast.llm.quotations import link_quotations, passages
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(size=8)]) for i in range(400)]
    rows += [(i, rows[20][1]) for i in range(400, 440)]
    odd = [(440, None), (460, [0.0] * 8), (480, [math.nan] * 8), (500, [None] + [1.0] * 7), (520, [math.inf] + [0.0] * 7), (540, []), (None, [1.0] * 8)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def brute(rows, every, k, score):
    found = []
    for query, q in rows:
        if query % every == 0:
            best = sorted((-score(q, v), i) for i, v in rows if i != query)[:k]
            found += [(query, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(found)


def test_vantage_trees_are_exact_without_relaxation(vectors):
    rows, table = vectors
    found = sorted(map(tuple, vantage_trees.nearest_vectors(table, relaxation=1.0).collect()))
    expected = brute(rows, 20, 20, lambda a, b: sum(x * y for x, y in zip(a, b)))
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in found], [r[3] for r in expected], rtol=0, atol=1e-12)


def test_vantage_trees_recall_with_relaxation():
    draw = np.random.default_rng(0)
    points, queries = draw.normal(size=(4000, 16)), draw.normal(size=(50, 16))
    exact = np.argsort(((queries[:, None] - points) ** 2).sum(axis=2), axis=1)[:, :20]
    tree = vantage_trees.VantageTree(points, leaf=32)
    assert all(set(a) == set(b) for a, b in zip(tree.nearest(queries, 20, 1.0), exact))
    recall = np.mean([len(set(a) & set(b)) / 20 for a, b in zip(tree.nearest(queries, 20, vantage_trees.RELAXATION), exact)])
    assert recall >= 0.9


def test_bit_slices_match_brute_force(vectors):
    rows, table = vectors
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows] + [(460, [0] * 8)]
    found = sorted(map(tuple, bit_slices.top_scores(table, every=20).collect()))
    assert found == brute(rows, 20, 5, lambda a, b: sum(x * y for x, y in zip(a, b)))


def test_searches_of_an_empty_table(vectors):
    empty = vectors[1].limit(0)
    assert vantage_trees.nearest_vectors(empty).count() == bit_slices.top_scores(empty).count() == 0


def test_shuffle_has_exact_sizes_and_keeps_all_rows(spark, tmp_path):
    rows = spark.range(0, 1003, 1, 7).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("id"), F.lit("clash").alias("slot"))
    rows.write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    found = shuffling.shuffle_into_shards(stored, 8).collect()
    assert sorted(r.id or -1 for r in found) == sorted(r.id or -1 for r in rows.collect())
    sizes = [sum(r.shard == s for r in found) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in enumerate(sizes))
    empty = stored.limit(0)
    empty.write.parquet(f"{tmp_path}/empty")
    assert shuffling.shuffle_into_shards(spark.read.parquet(f"{tmp_path}/empty"), 8).count() == 0


def test_communication_matrix_follows_the_hypergeometric_law():
    draws = np.array([shuffling.communication_matrix([30, 50, 20], 4, seed)[0, 0] for seed in range(3000)])
    assert abs(draws.mean() - 7.5) < 0.15 and abs(draws.var() - 30 * 0.25 * 0.75 * 70 / 99) < 0.4
    draw = np.random.default_rng(1)
    large = np.array([shuffling.hypergeometric(draw, 4 * 10**9, 8 * 10**9, 3000) for _ in range(3000)])
    assert abs(large.mean() - 1000) < 3 and abs(large.var() / (3000 * 2 / 9) - 1) < 0.12


def test_permutation_is_a_bijection():
    for size in (1, 2, 3, 17, 1000):
        image = shuffling.permuted(np.arange(size), np.full(size, size), np.full(size, 9, np.uint64))
        assert sorted(image) == list(range(size))


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(50, 52), (52, 51), (51, 50), (60, 60)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {50: 50, 51: 50, 52: 50}


# Made-up mails for the tests.
MAILS = [
    (1, "list", "Shall we meet on\nMonday?"),
    (2, "list", "On Friday, Ann wrote:\n> Shall we meet\n> on Monday?\n\nMonday is fine."),
    (3, "list", "Bob wrote:\n> Ann wrote:\n>> shall we  meet on Monday?\n> Monday is fine.\nSee you then."),
    (4, "list", "> Shall we meet on Monday?\nTuesday is better."),
    (5, "list", "> nobody said this\nWhat?"),
    (6, "other", "> Monday is fine.\nNot this list."),
    (7, "list", None),
    (7, "list", None),
    (8, "list", ""),
    (None, "list", "lost"),
]


def test_quotations_rebuild_conversations(spark):
    mails = spark.createDataFrame([(*m, "x") for m in MAILS], "id long, folder string, text string, depth string")
    rows = {r.id: r for r in link_quotations(mails, [F.col("id")], "id", within=["folder"]).collect()}
    assert {i: r.reply_to for i, r in rows.items()} == {1: None, 2: 1, 3: 2, 4: 1, 5: None, 6: None, 7: None, 8: None}
    assert {i: (r.conversation_id, r.depth, r.position) for i, r in rows.items() if i < 5} == {1: (1, 0, 1), 2: (1, 1, 2), 4: (1, 1, 3), 3: (1, 2, 4)}
    assert rows[3].text == "See you then." and rows[2].text == "Monday is fine." and rows[7].text == ""
    assert (rows[3].linked_quotes, rows[3].unlinked_quotes, rows[5].unlinked_quotes) == (2, 0, 1)
    assert link_quotations(mails.limit(0), [F.col("id")], "id").count() == 0


def test_passages_by_level():
    assert passages("a\nb\n\n> c\n> > d\ne") == [(0, "a\nb"), (1, "c"), (2, "d"), (0, "e")]


def test_quotations_of_equal_words_follow_the_deeper_quotation(spark):
    # Mails made up for the test: two questions get the same answer, and both answers are answered.
    texts = [
        "Shall we meet on Monday?",
        "Shall we move to Rome?",
        "Fine with me.\n> Shall we meet on Monday?",
        "Fine with me.\n> Shall we move to Rome?",
        "Then Monday.\n> Fine with me.\n>> Shall we meet on Monday?",
        "Then Rome.\n> Fine with me.\n>> Shall we move to Rome?",
        "Which one?\n> Fine with me.",
        "Good.\n> Then Rome.\n>\n> Fine with me.",
    ]
    mails = spark.createDataFrame(list(enumerate(texts, start=1)), "id long, text string")
    found = {r.id: (r.reply_to, r.conversation_id) for r in link_quotations(mails, [F.col("id")], "id").collect()}
    assert found == {1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (2, 2), 5: (3, 1), 6: (4, 2), 7: (4, 2), 8: (6, 2)}


def test_vantage_trees_recall_on_stored_embeddings(spark):
    table = spark.read.parquet(f"{tables_dir('sf0.01')}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.where("embedding is not null").collect()]
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = {}
    for r in vantage_trees.nearest_vectors(table).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for query, ids_found in found.items():
        products = points @ points[ids == query][0]
        products[ids == query] = -np.inf
        hits.append(len(ids_found & set(ids[np.argsort(-products)[:20]].tolist())) / 20)
    assert len(hits) == (ids % 20 == 0).sum() and np.mean(hits) >= 0.9
