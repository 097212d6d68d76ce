"""The conversation trie against grouping by every opening, on invented turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from hourcast.llm.prefix_trie import conversation_trie, ids_digest

SCHEMA = "conv_id long, position int, role string, text string, key string, depth int"


def openings(conversations):
    """One tuple per distinct opening, as the trie describes it, found by listing them all."""
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, convs in members.items():
        for depth in range(len(opening) + 1):
            saved[opening[:depth]] += (len(convs) - 1) * len(opening[-1][1].encode()) if opening else 0
            leaves[opening[:depth]] += not children[opening]
    for opening, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(opening))
        parent = members[opening[:-1]][0] if opening else None
        figures = (len(convs), children[opening], leaves[opening], saved[opening])
        yield (convs[0], parent, len(opening), *figures, hashlib.sha256(ends.encode()).hexdigest() if ends else None)


def found(turns):
    trie = conversation_trie(turns)
    rows = trie.nodes.join(ids_digest(trie.ends), "node", "left")
    return sorted(map(repr, map(tuple, rows.drop("node", "parent").collect())))


def test_trie_matches_all_openings(spark):
    draw = random.Random(11)
    conversations = {}
    for conv in range(160):
        base = conversations.get(draw.randrange(conv), []) if conv else []
        kept = base[: draw.randrange(len(base) + 1)]
        conversations[conv] = kept + [(draw.choice(["user", ""]), draw.choice(["é", "", "yes"])) for _ in range(draw.choice([0, 0, 1, 2, 30]))]
    conversations |= {200 + k: list(conversations[5]) for k in range(40)} | {300: [("user", "x" * 100_000)] * 70, 301: [("user", "x" * 100_000)] * 64}
    # An empty role or text stands for a null one.
    rows = [(c, k + 1, r or None, t or None, "clash", 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rows += [(c, 0, None, None, "clash", 1) for c in conversations] + [(None, 1, "user", "no conversation", "clash", 1)]
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(6)) == sorted(map(repr, openings(conversations)))


def test_trie_of_one_conversation_and_of_none(spark):
    turns = spark.createDataFrame([(4, 0, None, None, "", 1)], SCHEMA)
    assert found(turns) == [repr((4, None, 0, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest()))]
    assert found(turns.limit(0)) == []
