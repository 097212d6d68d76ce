"""Exact duplicates, counting quotient filters and phrase mining, against plain-Python versions on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hourcast.llm.collocations import collocations
from hourcast.llm.exact_duplicates import exact_duplicates, merged_summary
from hourcast.llm.quotient_filters import merged, packed, permuted, restored, unpacked


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates_match_grouping_by_text(spark):
    # Texts made up for the test; a third of all rows share one text, so its digest is a frequent one.
    draw = random.Random(3)
    texts = ["Same Text", "same text"] * 150 + [None, "", " ", "É", "é", "x" * 100_000] + [f"text {draw.randrange(200)}" for _ in range(600)]
    rows = [(i * 7 % 1009, t, "clash") for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[lowered(text)].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    for counters in (4, 1024):
        assert {tuple(r) for r in exact_duplicates(docs, counters=counters).collect()} == expected


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in found if r.kept) == [(0, None, 2), (1, 1, 3)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_summaries_never_miss_a_frequent_key():
    draw = np.random.default_rng(1)
    stream = np.append(draw.integers(0, 5000, 8000), np.full(1000, 7))
    draw.shuffle(stream)
    keys, counts = stream[:0], stream[:0]
    for part in np.array_split(stream, 30):
        keys, counts = merged_summary(np.append(keys, part), np.append(counts, np.ones(len(part), int)), 20)
        assert len(keys) <= 20
    assert 1000 - len(stream) / 21 <= counts[keys == 7][0] <= 1002 + (stream == 7).sum() - 1000


@pytest.mark.parametrize("bits", [1, 2, 9, 30, 47, 64])
def test_quotient_filters_give_back_keys_and_counts(bits):
    draw = np.random.default_rng(bits)
    for size in (0, 1, 7, 3000):
        keys = np.unique(draw.integers(0, (1 << bits) - 1, size, np.uint64, endpoint=True))
        mixed = permuted(keys, bits)
        assert (restored(mixed, bits) == keys).all()
        mixed, counts = np.sort(mixed), draw.integers(1, 600, len(keys))
        again = unpacked(packed(mixed, counts, bits), bits)
        assert (again[0] == mixed).all() and (again[1] == counts).all()
        both = merged([again, (mixed[::2], counts[::2])])
        assert (both[0] == mixed).all() and both[1].sum() == counts.sum() + counts[::2].sum()


def phrases(rows, least, longest, top):
    counts, sizes = defaultdict(Counter), Counter()
    for language, text in rows:
        language = language or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", lowered(text)):
            words = re.findall(r"[^ \t]+", piece)
            sizes[language] += len(words)
            for m in range(1, longest + 1):
                counts[language].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    for language, count in counts.items():
        often = {p: a for p, a in count.items() if a >= least}
        found = []
        for p, a in often.items():
            inside = any(b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items())
            if len(p) > 1 and not inside:
                cuts = [(1000 * a * sizes[language] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                found.append((-min(cuts)[0], -a, " ".join(p).encode(), count[p[: min(cuts)[1]]], count[p[min(cuts)[1] :]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], start=1):
            yield language, rank, phrase.decode(), -a, left, right, sizes[language], -score


def test_collocations_match_counting_every_phrase(spark):
    draw = random.Random(8)
    fixed = ["new york city hall steps", "Über alles", "a a a a a a"]
    rows = [(None, None), ("en", ""), ("en", " \t"), ("en", "!?"), ("de", "word" * 5000)]
    for _ in range(300):
        words = [draw.choice([*fixed, *"abcdefghij", "B,", "c.\n", "d\r\fe"]) for _ in range(draw.randrange(30))]
        rows.append((draw.choice(["en", "en", "de", None]), " ".join(words)))
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, chunk string, id int").repartition(4)
    for least, longest, top in ((5, 5, 2000), (30, 3, 10)):
        assert sorted(map(tuple, collocations(docs, least=least, longest=longest, top=top).collect())) == sorted(phrases(rows, least, longest, top))


def test_collocations_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "only once"), ("en", None)], "lang string, text string")
    assert collocations(docs).count() == collocations(docs.limit(0)).count() == 0
