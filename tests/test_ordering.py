"""Running totals against itertools, over groups that span several blocks."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from hourcast.operators.ordering import running_totals


def test_running_totals_span_blocks(spark):
    draw = random.Random(2)
    values = {group: [draw.randrange(-5, 9) for _ in range(size)] for group, size in (("a", 95), ("b", 1), ("c", 10))}
    rows = [(g, k, v) for g, vs in values.items() for k, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "g string, place int, v int").repartition(5)
    found = running_totals(df, "place", {"total": F.col("v"), "rows": F.lit(1)}, by=["g"], block_rows=10)
    expected = {(g, k, t) for g, vs in values.items() for k, t in enumerate(itertools.accumulate(vs))}
    assert {(r.g, r.place, r.total) for r in found.collect()} == expected
    assert all(r["rows"] == r.place + 1 for r in found.collect())
    everywhere = running_totals(df.where("g = 'a'"), "place", {"total": F.col("v")}, block_rows=7)
    assert {(r.g, r.place, r.total) for r in everywhere.collect()} == {e for e in expected if e[0] == "a"}
