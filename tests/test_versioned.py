"""Versioned tables: readers see whole versions only, and updates that overlap don't overwrite each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.sources.versioned import ConcurrentUpdate, VersionedTable

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("part", T.StringType())])


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, "part")


def rows(spark, **parts):
    return spark.createDataFrame([(n, part) for part, ns in parts.items() for n in ns], SCHEMA)


def held(df):
    return sorted(map(tuple, df.collect()))


def test_readers_see_the_old_or_the_new_version(spark, table):
    assert held(table.read()) == []
    table.publish(table.write(rows(spark, a=[1, 2], b=[3]))[0], None)
    reader = table.read()
    write, seen = table.write(rows(spark, a=[9]), largest=F.max("n"))
    assert seen == {"rows": 1, "largest": 9}
    # Written but not published: nobody sees it.
    assert held(table.read()) == [(1, "a"), (2, "a"), (3, "b")]
    files = table.files()
    table.publish(write, ["a"], note="x")
    assert held(table.read()) == [(3, "b"), (9, "a")] and held(table.read(["a"])) == [(9, "a")]
    assert table.current().notes == {"note": "x"} and table.files()["b"] == files["b"]
    # A reader that began before the switch still reads its own version.
    assert held(reader) == [(1, "a"), (2, "a"), (3, "b")]
    table.publish(table.write(rows(spark))[0], ["b", "c"])
    assert held(table.read()) == [(9, "a")]


def test_the_later_of_two_overlapping_updates_fails(spark, table):
    base = table.current()
    mine, other = (table.write(rows(spark, a=[n]))[0] for n in (1, 2))
    table.publish(other, ["a"], base)
    with pytest.raises(ConcurrentUpdate):
        table.publish(mine, ["a"], base)
    assert held(table.read()) == [(2, "a")]
