"""Raw rows carry long texts, so each update may move them between tasks only once."""

from __future__ import annotations

import pytest

from hourcast import schemas
from hourcast.operators import quality
from hourcast.operators.identities import with_one_identity
from hourcast.operators.upsert import DAY, compact_raw, dealt_by_day
from hourcast.plans import models, pipeline
from hourcast.session import ROWS_PER_TASK, clustered_by_date
from hourcast.sources import tables
from hourcast.sources.catalog import Catalog
from hourcast.streaming.daily import IncrementalMarts
from tests.conftest import assert_same_rows, rows_of_spark, tables_dir
from tests.test_incremental_marts import raw_rows, rebuilt


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fold", [compact_raw, with_one_identity])
def test_rows_folded_by_key_are_already_dealt_by_day(spark, fold):
    moves = [line for line in plan(fold(tables.raw_weather(spark, tables_dir("sf0.001")))).splitlines() if "Exchange" in line]
    moves = [line for line in moves if "BroadcastExchange" not in line]
    assert len(moves) == 1 and "rangepartitioning(observation_date" in moves[0]


def test_appended_rows_meet_the_stored_ones_without_a_join(spark, tmp_path):
    marts = IncrementalMarts(spark, str(tmp_path))
    rows = marts._keyed(spark.createDataFrame([], schemas.RAW_WEATHER))
    folded = plan(marts._folded(rows, ["2025-01-g0"]))
    assert "Join" not in folded
    assert [line.count("rangepartitioning(slice") for line in folded.splitlines() if "Exchange" in line] == [1]


def test_more_rows_are_sorted_by_more_tasks(spark):
    days = spark.range(1000).selectExpr("date_add(date'2025-01-01', int(id)) observation_date", "'a' city_name")
    assert clustered_by_date(days, 20 * ROWS_PER_TASK).rdd.getNumPartitions() == 20


def test_rows_dealt_by_day_become_staging_rows_where_they_are(spark):
    dealt = dealt_by_day(spark.createDataFrame([], schemas.RAW_WEATHER), 0)
    moves = [line for line in plan(models.stg_weather_observations(dealt, [DAY])).splitlines() if "Exchange" in line]
    assert len(moves) == 1 and "rangepartitioning(observation_date" in moves[0]


@pytest.mark.parametrize("cities_sent", [0, 500_000])
def test_marts_are_whole_and_facts_move_only_for_a_long_list_of_cities(spark, tmp_path, monkeypatch, cities_sent):
    written = {}

    class Watched(Catalog):
        def publish_table(self, df, name, partition_by=None, counted=None):
            def watched(rows):
                written[name] = plan(rows)
                return counted(rows)

            return super().publish_table(df, name, partition_by, watched)

    monkeypatch.setattr(pipeline, "CITIES_SENT", cities_sent)
    # Arby comes from two countries, so its facts come twice.
    raw = raw_rows(spark, ("Arby", 1, 5, 10, "X", 1), ("Arby", 1, 5, 12, "X", 2), ("Arby", 2, 5, 3, "Y", 2), ("Berby", 1, 6, 7, "X", 1))
    catalog = Watched(spark, str(tmp_path)).create_namespaces()
    pipeline.publish_marts(catalog, raw)
    for name, expected in rebuilt(raw).items():
        assert_same_rows(rows_of_spark(pipeline.published_models(catalog)[name]), rows_of_spark(expected))
    assert ("rangepartitioning" in written["fact_weather_observations"]) == (cities_sent == 0)


def test_repeated_keys_of_stored_models_are_found_by_their_hashes(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,)], "key string")
    assert rows_of_spark(quality.sharing_a_hash(keys, "key")) == [("a",), ("a",)]
    models_ = {spec.model: keys.select(*(keys["key"].alias(c) for c in spec.unique)) for spec in quality.CHECKS}
    found = rows_of_spark(quality.unique_violations(models_, are_stored=True))
    assert len(found) == 4
    assert_same_rows(found, rows_of_spark(quality.unique_violations(models_)))
