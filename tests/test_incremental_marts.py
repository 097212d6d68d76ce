"""Marts kept current batch by batch: equal to a full rebuild, and only touched files are replaced."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.plans import models
from hourcast.sources import tables
from hourcast.streaming.daily import IncrementalMarts
from tests.conftest import assert_same_rows, rows_of_spark, tables_dir

LOADED = datetime.datetime(2026, 6, 1)


def raw_rows(spark, *rows):
    """Raw rows made up for the test: (city, day of June, hour, degrees, country, load)."""
    made = []
    for k, (city, day, hour, degrees, country, load) in enumerate(rows):
        measures = [None] * len(schemas.MEASURES)
        measures[0] = Decimal(degrees)
        seen = datetime.datetime(2026, 6, day, hour)
        made.append((load * 1000 + k, city, country, Decimal(1), Decimal(2), "UTC", seen, *measures, LOADED + datetime.timedelta(hours=load), "{}"))
    return spark.createDataFrame(made, schemas.RAW_WEATHER)


def rebuilt(raw):
    metrics = models.int_weather_hourly_metrics(models.stg_weather_observations(raw))
    cities = models.dim_cities(metrics)
    fact = models.fact_weather_observations(metrics, cities)
    return {"dim_cities": cities, "fact_weather_observations": fact, "mart_daily_weather_summary": models.mart_daily_weather_summary(fact)}


def assert_current(marts, raw):
    published, expected = marts.published(), rebuilt(raw)
    for name, table in expected.items():
        assert_same_rows(rows_of_spark(published[name].select(*table.columns)), rows_of_spark(table))


def files_of(table):
    return {part: sorted(os.listdir(folder)) for part, folder in table.files().items()}


def test_a_new_spelling_rewrites_only_its_city(spark, tmp_path):
    first = raw_rows(spark, *[(city, day, 6, 10 + day, "Nowhere", 1) for city in ("Aby", "Bby", "Cby", "Dby", "Eby", "Fby") for day in (1, 2, 30)])
    marts = IncrementalMarts(spark, str(tmp_path))
    marts.apply_batch(first, 0)
    assert_current(marts, first)
    before = {name: files_of(getattr(marts, name)) for name in ("fact", "daily", "dim")}
    # One row in another case gives the city a second row in the dimension, which doubles its facts of every day.
    second = raw_rows(spark, ("ABY", 3, 7, 5, "Nowhere", 2))
    marts.apply_batch(second, 1)
    both = first.union(second)
    assert_current(marts, both)
    for name, files in before.items():
        changed = {part for part, held in files_of(getattr(marts, name)).items() if files.get(part) != held}
        own = getattr(marts, name).read().where("lower(city_name) = 'aby'").select("slice").distinct().collect()
        assert changed == {r[0] for r in own} and len(changed) < len(files)
    # A replayed batch changes nothing.
    marts.apply_batch(second, 1)
    assert_current(marts, both)


def test_late_and_odd_rows_in_any_order(spark, tmp_path):
    raw = tables.raw_weather(spark, tables_dir("odd"))
    marts = IncrementalMarts(spark, str(tmp_path))
    for epoch in range(3):
        marts.apply_batch(raw.where(F.pmod(F.xxhash64("id"), F.lit(3)) == epoch), epoch)
    assert_current(marts, raw)
