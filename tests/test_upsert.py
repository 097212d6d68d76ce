"""The keyed raw-table upsert on small hand-built batches."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.operators.upsert import batch_arrival
from hourcast.sources.raw_table import ConstraintViolation, RawTable

T0 = datetime.datetime(2025, 1, 1, 0, 0)


def record(name="Paris", country="France", ts=T0, temp="1.00", rain="0.00", fetched=T0, payload=1, pos=0, tz="Europe/Paris"):
    values = {m: None for m in schemas.MEASURES}
    values["temperature_2m"] = Decimal(temp) if temp is not None else None
    values["rain"] = Decimal(rain) if rain is not None else None
    return (
        None, name, country, Decimal("48.85000"), Decimal("2.35000"), tz, ts,
        *[values[m] for m in schemas.MEASURES], fetched, f'{{"city_name": "{name}"}}', fetched, payload, pos,
    )


def batch(spark, rows):
    df = spark.createDataFrame(rows, _schema())
    return df.withColumn("_arrival", batch_arrival(F.col("_fetched"), F.col("_payload"), F.col("_pos"))).drop(
        "_fetched", "_payload", "_pos"
    )


def _schema():
    from pyspark.sql import types as T

    return T.StructType(
        list(schemas.RAW_WEATHER.fields)
        + [T.StructField("_fetched", schemas.NTZ), T.StructField("_payload", T.LongType()), T.StructField("_pos", T.IntegerType())]
    )


@pytest.fixture
def table(spark):
    return RawTable.at(spark, os.path.join(tempfile.mkdtemp(prefix="hourcast-upsert-"), "raw", "weather_observations"))


def test_first_identity_last_measures(spark, table):
    t1 = T0 + datetime.timedelta(hours=6)
    assert table.upsert(batch(spark, [record()])) == 1
    first = table.rows().first()
    n = table.upsert(batch(spark, [record(country="Other", rain=None, temp="2.00", fetched=t1, payload=2)]))
    assert n == 1
    rows = table.rows().collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.country == "France" and row.id == first.id and row.raw_payload == first.raw_payload
    assert row.rain is None and row.temperature_2m == Decimal("2.00") and row.ingested_at == t1


def test_empty_batch_and_repeated_key(spark, table):
    assert table.upsert(batch(spark, [])) == 0
    t1 = T0 + datetime.timedelta(minutes=1)
    n = table.upsert(batch(spark, [record(temp="1.00", payload=1), record(temp="3.00", fetched=t1, payload=2)]))
    assert n == 2
    rows = table.rows().collect()
    assert len(rows) == 1 and rows[0].temperature_2m == Decimal("3.00")


def test_other_dates_untouched_and_replay_is_a_no_op(spark, table):
    day2 = T0 + datetime.timedelta(days=1)
    table.upsert(batch(spark, [record(), record(ts=day2, pos=1)]))
    before = sorted(table.rows().collect())
    new_day = T0 + datetime.timedelta(days=5)
    b = batch(spark, [record(ts=new_day, temp="9.00", payload=7)])
    table.upsert(b)
    after = table.rows()
    assert sorted(after.filter(F.col("observation_time") < new_day).collect()) == before
    assert after.filter(F.col("observation_time") == new_day).count() == 1
    snapshot = sorted(table.rows().collect())
    table.upsert(b)
    assert sorted(table.rows().collect()) == snapshot


def test_constraint_violation_writes_nothing(spark, table):
    table.upsert(batch(spark, [record()]))
    snapshot = sorted(table.rows().collect())
    with pytest.raises(ConstraintViolation):
        table.upsert(batch(spark, [record(name="x" * 101, ts=T0 + datetime.timedelta(days=2))]))
    with pytest.raises(ConstraintViolation):
        table.upsert(batch(spark, [record(tz=None, ts=T0 + datetime.timedelta(days=3))]))
    assert sorted(table.rows().collect()) == snapshot
