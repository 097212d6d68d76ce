"""Band edges, labels, keys and time handling on hand-built rows."""

from __future__ import annotations

import datetime
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from hourcast.functions import (
    city_key,
    daily_summary_key,
    fahrenheit,
    is_heavy_precipitation,
    is_precipitating,
    observation_id,
    parse_local_time,
    temperature_category,
    trim_spaces,
    weather_condition_label,
    wind_category,
)
from hourcast.functions import bands


def _one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_temperature_bands(spark):
    vals = [Decimal(v) if v is not None else None for v in ["-0.01", "0", "10", "10.01", "20", "20.01", "30", "30.01", None]]
    got = [r[0] for r in _one_col(spark, vals, "decimal(5,2)").select(temperature_category(F.col("x"))).collect()]
    assert got == ["Gel", "Froid", "Froid", "Doux", "Doux", "Chaud", "Chaud", "Très Chaud", "Très Chaud"]


def test_wind_bands(spark):
    vals = [Decimal(v) if v is not None else None for v in ["9.99", "10", "25", "25.01", "45", "45.01", None]]
    got = [r[0] for r in _one_col(spark, vals, "decimal(5,2)").select(wind_category(F.col("x"))).collect()]
    assert got == ["Calme", "Brise", "Brise", "Venté", "Venté", "Fort Vent / Bourrasque", "Fort Vent / Bourrasque"]


def test_precipitation_flags(spark):
    vals = [Decimal(v) if v is not None else None for v in ["0", "0.01", "5", "5.01", None]]
    df = _one_col(spark, vals, "decimal(5,2)")
    got = [(r[0], r[1]) for r in df.select(is_precipitating(F.col("x")), is_heavy_precipitation(F.col("x"))).collect()]
    assert got == [(False, False), (True, False), (True, False), (True, True), (False, False)]


def test_weather_labels(spark):
    codes = [0, 2, 45, 55, 61, 75, 82, 99, 56, 57, 66, 67, 77, 85, 86, None]
    got = [r[0] for r in _one_col(spark, codes, "int").select(weather_condition_label(F.col("x"))).collect()]
    assert got[:8] == ["Ciel Dégagé", "Partiellement Nuageux", "Brouillard", "Bruine", "Pluie", "Neige", "Averses", "Orage"]
    assert got[8:] == ["Indéterminé"] * 8


def test_labels_are_nfc():
    labels = bands.TEMPERATURE_LABELS + bands.WIND_LABELS + [l for _, l in bands.WEATHER_CODE_LABELS]
    for label in labels + [bands.WEATHER_CODE_FALLBACK]:
        assert unicodedata.normalize("NFC", label) == label


def test_fahrenheit(spark):
    vals = [Decimal("-0.01"), Decimal("10.01"), Decimal("12.50"), None]
    got = [r[0] for r in _one_col(spark, vals, "decimal(5,2)").select(fahrenheit(F.col("x"))).collect()]
    assert got == [Decimal("31.98"), Decimal("50.02"), Decimal("54.50"), None]


def test_keys_of_the_sample_row(spark):
    df = spark.createDataFrame(
        [("Paris", datetime.datetime(2025, 1, 1, 0, 0))], "name string, ts timestamp_ntz"
    ).select(
        observation_id(F.col("name"), F.col("ts")).alias("oid"),
        city_key(F.col("name")).alias("ck"),
        daily_summary_key(F.col("name"), F.col("ts").cast("date")).alias("dk"),
    )
    row = df.first()
    assert row.oid == "ec2d50992424f739fb792b95c84a7846"
    assert row.ck == "ccbee73cd81c7f42405e1920409247ec"
    assert row.dk == "b5141f0ae029a337f88606c93e01b6d7"


def test_observation_id_ignores_session_zone(spark):
    ts = datetime.datetime(2025, 3, 30, 2, 0)
    df = spark.createDataFrame([("Paris", ts)], "name string, ts timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        paris = df.select(observation_id(F.col("name"), F.col("ts")), F.hour("ts")).first()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = df.select(observation_id(F.col("name"), F.col("ts")), F.hour("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert paris == utc and paris[1] == 2


def test_trim_removes_only_spaces(spark):
    names = [" Paris ", "\tParis", "Paris ", "PARIS"]
    got = [r[0] for r in _one_col(spark, names, "string").select(trim_spaces(F.col("x"))).collect()]
    assert got == ["Paris", "\tParis", "Paris ", "PARIS"]


def test_parse_local_time(spark):
    texts = ["2025-01-01T00:00", "2025-13-06T10:00", "2025-02-30T01:00", "2025-01-01 00:00", "2025-01-01T24:00", None]
    got = [r[0] for r in _one_col(spark, texts, "string").select(parse_local_time(F.col("x"))).collect()]
    assert got == [datetime.datetime(2025, 1, 1), None, None, None, None, None]
