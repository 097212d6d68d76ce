"""The warehouse models: staging, hourly metrics, city dimension, fact, daily summary.

Each model is a DataFrame function of the model before it, so a caller can
publish any of them or let Catalyst fuse the chain into one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast import schemas
from hourcast.functions import (
    city_key,
    daily_summary_key,
    exact_rounded_mean,
    fahrenheit,
    is_heavy_precipitation,
    is_precipitating,
    local_date,
    local_hour,
    observation_id,
    temperature_category,
    trim_spaces,
    weather_condition_label,
    wind_category,
)
from hourcast.operators.dedup import latest_raw_records

D382 = T.DecimalType(38, 2)

# Raw measure name -> staging name.
STAGING_NAMES = {
    "temperature_2m": "temperature_celsius",
    "apparent_temperature": "apparent_temperature_celsius",
    "relative_humidity_2m": "humidity_percentage",
    "precipitation": "precipitation_mm",
    "rain": "rain_mm",
    "weather_code": "weather_code",
    "surface_pressure": "pressure_hpa",
    "wind_speed_10m": "wind_speed_kmh",
    "wind_direction_10m": "wind_direction_degrees",
}

DIM_GROUP = ["city_key", "city_name", "country", "latitude", "longitude", "timezone"]


def stg_weather_observations(raw: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicated, keyed, trimmed and renamed hourly observations.

    The key filter sits on the window's partition columns, so Catalyst
    pushes it below the window and into the Parquet scan. Rows already
    ``dealt_by`` their day, say, are deduplicated where they are.
    """
    keyed = raw.filter(F.col("city_name").isNotNull() & F.col("observation_time").isNotNull())
    return staged_records(latest_raw_records(keyed, dealt_by))


def staged_records(latest: DataFrame) -> DataFrame:
    """The staging columns of raw rows that are already one per city name and hour."""
    ts = F.col("observation_time")
    cols = {
        "observation_id": observation_id(F.col("city_name"), ts),
        "city_name": trim_spaces(F.col("city_name")),
        "country": trim_spaces(F.col("country")),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "timezone": F.col("timezone"),
        "observation_time": ts,
        "observation_date": local_date(ts),
        "observation_hour": local_hour(ts),
        **{new: F.col(old) for old, new in STAGING_NAMES.items()},
        "ingested_at": F.col("ingested_at"),
    }
    return latest.select(*[cols[c].alias(c) for c in schemas.STAGING_COLUMNS])


def int_weather_hourly_metrics(stg: DataFrame) -> DataFrame:
    """Adds Fahrenheit, temperature and wind bands, weather labels and wet flags."""
    derived = {
        "temperature_fahrenheit": fahrenheit(F.col("temperature_celsius")),
        "temperature_category": temperature_category(F.col("temperature_celsius")),
        "is_precipitating": is_precipitating(F.col("precipitation_mm")),
        "is_heavy_precipitation": is_heavy_precipitation(F.col("precipitation_mm")),
        "wind_category": wind_category(F.col("wind_speed_kmh")),
        "weather_condition_label": weather_condition_label(F.col("weather_code")),
    }
    return stg.select(
        *[(derived[c] if c in derived else F.col(c)).alias(c) for c in schemas.METRICS_COLUMNS]
    )


def with_city_key(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("city_key", city_key(F.col("city_name")))


def dim_cities(metrics: DataFrame) -> DataFrame:
    """One row per city identity: key, name, country, coordinates and zone.

    Names differing only by case, or a changed country, coordinate or zone,
    give several rows sharing one key; they are kept, not merged.
    """
    return (
        with_city_key(metrics)
        .groupBy(*DIM_GROUP)
        .agg(
            F.count_distinct("observation_date").alias("total_days_tracked"),
            F.min("observation_time").alias("first_observation_at"),
            F.max("observation_time").alias("latest_observation_at"),
        )
        .select(*schemas.DIM_COLUMNS)
    )


def approx_days_tracked(metrics: DataFrame) -> DataFrame:
    """Like the dimension, with a HyperLogLog estimate of the days covered.

    One hash aggregate instead of the two-level plan of an exact distinct
    count; first and last hours stay exact.
    """
    return (
        with_city_key(metrics)
        .groupBy(*DIM_GROUP)
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("observation_date"))).cast("bigint").alias("days_tracked_estimate"),
            F.min("observation_time").alias("first_observation_at"),
            F.max("observation_time").alias("latest_observation_at"),
        )
    )


def fact_weather_observations(metrics: DataFrame, cities: DataFrame) -> DataFrame:
    """Hourly facts with the city key, one per observation and matching city row.

    Matching lower-cased names is matching city keys, which are the MD5 of
    the lower-cased name, so the join runs on the fixed-width key. A city
    with k dimension rows yields each hour k times, as the left join does.
    """
    dim_keys = cities.select(F.col("city_key").alias("_dim_key"))
    m = with_city_key(metrics)
    joined = m.join(dim_keys, m["city_key"] == dim_keys["_dim_key"], "left")
    cols = {
        "fact_weather_key": F.col("observation_id"),
        "city_key": F.col("_dim_key"),
    }
    return joined.select(
        *[(cols[c] if c in cols else F.col(c)).alias(c) for c in schemas.FACT_COLUMNS]
    )


def mart_daily_weather_summary(fact: DataFrame) -> DataFrame:
    """One row per city key, name and local day; one hash aggregate.

    Every aggregate is algebraic, so a hot city is combined map-side before
    the shuffle and no task ever holds a whole city.
    """
    agg = fact.groupBy("city_key", "city_name", "observation_date").agg(
        F.min("temperature_celsius").alias("min_temperature_celsius"),
        F.max("temperature_celsius").alias("max_temperature_celsius"),
        exact_rounded_mean(F.col("temperature_celsius")).alias("avg_temperature_celsius"),
        exact_rounded_mean(F.col("apparent_temperature_celsius")).alias("avg_apparent_temperature_celsius"),
        exact_rounded_mean(F.col("humidity_percentage")).alias("avg_humidity_percentage"),
        exact_rounded_mean(F.col("pressure_hpa")).alias("avg_pressure_hpa"),
        F.sum("precipitation_mm").cast(D382).alias("total_precipitation_mm"),
        F.count_if(F.col("is_precipitating")).alias("precip_hours_count"),
        F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        exact_rounded_mean(F.col("wind_speed_kmh")).alias("avg_wind_speed_kmh"),
        F.count(F.lit(1)).alias("total_hourly_records"),
    )
    return agg.select(
        daily_summary_key(F.col("city_name"), F.col("observation_date")).alias("daily_summary_key"),
        "city_key",
        "city_name",
        "observation_date",
        "min_temperature_celsius",
        "max_temperature_celsius",
        "avg_temperature_celsius",
        (F.col("max_temperature_celsius") - F.col("min_temperature_celsius")).cast(D382).alias("thermal_amplitude_celsius"),
        "avg_apparent_temperature_celsius",
        "avg_humidity_percentage",
        "avg_pressure_hpa",
        "total_precipitation_mm",
        F.col("precip_hours_count").cast("bigint").alias("precip_hours_count"),
        "max_wind_speed_kmh",
        "avg_wind_speed_kmh",
        "total_hourly_records",
    )
