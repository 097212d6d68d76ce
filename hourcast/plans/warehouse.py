"""Build the whole model chain from a raw table, for queries that read the marts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hourcast import schemas
from hourcast.plans import models


@dataclass
class Warehouse:
    """Staging, hourly metrics, dimension, fact and daily summary of one raw table."""

    staging: DataFrame
    metrics: DataFrame
    cities: DataFrame
    fact: DataFrame
    daily: DataFrame


def build_warehouse(raw: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None) -> Warehouse:
    """Chain the models over ``raw``.

    A query over one of the frames reads only the columns it needs. Reports
    that use several frames pass ``store``, which writes the hourly metrics
    once and reads them back, so that ``raw`` is read and deduplicated once.
    """
    staging = models.stg_weather_observations(raw)
    metrics = models.int_weather_hourly_metrics(staging)
    if store:
        metrics = store(metrics)
        staging = metrics.select(*schemas.STAGING_COLUMNS)
    cities = models.dim_cities(metrics)
    fact = models.fact_weather_observations(metrics, cities)
    daily = models.mart_daily_weather_summary(fact)
    return Warehouse(staging, metrics, cities, fact, daily)
