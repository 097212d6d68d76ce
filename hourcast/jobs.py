"""Runnable jobs: each takes a session and the folder of input tables.

These are the named entry points a scheduler or notebook calls. Each reads
the stored tables it needs with declared schemas and returns a DataFrame;
jobs that write (ingest, rebuild, streaming) do so under a fresh folder of
the session's shared checkpoint root and return what they published.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import payloads as P
from hourcast.operators import climate, identities, outlook, quality, reports, stations, upsert
from hourcast.operators.dedup import latest_raw_records as _latest_raw_records
from hourcast.plans import models, pipeline
from hourcast.plans.warehouse import Warehouse, build_warehouse
from hourcast.session import new_workspace
from hourcast.sources import fetch, locations, tables
from hourcast.sources.catalog import Catalog
from hourcast.sources.raw_table import RawTable


def _warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return build_warehouse(tables.raw_weather(spark, tables_dir))


def _stored_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The models over hourly metrics that are stored once, for reports that use several of them."""

    def store(metrics: DataFrame) -> DataFrame:
        path = os.path.join(new_workspace(spark, "metrics"), "int_weather_hourly_metrics")
        metrics.write.parquet(path)
        return spark.read.schema(metrics.schema).parquet(path)

    return build_warehouse(tables.raw_weather(spark, tables_dir), store)


def _published(spark: SparkSession, model: DataFrame, name: str) -> DataFrame:
    """Replace a mart's stored table with ``model`` and read it back."""
    return Catalog(spark, new_workspace(spark, name)).create_namespaces().publish_table(model, name)


def _model_frames(w: Warehouse) -> dict[str, DataFrame]:
    return {
        "stg_weather_observations": w.staging,
        "dim_cities": w.cities,
        "fact_weather_observations": w.fact,
        "mart_daily_weather_summary": w.daily,
    }


# Sources


def locations_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.locations_to_fetch(tables.tracked_locations(spark, tables_dir))


def fetch_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every active place's forecast from the service's recorded answers and land each response once."""
    places = locations.locations_to_fetch(tables.tracked_locations(spark, tables_dir))
    fetched = fetch.replay_forecasts(places, tables.service_responses(spark, tables_dir))
    return fetch.land_forecasts(fetched, 1, os.path.join(new_workspace(spark, "fetch"), "payloads"))


# Raw table views


def latest_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest_raw_records(tables.raw_weather(spark, tables_dir))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.forecast_revisions(tables.raw_weather(spark, tables_dir))


def stale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stale_locations(
        tables.tracked_locations(spark, tables_dir), tables.raw_weather(spark, tables_dir)
    )


# Models


def stg_weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.stg_weather_observations(tables.raw_weather(spark, tables_dir))


def int_weather_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.int_weather_hourly_metrics(
        models.stg_weather_observations(tables.raw_weather(spark, tables_dir))
    )


def dim_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, models.dim_cities(int_weather_hourly_metrics(spark, tables_dir)), "dim_cities")


def approx_days_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.approx_days_tracked(int_weather_hourly_metrics(spark, tables_dir))


def fact_weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, _warehouse(spark, tables_dir).fact, "fact_weather_observations")


def mart_daily_weather_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, _warehouse(spark, tables_dir).daily, "mart_daily_weather_summary")


def dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dimension_conflicts(_warehouse(spark, tables_dir).cities)


# Quality checks


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(spark, _model_frames(_stored_warehouse(spark, tables_dir)))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.not_null_violations(_model_frames(_warehouse(spark, tables_dir)))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unique_violations(_model_frames(_warehouse(spark, tables_dir)))


def check_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _warehouse(spark, tables_dir)
    return quality.relationship_violations(w.fact, w.cities)


def check_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.temperature_range_violations(_warehouse(spark, tables_dir).fact)


# Dashboard reports


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _stored_warehouse(spark, tables_dir)
    return reports.kpis(w.cities, w.fact, w.daily)


def city_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_options(_warehouse(spark, tables_dir).daily)


def filter_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_cities(
        _stored_warehouse(spark, tables_dir).daily, tables.saved_filters(spark, tables_dir)
    )


def precipitation_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.precipitation_by_city(
        _stored_warehouse(spark, tables_dir).daily, tables.saved_filters(spark, tables_dir)
    )


def max_wind_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.max_wind_by_city(
        _stored_warehouse(spark, tables_dir).daily, tables.saved_filters(spark, tables_dir)
    )


def temperature_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.temperature_series(
        _stored_warehouse(spark, tables_dir).daily, tables.saved_filters(spark, tables_dir)
    )


def daily_summary_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_summary_sorted(_warehouse(spark, tables_dir).daily)


def daily_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_coverage_gaps(_warehouse(spark, tables_dir).daily)


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_observations(_warehouse(spark, tables_dir).fact)


def preview_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview_observations(_warehouse(spark, tables_dir).fact)


# Landed responses and loading


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = P.validate_payloads(tables.forecast_payloads(spark, tables_dir), tables.tracked_locations(spark, tables_dir))
    return v.select("payload_id", "run_id", "location_id", "problem", "run_accepted")


def quarantine_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the responses of rejected runs apart and list those runs."""
    payloads = tables.forecast_payloads(spark, tables_dir)
    v = P.validate_payloads(payloads, tables.tracked_locations(spark, tables_dir))
    pipeline.quarantine(payloads, v, os.path.join(new_workspace(spark, "quarantine"), "payloads"))
    return P.quarantine_runs(v)


def flatten_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flatten_payloads(tables.forecast_payloads(spark, tables_dir), tables.tracked_locations(spark, tables_dir))


def records_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = P.validate_payloads(tables.forecast_payloads(spark, tables_dir), tables.tracked_locations(spark, tables_dir))
    return P.records_loaded(v)


def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.run_health(tables.forecast_payloads(spark, tables_dir))


def compact_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the append-only raw table and store it as the keyed raw table."""
    table = RawTable.at(spark, os.path.join(new_workspace(spark, "compact"), "raw", "weather_observations"))
    table.replace(upsert.compact_raw(tables.raw_weather(spark, tables_dir)), None)
    return table.rows()


def ingest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed response into a new, empty raw table and return it."""
    root = new_workspace(spark, "ingest")
    catalog = Catalog(spark, root).create_namespaces()
    pipeline.load_forecasts(
        spark,
        tables.forecast_payloads(spark, tables_dir),
        tables.tracked_locations(spark, tables_dir),
        catalog.raw_table(),
        os.path.join(root, "quarantine", "payloads"),
    )
    return catalog.raw_table().rows()


def merge_payloads_into_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the accepted runs into the keyed form of the stored raw table."""
    root = new_workspace(spark, "merge")
    catalog = Catalog(spark, root).create_namespaces()
    table = catalog.raw_table()
    table.replace(upsert.compact_raw(tables.raw_weather(spark, tables_dir)), None)
    pipeline.load_forecasts(
        spark,
        tables.forecast_payloads(spark, tables_dir),
        tables.tracked_locations(spark, tables_dir),
        table,
        os.path.join(root, "quarantine", "payloads"),
    )
    return table.rows()


def rebuild_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = Catalog(spark, new_workspace(spark, "marts")).create_namespaces()
    return pipeline.rebuild_marts(catalog, tables.raw_weather(spark, tables_dir))


def repair_city_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw table with one identity per city, rebuild the marts from it and return it."""
    catalog = Catalog(spark, new_workspace(spark, "repair")).create_namespaces()
    return pipeline.repair_city_identities(catalog, tables.raw_weather(spark, tables_dir))


def weather_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run load, rebuild and checks; return the check report even when checks fail."""
    try:
        result = pipeline.weather_etl_run(
            spark,
            tables.forecast_payloads(spark, tables_dir),
            tables.tracked_locations(spark, tables_dir),
            new_workspace(spark, "etl"),
        )
        return result.report
    except pipeline.DataQualityError as failed:
        return failed.report


# Reports for operators and analysts


def run_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    tracked = tables.tracked_locations(spark, tables_dir)
    return outlook.run_freshness(tracked, P.validate_payloads(tables.forecast_payloads(spark, tables_dir), tracked))


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.backfill_plan(tables.tracked_locations(spark, tables_dir), tables.raw_weather(spark, tables_dir))


def forecast_lead_time_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.forecast_lead_time_error(tables.raw_weather(spark, tables_dir))


def severe_weather_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.severe_weather_episodes(int_weather_hourly_metrics(spark, tables_dir))


def monthly_climate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.monthly_climate_summary(_stored_warehouse(spark, tables_dir).daily)


def climate_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.climate_percentiles(int_weather_hourly_metrics(spark, tables_dir))


def country_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.country_coverage(int_weather_hourly_metrics(spark, tables_dir))


def city_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identities.city_history(tables.raw_weather(spark, tables_dir))


# Weather stations


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_outages(tables.station_readings(spark, tables_dir))


def fill_missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.fill_missing_hours(tables.tracked_locations(spark, tables_dir), tables.station_readings(spark, tables_dir))
