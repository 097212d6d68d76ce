"""Every query with a SQL statement of its result matches DuckDB on the stored tables.

Runs on the smallest scale and on the copy holding nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from hourcast import jobs
from hourcast.operators import duckdb_sql as R
from hourcast.operators import identities_sql as I
from hourcast.operators import outlook_sql as O
from hourcast.operators import stations_sql as S
from hourcast.plans import duckdb_sql as M
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, tables_dir

CASES = {
    "latest_raw_records": (jobs.latest_raw_records, M.LATEST_RAW_RECORDS_SQL),
    "stg_weather_observations": (jobs.stg_weather_observations, M.STG_WEATHER_OBSERVATIONS_SQL),
    "int_weather_hourly_metrics": (jobs.int_weather_hourly_metrics, M.INT_WEATHER_HOURLY_METRICS_SQL),
    "dim_cities": (jobs.dim_cities, M.DIM_CITIES_SQL),
    "fact_weather_observations": (jobs.fact_weather_observations, M.FACT_WEATHER_OBSERVATIONS_SQL),
    "mart_daily_weather_summary": (jobs.mart_daily_weather_summary, M.MART_DAILY_WEATHER_SUMMARY_SQL),
    "compact_raw": (jobs.compact_raw, M.COMPACT_RAW_SQL),
    "quality_report": (jobs.quality_report, M.QUALITY_REPORT_SQL),
    "check_not_null": (jobs.check_not_null, M.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, M.CHECK_UNIQUE_SQL),
    "check_relationship": (jobs.check_relationship, M.CHECK_RELATIONSHIP_SQL),
    "check_temperature_range": (jobs.check_temperature_range, M.CHECK_TEMPERATURE_RANGE_SQL),
    "locations_to_fetch": (jobs.locations_to_fetch, R.LOCATIONS_TO_FETCH_SQL),
    "forecast_revisions": (jobs.forecast_revisions, R.FORECAST_REVISIONS_SQL),
    "stale_locations": (jobs.stale_locations, R.STALE_LOCATIONS_SQL),
    "dimension_conflicts": (jobs.dimension_conflicts, R.DIMENSION_CONFLICTS_SQL),
    "daily_coverage_gaps": (jobs.daily_coverage_gaps, R.DAILY_COVERAGE_GAPS_SQL),
    "kpis": (jobs.kpis, R.KPIS_SQL),
    "city_options": (jobs.city_options, R.CITY_OPTIONS_SQL),
    "filter_cities": (jobs.filter_cities, R.FILTER_CITIES_SQL),
    "precipitation_by_city": (jobs.precipitation_by_city, R.PRECIPITATION_BY_CITY_SQL),
    "max_wind_by_city": (jobs.max_wind_by_city, R.MAX_WIND_BY_CITY_SQL),
    "temperature_series": (jobs.temperature_series, R.TEMPERATURE_SERIES_SQL),
    "daily_summary_sorted": (jobs.daily_summary_sorted, R.DAILY_SUMMARY_SORTED_SQL),
    "latest_observations": (jobs.latest_observations, R.LATEST_OBSERVATIONS_SQL),
    "preview_observations": (jobs.preview_observations, R.PREVIEW_OBSERVATIONS_SQL),
    "run_health": (jobs.run_health, R.RUN_HEALTH_SQL),
    "monthly_climate_summary": (jobs.monthly_climate_summary, O.MONTHLY_CLIMATE_SUMMARY_SQL),
    "city_history": (jobs.city_history, I.CITY_HISTORY_SQL),
    "repair_city_identities": (jobs.repair_city_identities, I.REPAIR_CITY_IDENTITIES_SQL),
    "country_coverage": (jobs.country_coverage, I.COUNTRY_COVERAGE_SQL),
    "station_outages": (jobs.station_outages, S.STATION_OUTAGES_SQL),
    "fill_missing_hours": (jobs.fill_missing_hours, S.FILL_MISSING_HOURS_SQL),
    "backfill_plan": (jobs.backfill_plan, O.BACKFILL_PLAN_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, folder):
    job, sql = CASES[name]
    d = tables_dir(folder)
    actual = rows_of_spark(job(spark, d))
    expected = rows_of_duck(duck_for(d), sql)
    assert_same_rows(actual, expected)
