"""DuckDB SQL stating what the raw-table views and reports return.

Used by the tests. Each constant is a complete query over the stored tables
registered as views under their own names.
"""

from __future__ import annotations

from hourcast.plans.duckdb_sql import with_models

LOCATIONS_TO_FETCH_SQL = """
SELECT location_id, city_name AS name, country, latitude, longitude FROM tracked_locations WHERE is_active
"""

FORECAST_REVISIONS_SQL = """
WITH keyed AS (
  SELECT DISTINCT * FROM raw_weather WHERE city_name IS NOT NULL AND observation_time IS NOT NULL
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY city_name, observation_time ORDER BY ingested_at ASC NULLS LAST, id ASC) AS first_rank,
    row_number() OVER (PARTITION BY city_name, observation_time ORDER BY ingested_at DESC NULLS FIRST, id DESC) AS last_rank
  FROM keyed
), stats AS (
  SELECT city_name, observation_time, CAST(count(DISTINCT id) AS BIGINT) AS versions,
    CAST(max(temperature_2m) - min(temperature_2m) AS DECIMAL(6,2)) AS temperature_spread
  FROM keyed GROUP BY city_name, observation_time HAVING count(DISTINCT id) >= 2
)
SELECT s.city_name, s.observation_time, s.versions, f.temperature_2m AS first_temperature,
  l.temperature_2m AS last_temperature, s.temperature_spread,
  f.ingested_at AS first_ingested_at, l.ingested_at AS last_ingested_at
FROM stats s
JOIN ranked f ON f.city_name = s.city_name AND f.observation_time = s.observation_time AND f.first_rank = 1
JOIN ranked l ON l.city_name = s.city_name AND l.observation_time = s.observation_time AND l.last_rank = 1
"""

STALE_LOCATIONS_SQL = """
SELECT location_id, city_name, added_at FROM tracked_locations t
WHERE is_active AND NOT EXISTS (
  SELECT 1 FROM raw_weather r WHERE r.city_name = t.city_name AND r.observation_time IS NOT NULL)
"""

DIMENSION_CONFLICTS_SQL = with_models(
    """
SELECT city_key, CAST(count(*) AS BIGINT) AS dim_rows,
  list_sort(list_distinct(list(city_name))) AS names,
  list_sort(list_distinct(list(country))) AS countries,
  list_sort(list_distinct(list(timezone))) AS timezones,
  CAST(count(DISTINCT {'lat': latitude, 'lon': longitude}) AS BIGINT) AS coordinate_pairs
FROM dim GROUP BY city_key HAVING count(*) >= 2
""",
    "dim",
)

DAILY_COVERAGE_GAPS_SQL = with_models(
    """
SELECT daily_summary_key, city_name, observation_date, total_hourly_records,
  CAST(24 - total_hourly_records AS BIGINT) AS missing_hours
FROM daily WHERE total_hourly_records < 24
"""
)

KPIS_SQL = with_models(
    """
SELECT CAST((SELECT count(*) FROM dim) AS BIGINT) AS cities_tracked,
  CAST(least((SELECT count(*) FROM fact), 1000) AS BIGINT) AS hourly_observations,
  (SELECT avg(avg_temperature_celsius) FROM daily)::DOUBLE AS global_avg_temperature_celsius,
  CAST(coalesce((SELECT sum(total_precipitation_mm) FROM daily), 0) AS DECIMAL(38,2)) AS total_precipitation_mm
"""
)

CITY_OPTIONS_SQL = with_models(
    """
SELECT city_name, CAST(row_number() OVER (ORDER BY city_name) AS BIGINT) AS position
FROM (SELECT DISTINCT city_name FROM daily)
"""
)

_SELECTION_CTE = """,
selection AS (
  SELECT DISTINCT filter_id, unnest(city_names) AS city_name FROM saved_filters WHERE city_names IS NOT NULL
  UNION ALL
  SELECT f.filter_id, c.city_name FROM saved_filters f, (SELECT DISTINCT city_name FROM daily) c
  WHERE f.city_names IS NULL
)
"""


def _with_selection(select: str) -> str:
    base = with_models("", "daily")
    return base.rstrip() + _SELECTION_CTE + select


FILTER_CITIES_SQL = _with_selection(
    """
SELECT s.filter_id, d.* FROM selection s JOIN daily d ON d.city_name = s.city_name
"""
)

PRECIPITATION_BY_CITY_SQL = _with_selection(
    """
SELECT s.filter_id, d.city_name, CAST(coalesce(sum(d.total_precipitation_mm), 0) AS DECIMAL(38,2)) AS total_precipitation_mm
FROM selection s JOIN daily d ON d.city_name = s.city_name GROUP BY s.filter_id, d.city_name
"""
)

MAX_WIND_BY_CITY_SQL = _with_selection(
    """
SELECT s.filter_id, d.city_name, max(d.max_wind_speed_kmh) AS max_wind_speed_kmh
FROM selection s JOIN daily d ON d.city_name = s.city_name GROUP BY s.filter_id, d.city_name
"""
)

TEMPERATURE_SERIES_SQL = _with_selection(
    """
SELECT s.filter_id, d.observation_date, d.city_name, d.avg_temperature_celsius,
  CAST(row_number() OVER (PARTITION BY s.filter_id ORDER BY d.observation_date DESC, d.city_name) AS BIGINT) AS position
FROM selection s JOIN daily d ON d.city_name = s.city_name
"""
)

DAILY_SUMMARY_SORTED_SQL = with_models(
    """
SELECT *, CAST(row_number() OVER (ORDER BY observation_date DESC, city_name) AS BIGINT) AS position FROM daily
"""
)

LATEST_OBSERVATIONS_SQL = with_models(
    """
SELECT *, CAST(row_number() OVER (ORDER BY observation_time DESC, city_name, fact_weather_key) AS BIGINT) AS position
FROM fact ORDER BY observation_time DESC, city_name, fact_weather_key LIMIT 1000
"""
)

PREVIEW_OBSERVATIONS_SQL = with_models(
    """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY observation_time DESC, city_name, fact_weather_key) AS BIGINT) AS position
  FROM fact) WHERE position <= 100
"""
)

RUN_HEALTH_SQL = """
WITH per_payload AS (
  SELECT run_id, payload_id, count(*) AS landings,
    bool_or(http_status IS NULL OR http_status <> 200 OR body IS NULL) AS failed,
    bool_or(attempts > 1) AS retried,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    max((epoch_us(landed_at) - epoch_us(fetched_at)) // 1000000) AS delay
  FROM forecast_payloads GROUP BY run_id, payload_id
)
SELECT run_id, CAST(count(*) AS BIGINT) AS payloads,
  CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE retried) AS BIGINT) AS retried,
  min(first_fetched_at) AS first_fetched_at, max(last_fetched_at) AS last_fetched_at,
  CAST(max(delay) AS BIGINT) AS max_landing_delay_seconds,
  CAST(sum(landings) - count(*) AS BIGINT) AS duplicate_landings
FROM per_payload GROUP BY run_id
"""
