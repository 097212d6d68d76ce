"""DuckDB SQL stating what the models return, used by the tests.

Each constant is a complete query over the stored tables registered as views
under their own names (``raw_weather``, ``tracked_locations``,
``saved_filters``). Means are rounded with exact integer arithmetic because
DuckDB divides decimals in double precision.
"""

from __future__ import annotations

from hourcast.functions.bands import (
    TEMPERATURE_LABELS,
    WEATHER_CODE_FALLBACK,
    WEATHER_CODE_LABELS,
    WIND_LABELS,
)


def rounded_mean(x: str) -> str:
    """Exact mean of the non-null values, rounded half away from zero to 2 places."""
    cents = f"CAST(sum({x}) * 100 AS HUGEINT)"
    return (
        f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) + count({x})) // (2 * count({x}))) AS DECIMAL(38,0))"
        f" * 0.01 AS DECIMAL(38,2))"
    )


def _weather_case(code: str) -> str:
    whens = " ".join(
        f"WHEN {code} IN ({', '.join(str(c) for c in codes)}) THEN '{label}'" for codes, label in WEATHER_CODE_LABELS
    )
    return f"CASE {whens} ELSE '{WEATHER_CODE_FALLBACK}' END"


_GEL, _FROID, _DOUX, _CHAUD, _TRES_CHAUD = TEMPERATURE_LABELS
_CALME, _BRISE, _VENTE, _FORT = WIND_LABELS

LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY city_name, observation_time ORDER BY ingested_at DESC NULLS FIRST, id DESC) AS rn
    FROM raw_weather) WHERE rn = 1
)"""

STG_CTE = """
stg AS (
  SELECT md5(city_name || '_' || strftime(observation_time, '%Y-%m-%d %H:%M:%S')) AS observation_id,
    trim(city_name, ' ') AS city_name, trim(country, ' ') AS country, latitude, longitude, timezone,
    observation_time, CAST(observation_time AS DATE) AS observation_date,
    CAST(hour(observation_time) AS INTEGER) AS observation_hour,
    temperature_2m AS temperature_celsius, apparent_temperature AS apparent_temperature_celsius,
    relative_humidity_2m AS humidity_percentage, precipitation AS precipitation_mm, rain AS rain_mm,
    weather_code, surface_pressure AS pressure_hpa, wind_speed_10m AS wind_speed_kmh,
    wind_direction_10m AS wind_direction_degrees, ingested_at
  FROM latest WHERE city_name IS NOT NULL AND observation_time IS NOT NULL
)"""

METRICS_CTE = f"""
metrics AS (
  SELECT observation_id, city_name, country, latitude, longitude, timezone, observation_time,
    observation_date, observation_hour, temperature_celsius, apparent_temperature_celsius,
    CAST(round(temperature_celsius * 1.8 + 32, 2) AS DECIMAL(38,2)) AS temperature_fahrenheit,
    CASE WHEN temperature_celsius < 0 THEN '{_GEL}'
         WHEN temperature_celsius BETWEEN 0 AND 10 THEN '{_FROID}'
         WHEN temperature_celsius BETWEEN 10.01 AND 20 THEN '{_DOUX}'
         WHEN temperature_celsius BETWEEN 20.01 AND 30 THEN '{_CHAUD}'
         ELSE '{_TRES_CHAUD}' END AS temperature_category,
    humidity_percentage, pressure_hpa, precipitation_mm, rain_mm,
    coalesce(precipitation_mm > 0, false) AS is_precipitating,
    coalesce(precipitation_mm > 5, false) AS is_heavy_precipitation,
    wind_speed_kmh, wind_direction_degrees,
    CASE WHEN wind_speed_kmh < 10 THEN '{_CALME}'
         WHEN wind_speed_kmh BETWEEN 10 AND 25 THEN '{_BRISE}'
         WHEN wind_speed_kmh BETWEEN 25.01 AND 45 THEN '{_VENTE}'
         ELSE '{_FORT}' END AS wind_category,
    weather_code, {_weather_case("weather_code")} AS weather_condition_label, ingested_at
  FROM stg
)"""

DIM_CTE = """
dim AS (
  SELECT md5(lower(city_name)) AS city_key, city_name, country, latitude, longitude, timezone,
    CAST(count(DISTINCT observation_date) AS BIGINT) AS total_days_tracked,
    min(observation_time) AS first_observation_at, max(observation_time) AS latest_observation_at
  FROM metrics GROUP BY ALL
)"""

FACT_CTE = """
fact AS (
  SELECT m.observation_id AS fact_weather_key, d.city_key, m.city_name, m.observation_time,
    m.observation_date, m.observation_hour, m.temperature_celsius, m.apparent_temperature_celsius,
    m.temperature_fahrenheit, m.temperature_category, m.humidity_percentage, m.pressure_hpa,
    m.precipitation_mm, m.rain_mm, m.is_precipitating, m.is_heavy_precipitation, m.wind_speed_kmh,
    m.wind_direction_degrees, m.wind_category, m.weather_code, m.weather_condition_label, m.ingested_at
  FROM metrics m LEFT JOIN (SELECT city_key FROM dim) d ON md5(lower(m.city_name)) = d.city_key
)"""

DAILY_CTE = f"""
daily AS (
  SELECT md5(city_name || '_' || strftime(observation_date, '%Y-%m-%d')) AS daily_summary_key,
    city_key, city_name, observation_date,
    min(temperature_celsius) AS min_temperature_celsius,
    max(temperature_celsius) AS max_temperature_celsius,
    {rounded_mean("temperature_celsius")} AS avg_temperature_celsius,
    CAST(max(temperature_celsius) - min(temperature_celsius) AS DECIMAL(38,2)) AS thermal_amplitude_celsius,
    {rounded_mean("apparent_temperature_celsius")} AS avg_apparent_temperature_celsius,
    {rounded_mean("humidity_percentage")} AS avg_humidity_percentage,
    {rounded_mean("pressure_hpa")} AS avg_pressure_hpa,
    CAST(sum(precipitation_mm) AS DECIMAL(38,2)) AS total_precipitation_mm,
    CAST(count(*) FILTER (WHERE is_precipitating) AS BIGINT) AS precip_hours_count,
    max(wind_speed_kmh) AS max_wind_speed_kmh,
    {rounded_mean("wind_speed_kmh")} AS avg_wind_speed_kmh,
    CAST(count(*) AS BIGINT) AS total_hourly_records
  FROM fact GROUP BY city_key, city_name, observation_date
)"""


def with_models(select: str, upto: str = "daily") -> str:
    """``select`` preceded by the model CTEs it needs."""
    chain = [LATEST_CTE, STG_CTE, METRICS_CTE, DIM_CTE, FACT_CTE, DAILY_CTE]
    names = ["latest", "stg", "metrics", "dim", "fact", "daily"]
    return "WITH " + ",".join(chain[: names.index(upto) + 1]) + "\n" + select


LATEST_RAW_RECORDS_SQL = with_models("SELECT * FROM latest", "latest")
STG_WEATHER_OBSERVATIONS_SQL = with_models("SELECT * FROM stg", "stg")
INT_WEATHER_HOURLY_METRICS_SQL = with_models("SELECT * FROM metrics", "metrics")
DIM_CITIES_SQL = with_models("SELECT * FROM dim", "dim")
FACT_WEATHER_OBSERVATIONS_SQL = with_models("SELECT * FROM fact", "fact")
MART_DAILY_WEATHER_SUMMARY_SQL = with_models("SELECT * FROM daily", "daily")

COMPACT_RAW_SQL = """
WITH keyed AS (
  SELECT DISTINCT * FROM raw_weather WHERE city_name IS NOT NULL AND observation_time IS NOT NULL
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY city_name, observation_time ORDER BY ingested_at ASC NULLS LAST, id ASC) AS first_rank,
    row_number() OVER (PARTITION BY city_name, observation_time ORDER BY ingested_at DESC NULLS FIRST, id DESC) AS last_rank
  FROM keyed
)
SELECT f.id, f.city_name, f.country, f.latitude, f.longitude, f.timezone, f.observation_time,
  l.temperature_2m, l.relative_humidity_2m, l.apparent_temperature, l.precipitation, l.rain,
  l.weather_code, l.surface_pressure, l.wind_speed_10m, l.wind_direction_10m, l.ingested_at, f.raw_payload
FROM ranked f JOIN ranked l
  ON f.city_name = l.city_name AND f.observation_time = l.observation_time
WHERE f.first_rank = 1 AND l.last_rank = 1
"""

QUALITY_REPORT_SQL = with_models(
    """
SELECT model, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'stg_weather_observations' AS model, 'unique' AS check_name, 'observation_id' AS column_name,
    (SELECT count(*) FROM (SELECT observation_id FROM stg WHERE observation_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_weather_observations', 'not_null', 'observation_id', (SELECT count(*) FROM stg WHERE observation_id IS NULL)
  UNION ALL SELECT 'stg_weather_observations', 'not_null', 'city_name', (SELECT count(*) FROM stg WHERE city_name IS NULL)
  UNION ALL SELECT 'stg_weather_observations', 'not_null', 'observation_time', (SELECT count(*) FROM stg WHERE observation_time IS NULL)
  UNION ALL SELECT 'stg_weather_observations', 'not_null', 'temperature_celsius', (SELECT count(*) FROM stg WHERE temperature_celsius IS NULL)
  UNION ALL SELECT 'dim_cities', 'unique', 'city_key',
    (SELECT count(*) FROM (SELECT city_key FROM dim WHERE city_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_cities', 'not_null', 'city_key', (SELECT count(*) FROM dim WHERE city_key IS NULL)
  UNION ALL SELECT 'dim_cities', 'not_null', 'city_name', (SELECT count(*) FROM dim WHERE city_name IS NULL)
  UNION ALL SELECT 'fact_weather_observations', 'unique', 'fact_weather_key',
    (SELECT count(*) FROM (SELECT fact_weather_key FROM fact WHERE fact_weather_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_weather_observations', 'not_null', 'fact_weather_key', (SELECT count(*) FROM fact WHERE fact_weather_key IS NULL)
  UNION ALL SELECT 'fact_weather_observations', 'not_null', 'city_key', (SELECT count(*) FROM fact WHERE city_key IS NULL)
  UNION ALL SELECT 'fact_weather_observations', 'not_null', 'temperature_celsius', (SELECT count(*) FROM fact WHERE temperature_celsius IS NULL)
  UNION ALL SELECT 'fact_weather_observations', 'relationships', 'city_key',
    (SELECT count(*) FROM fact f WHERE f.city_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.city_key = f.city_key))
  UNION ALL SELECT 'fact_weather_observations', 'temperature_range', 'temperature_celsius',
    (SELECT count(*) FROM fact WHERE temperature_celsius < -60 OR temperature_celsius > 60)
  UNION ALL SELECT 'mart_daily_weather_summary', 'unique', 'daily_summary_key',
    (SELECT count(*) FROM (SELECT daily_summary_key FROM daily WHERE daily_summary_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'mart_daily_weather_summary', 'not_null', 'daily_summary_key', (SELECT count(*) FROM daily WHERE daily_summary_key IS NULL)
  UNION ALL SELECT 'mart_daily_weather_summary', 'not_null', 'min_temperature_celsius', (SELECT count(*) FROM daily WHERE min_temperature_celsius IS NULL)
  UNION ALL SELECT 'mart_daily_weather_summary', 'not_null', 'max_temperature_celsius', (SELECT count(*) FROM daily WHERE max_temperature_celsius IS NULL)
) AS checks
"""
)

CHECK_NOT_NULL_SQL = with_models(
    """
SELECT 'stg_weather_observations' AS model, c AS column_name, observation_id AS row_key FROM (
  SELECT observation_id, unnest([CASE WHEN observation_id IS NULL THEN 'observation_id' END,
    CASE WHEN city_name IS NULL THEN 'city_name' END, CASE WHEN observation_time IS NULL THEN 'observation_time' END,
    CASE WHEN temperature_celsius IS NULL THEN 'temperature_celsius' END]) AS c FROM stg) WHERE c IS NOT NULL
UNION ALL
SELECT 'dim_cities', c, city_key FROM (
  SELECT city_key, unnest([CASE WHEN city_key IS NULL THEN 'city_key' END,
    CASE WHEN city_name IS NULL THEN 'city_name' END]) AS c FROM dim) WHERE c IS NOT NULL
UNION ALL
SELECT 'fact_weather_observations', c, fact_weather_key FROM (
  SELECT fact_weather_key, unnest([CASE WHEN fact_weather_key IS NULL THEN 'fact_weather_key' END,
    CASE WHEN city_key IS NULL THEN 'city_key' END,
    CASE WHEN temperature_celsius IS NULL THEN 'temperature_celsius' END]) AS c FROM fact) WHERE c IS NOT NULL
UNION ALL
SELECT 'mart_daily_weather_summary', c, daily_summary_key FROM (
  SELECT daily_summary_key, unnest([CASE WHEN daily_summary_key IS NULL THEN 'daily_summary_key' END,
    CASE WHEN min_temperature_celsius IS NULL THEN 'min_temperature_celsius' END,
    CASE WHEN max_temperature_celsius IS NULL THEN 'max_temperature_celsius' END]) AS c FROM daily) WHERE c IS NOT NULL
"""
)

CHECK_UNIQUE_SQL = with_models(
    """
SELECT 'stg_weather_observations' AS model, 'observation_id' AS column_name, observation_id AS value, count(*) AS n_records
  FROM stg WHERE observation_id IS NOT NULL GROUP BY observation_id HAVING count(*) > 1
UNION ALL SELECT 'dim_cities', 'city_key', city_key, count(*) FROM dim WHERE city_key IS NOT NULL GROUP BY city_key HAVING count(*) > 1
UNION ALL SELECT 'fact_weather_observations', 'fact_weather_key', fact_weather_key, count(*) FROM fact
  WHERE fact_weather_key IS NOT NULL GROUP BY fact_weather_key HAVING count(*) > 1
UNION ALL SELECT 'mart_daily_weather_summary', 'daily_summary_key', daily_summary_key, count(*) FROM daily
  WHERE daily_summary_key IS NOT NULL GROUP BY daily_summary_key HAVING count(*) > 1
"""
)

CHECK_RELATIONSHIP_SQL = with_models(
    """
SELECT f.fact_weather_key, f.city_key FROM fact f
WHERE f.city_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.city_key = f.city_key)
"""
)

CHECK_TEMPERATURE_RANGE_SQL = with_models(
    """
SELECT fact_weather_key, city_name, observation_time, temperature_celsius FROM fact
WHERE temperature_celsius < -60 OR temperature_celsius > 60
"""
)
