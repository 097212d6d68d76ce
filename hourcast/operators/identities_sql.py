"""DuckDB SQL stating the results of the city identity jobs and of the coverage by country."""

from hourcast.plans.duckdb_sql import with_models

CITY_HISTORY_SQL = """
WITH known AS (
  SELECT DISTINCT id, md5(lower(trim(city_name, ' '))) AS city_key, country, latitude, longitude, timezone, ingested_at,
    {'a': country, 'b': latitude, 'c': longitude, 'd': timezone} AS now
  FROM raw_weather
  WHERE city_name IS NOT NULL AND country IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND timezone IS NOT NULL AND ingested_at IS NOT NULL
), steps AS (
  SELECT *, lag(now) OVER (PARTITION BY city_key ORDER BY ingested_at, id) AS before FROM known
)
SELECT city_key, row_number() OVER w, country, latitude, longitude, timezone, ingested_at, lead(ingested_at) OVER w
FROM steps WHERE before IS NULL OR before <> now
WINDOW w AS (PARTITION BY city_key ORDER BY ingested_at, id)
"""

REPAIR_CITY_IDENTITIES_SQL = """
WITH keyed AS (
  SELECT DISTINCT *, lower(trim(city_name, ' ')) AS city,
    country IS NULL OR latitude IS NULL OR longitude IS NULL OR timezone IS NULL AS incomplete
  FROM raw_weather WHERE city_name IS NOT NULL AND observation_time IS NOT NULL
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY city ORDER BY incomplete, ingested_at ASC NULLS LAST, id) AS city_rank,
    row_number() OVER (PARTITION BY city, observation_time ORDER BY ingested_at ASC NULLS LAST, id) AS first_rank,
    row_number() OVER (PARTITION BY city, observation_time ORDER BY ingested_at DESC NULLS FIRST, id DESC) AS last_rank
  FROM keyed
)
SELECT f.id, c.city_name, c.country, c.latitude, c.longitude, c.timezone, f.observation_time,
  l.temperature_2m, l.relative_humidity_2m, l.apparent_temperature, l.precipitation, l.rain,
  l.weather_code, l.surface_pressure, l.wind_speed_10m, l.wind_direction_10m, l.ingested_at, f.raw_payload
FROM ranked f JOIN ranked l USING (city, observation_time) JOIN ranked c USING (city)
WHERE f.first_rank = 1 AND l.last_rank = 1 AND c.city_rank = 1
"""

COUNTRY_COVERAGE_SQL = with_models(
    """
, seen AS (
  SELECT DISTINCT country, md5(lower(city_name)) AS city_key, observation_date AS day FROM metrics
), periods AS (
  SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period FROM seen
), started AS (
  SELECT *, min(day) OVER (PARTITION BY country) AS start
  FROM (SELECT * FROM periods WHERE period = 'all')
  UNION ALL
  SELECT *, date_trunc(period, day)::DATE FROM periods WHERE period <> 'all'
)
SELECT country, period, start, count(DISTINCT city_key), count(DISTINCT day), count(*) FROM started GROUP BY ALL
""".lstrip(),
    "metrics",
)
