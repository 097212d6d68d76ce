"""DuckDB SQL stating the results of the reports in ``outlook``."""

from hourcast.plans.duckdb_sql import rounded_mean, with_models

MONTHLY_CLIMATE_SUMMARY_SQL = with_models(
    f"""
, months AS (
  SELECT city_name, date_trunc('month', observation_date)::DATE AS month, count(*) AS days,
    min(min_temperature_celsius) AS low, max(max_temperature_celsius) AS high,
    {rounded_mean('avg_temperature_celsius')} AS mean,
    sum(total_precipitation_mm) AS rain, count(*) FILTER (min_temperature_celsius < 0) AS frost_days,
    count(*) FILTER (precip_hours_count > 0) AS wet_days
  FROM daily GROUP BY ALL
)
SELECT m.*, m.mean - e.mean FROM months m
LEFT JOIN months e ON e.city_name = m.city_name AND e.month + INTERVAL 1 YEAR = m.month
""".lstrip()
)

BACKFILL_PLAN_SQL = """
WITH seen AS (
  SELECT DISTINCT city_name, observation_time::DATE AS day, hour(observation_time) AS hour
  FROM raw_weather WHERE city_name IS NOT NULL AND observation_time IS NOT NULL
), wanted AS (
  SELECT location_id, city_name,
    unnest(generate_series(added_at::DATE, (SELECT max(day) FROM seen), INTERVAL 1 DAY))::DATE AS day
  FROM tracked_locations WHERE is_active
), gaps AS (
  SELECT w.location_id, w.city_name, w.day, 24 - count(s.hour) AS missing
  FROM wanted w LEFT JOIN seen s ON s.city_name = w.city_name AND s.day = w.day
  GROUP BY ALL HAVING count(s.hour) < 24
), numbered AS (
  SELECT *, day - row_number() OVER (PARTITION BY location_id ORDER BY day)::INTEGER AS stretch FROM gaps
)
SELECT location_id, city_name, min(day), max(day), sum(missing)::BIGINT FROM numbered
GROUP BY location_id, city_name, stretch
"""
