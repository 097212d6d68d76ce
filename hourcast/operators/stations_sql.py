"""DuckDB SQL stating the results of the station reports, by comparing every outage and every place."""

STATION_OUTAGES_SQL = """
WITH reports AS (
  SELECT DISTINCT location_id, date_trunc('hour', observed_at) AS hour FROM station_readings WHERE observed_at IS NOT NULL
), spaced AS (
  SELECT *, lead(hour) OVER (PARTITION BY location_id ORDER BY hour) AS next FROM reports
), outages AS (
  SELECT location_id, hour + INTERVAL 1 HOUR AS stopped_at, next AS resumed_at FROM spaced
  WHERE next > hour + INTERVAL 1 HOUR OR (next IS NULL AND hour < (SELECT max(hour) FROM reports))
)
SELECT o.location_id, o.stopped_at, o.resumed_at,
  (SELECT count(*) FROM outages p WHERE p.stopped_at = o.stopped_at),
  (SELECT count(*) FROM outages p WHERE p.stopped_at <= o.stopped_at AND coalesce(p.resumed_at > o.stopped_at, true)),
  (SELECT count(*) FROM reports r WHERE r.hour = o.stopped_at)
FROM outages o
"""

FILL_MISSING_HOURS_SQL = """
WITH places AS (
  SELECT location_id, radians(latitude) AS lat, radians(longitude) AS lon
  FROM tracked_locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), known AS (
  SELECT location_id, date_trunc('hour', observed_at) AS hour, any_value(lat) AS lat, any_value(lon) AS lon,
    arg_max(temperature_2m, {'received': received_at, 'reading': reading_id}) AS temperature
  FROM station_readings JOIN places USING (location_id)
  WHERE observed_at IS NOT NULL AND temperature_2m IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT location_id, any_value(lat) AS lat, any_value(lon) AS lon, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
  FROM known GROUP BY location_id
), gaps AS (
  SELECT * FROM spans ANTI JOIN known USING (location_id, hour)
), sources AS (
  SELECT g.location_id, g.hour, k.location_id AS source, k.temperature, CASE WHEN k.location_id IS NOT NULL THEN
    2 * 6371 * asin(sqrt(least(1, pow(sin((g.lat - k.lat) / 2), 2) + cos(g.lat) * cos(k.lat) * pow(sin((g.lon - k.lon) / 2), 2)))) END AS km
  FROM gaps g LEFT JOIN known k USING (hour)
)
SELECT location_id, hour, source, km, temperature FROM sources
QUALIFY row_number() OVER (PARTITION BY location_id, hour ORDER BY km, source) = 1
"""
