"""Declared schemas of every stored table and model output.

Inputs are always read with these schemas, never inferred, so a changed
file surfaces as an error instead of a silently different type.
"""

from __future__ import annotations

from pyspark.sql import types as T

D52 = T.DecimalType(5, 2)
D72 = T.DecimalType(7, 2)
D85 = T.DecimalType(8, 5)
D382 = T.DecimalType(38, 2)
NTZ = T.TimestampNTZType()


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The nine hourly measures, in the order the forecast service returns them.
MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "weather_code",
    "surface_pressure",
    "wind_speed_10m",
    "wind_direction_10m",
]

# Stored type of each measure in the raw table.
MEASURE_TYPES: dict[str, T.DataType] = {
    "temperature_2m": D52,
    "relative_humidity_2m": D52,
    "apparent_temperature": D52,
    "precipitation": D52,
    "rain": D52,
    "weather_code": T.IntegerType(),
    "surface_pressure": D72,
    "wind_speed_10m": D52,
    "wind_direction_10m": T.IntegerType(),
}

TRACKED_LOCATIONS = _fields(
    ("location_id", T.LongType()),
    ("city_name", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("is_active", T.BooleanType()),
    ("added_by", T.StringType()),
    ("added_at", NTZ),
)

FORECAST_PAYLOADS = _fields(
    ("payload_id", T.LongType()),
    ("run_id", T.LongType()),
    ("location_id", T.LongType()),
    ("fetched_at", NTZ),
    ("landed_at", NTZ),
    ("attempts", T.IntegerType()),
    ("http_status", T.IntegerType()),
    ("body", T.StringType()),
)

RAW_WEATHER = _fields(
    ("id", T.LongType()),
    ("city_name", T.StringType()),
    ("country", T.StringType()),
    ("latitude", D85),
    ("longitude", D85),
    ("timezone", T.StringType()),
    ("observation_time", NTZ),
    *[(m, MEASURE_TYPES[m]) for m in MEASURES],
    ("ingested_at", NTZ),
    ("raw_payload", T.StringType()),
)
RAW_COLUMNS = RAW_WEATHER.fieldNames()

SAVED_FILTERS = _fields(
    ("filter_id", T.LongType()),
    ("owner", T.StringType()),
    ("label", T.StringType()),
    ("city_names", T.ArrayType(T.StringType())),
    ("created_at", NTZ),
)

SERVICE_RESPONSES = _fields(
    ("response_id", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("hourly", T.ArrayType(T.StringType())),
    ("timezone", T.StringType()),
    ("forecast_days", T.IntegerType()),
    ("attempt", T.IntegerType()),
    ("http_status", T.IntegerType()),
    ("body", T.StringType()),
)

STATION_READINGS = _fields(
    ("reading_id", T.LongType()),
    ("location_id", T.LongType()),
    ("observed_at", NTZ),
    ("received_at", NTZ),
    ("temperature_2m", T.DoubleType()),
)

TABLES: dict[str, T.StructType] = {
    "tracked_locations": TRACKED_LOCATIONS,
    "forecast_payloads": FORECAST_PAYLOADS,
    "raw_weather": RAW_WEATHER,
    "saved_filters": SAVED_FILTERS,
    "service_responses": SERVICE_RESPONSES,
    "station_readings": STATION_READINGS,
}

# A place to fetch, as the fetch job consumes it.
LOCATION = _fields(
    ("location_id", T.LongType()),
    ("name", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
)

# The part of a forecast response the loader reads. Measures are parsed as
# doubles: an integer schema would null a whole array holding 180.0.
HOURLY = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()), True)]
    + [T.StructField(m, T.ArrayType(T.DoubleType()), True) for m in MEASURES]
)
RESPONSE = T.StructType(
    [
        T.StructField("timezone", T.StringType(), True),
        T.StructField("hourly", HOURLY, True),
    ]
)

FLAT_RECORD_COLUMNS = [
    "payload_id",
    "position",
    "run_id",
    "fetched_at",
    "city_name",
    "country",
    "latitude",
    "longitude",
    "timezone",
    "observation_time",
    *MEASURES,
]

STAGING_COLUMNS = [
    "observation_id",
    "city_name",
    "country",
    "latitude",
    "longitude",
    "timezone",
    "observation_time",
    "observation_date",
    "observation_hour",
    "temperature_celsius",
    "apparent_temperature_celsius",
    "humidity_percentage",
    "precipitation_mm",
    "rain_mm",
    "weather_code",
    "pressure_hpa",
    "wind_speed_kmh",
    "wind_direction_degrees",
    "ingested_at",
]

METRICS_COLUMNS = [
    "observation_id",
    "city_name",
    "country",
    "latitude",
    "longitude",
    "timezone",
    "observation_time",
    "observation_date",
    "observation_hour",
    "temperature_celsius",
    "apparent_temperature_celsius",
    "temperature_fahrenheit",
    "temperature_category",
    "humidity_percentage",
    "pressure_hpa",
    "precipitation_mm",
    "rain_mm",
    "is_precipitating",
    "is_heavy_precipitation",
    "wind_speed_kmh",
    "wind_direction_degrees",
    "wind_category",
    "weather_code",
    "weather_condition_label",
    "ingested_at",
]

DIM_COLUMNS = [
    "city_key",
    "city_name",
    "country",
    "latitude",
    "longitude",
    "timezone",
    "total_days_tracked",
    "first_observation_at",
    "latest_observation_at",
]

FACT_COLUMNS = [
    "fact_weather_key",
    "city_key",
    "city_name",
    "observation_time",
    "observation_date",
    "observation_hour",
    "temperature_celsius",
    "apparent_temperature_celsius",
    "temperature_fahrenheit",
    "temperature_category",
    "humidity_percentage",
    "pressure_hpa",
    "precipitation_mm",
    "rain_mm",
    "is_precipitating",
    "is_heavy_precipitation",
    "wind_speed_kmh",
    "wind_direction_degrees",
    "wind_category",
    "weather_code",
    "weather_condition_label",
    "ingested_at",
]

DAILY_COLUMNS = [
    "daily_summary_key",
    "city_key",
    "city_name",
    "observation_date",
    "min_temperature_celsius",
    "max_temperature_celsius",
    "avg_temperature_celsius",
    "thermal_amplitude_celsius",
    "avg_apparent_temperature_celsius",
    "avg_humidity_percentage",
    "avg_pressure_hpa",
    "total_precipitation_mm",
    "precip_hours_count",
    "max_wind_speed_kmh",
    "avg_wind_speed_kmh",
    "total_hourly_records",
]
