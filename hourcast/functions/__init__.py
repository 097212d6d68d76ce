"""Column expressions: keys, bands, labels, time parts and rounding.

Every function maps Columns to a Column built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from hourcast.functions.bands import (
    fahrenheit,
    is_heavy_precipitation,
    is_precipitating,
    temperature_category,
    weather_condition_label,
    wind_category,
)
from hourcast.functions.keys import city_key, daily_summary_key, observation_id
from hourcast.functions.numeric import exact_rounded_mean, to_column_scale
from hourcast.functions.text import trim_spaces
from hourcast.functions.time import local_date, local_hour, parse_local_time, timestamp_text

__all__ = [
    "city_key",
    "daily_summary_key",
    "exact_rounded_mean",
    "fahrenheit",
    "is_heavy_precipitation",
    "is_precipitating",
    "local_date",
    "local_hour",
    "observation_id",
    "parse_local_time",
    "temperature_category",
    "timestamp_text",
    "to_column_scale",
    "trim_spaces",
    "weather_condition_label",
    "wind_category",
]
