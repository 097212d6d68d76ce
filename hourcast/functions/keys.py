"""Surrogate keys of the models: lower-case hex MD5 of UTF-8 text.

Each key spells the city name differently, on purpose: the observation id
hashes the name as stored, the city key the trimmed lower-cased name, and the
daily key the trimmed name with its case kept. ``concat_ws("")`` skips a NULL
part instead of nulling the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.functions.time import timestamp_text


def observation_id(raw_city_name: Column, observation_time: Column) -> Column:
    """MD5 of the untrimmed name, ``_`` and ``YYYY-MM-DD HH:MM:SS``."""
    return F.md5(F.concat_ws("", raw_city_name, F.lit("_"), timestamp_text(observation_time)))


def city_key(trimmed_city_name: Column) -> Column:
    """MD5 of the trimmed name, fully Unicode lower-cased."""
    return F.md5(F.lower(trimmed_city_name))


def daily_summary_key(trimmed_city_name: Column, observation_date: Column) -> Column:
    """MD5 of the trimmed, case-preserved name, ``_`` and ``YYYY-MM-DD``."""
    return F.md5(F.concat_ws("", trimmed_city_name, F.lit("_"), observation_date.cast("string")))
