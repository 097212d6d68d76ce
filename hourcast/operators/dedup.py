"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``newest_first`` ordering.

    ``row_number() == 1`` is planned as a window group limit on both sides of
    the shuffle, so each map task forwards at most one row per key. A key is
    one city and hour, a group of bounded size even for the busiest place.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_raw_records(raw: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """The most recently ingested raw row per stored city name and hour.

    Names compare exactly as stored and a NULL name or time is a key of its
    own. A NULL ``ingested_at`` ranks newest, then the latest time, then the
    largest id; copies sharing an id are interchangeable. Rows already dealt
    by columns that follow from name and time, ``dealt_by``, stay where they are.
    """
    return latest_per_key(
        raw,
        [*dealt_by, "city_name", "observation_time"],
        [F.col("ingested_at").desc_nulls_first(), F.col("id").desc()],
    )
