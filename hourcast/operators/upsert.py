"""Keyed upserts by city name and hour, expressed as one aggregation.

Applying upserts in arrival order keeps, per key, the identity of the first
arrival (id, country, coordinates, zone, audit JSON) and the measures and
``ingested_at`` of the last, nulls included. That is ``min_by`` and
``max_by`` over an arrival-order struct, so a merge is one shuffle
on the key, whatever the batch boundaries were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.session import clustered_by_date

KEY = ["city_name", "observation_time"]
DAY = "observation_date"
FIRST_SEEN = ["id", "country", "latitude", "longitude", "timezone", "raw_payload"]
LAST_SEEN = [*schemas.MEASURES, "ingested_at"]


def stored_arrival(source: int = 0) -> Column:
    """Arrival order of stored raw rows: ingested_at ascending, NULL last, then id.

    Shares the field layout of batch arrivals, whose ``source`` is 1, so
    stored rows always come first in a merge.
    """
    return F.struct(
        F.lit(source).alias("source"),
        F.when(F.col("ingested_at").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("_late"),
        F.col("ingested_at").alias("t"),
        F.col("id").alias("seq"),
        F.lit(0).cast("bigint").alias("pos"),
    )


def batch_arrival(fetched_at: Column, payload_id: Column, position: Column) -> Column:
    """Arrival order of loaded records: fetch time, payload, position in the payload."""
    return F.struct(
        F.lit(1).alias("source"),
        F.lit(0).cast("bigint").alias("_late"),
        fetched_at.alias("t"),
        payload_id.cast("bigint").alias("seq"),
        position.cast("bigint").alias("pos"),
    )


def collapse_upserts(rows: DataFrame, arrival: str = "_arrival") -> DataFrame:
    """One row per key: first arrival's identity, last arrival's measures.

    ``rows`` has the raw columns and an ``arrival`` struct. Keys with a NULL
    part are grouped as values of their own; callers drop them first where
    the table forbids them. ``_applied`` counts the batch rows of each key. A
    row without an arrival only lends its id to a key that has none.

    Rows that :func:`dealt_by_day` has dealt are folded where they are, and
    come out ordered by day as a write by day needs them.
    """
    order = F.col(arrival)
    rows = rows if DAY in rows.columns else rows.withColumn(DAY, F.col("observation_time").cast("date"))
    agg = rows.groupBy(DAY, *KEY).agg(
        F.max("id").alias("_id"),
        F.min_by(F.struct(*FIRST_SEEN), order).alias("_first"),
        F.max_by(F.struct(*LAST_SEEN), order).alias("_last"),
        F.count_if(order["source"] == 1).alias("_applied"),
    )
    cols = {c: F.col("_first")[c] for c in FIRST_SEEN}
    cols.update({c: F.col("_last")[c] for c in LAST_SEEN})
    cols.update({c: F.col(c) for c in KEY})
    cols["id"] = F.coalesce(cols["id"], "_id")
    return agg.select(*[cols[c].alias(c) for c in schemas.RAW_COLUMNS], DAY, "_applied")


def dealt_by_day(rows: DataFrame, n_rows: int) -> DataFrame:
    """About ``n_rows`` rows with their observation date, all rows of a city's day in one partition.

    This one shuffle serves both the fold by key and the write by day.
    """
    return clustered_by_date(rows.withColumn(DAY, F.col("observation_time").cast("date")), n_rows)


def compact_raw(raw: DataFrame) -> DataFrame:
    """The append-only raw table folded into one row per exact city name and hour, with its date, dealt by day."""
    keyed = raw.filter(F.col("city_name").isNotNull() & F.col("observation_time").isNotNull())
    return collapse_upserts(dealt_by_day(keyed, raw.count()).withColumn("_arrival", stored_arrival())).drop("_applied")


def assign_new_ids(merged: DataFrame, existing_max_id: Column) -> DataFrame:
    """Give rows without an id one no other row has: above every stored id.

    ``monotonically_increasing_id`` is unique across partitions, so no
    global counter or single task is needed.
    """
    base = F.coalesce(existing_max_id, F.lit(0)) + 1
    return merged.withColumn("id", F.coalesce(F.col("id"), base + F.monotonically_increasing_id()))
