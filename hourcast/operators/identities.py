"""Who a city is: dated versions of its country, position and zone, and one identity for all of its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.functions import city_key, trim_spaces
from hourcast.operators.upsert import DAY, LAST_SEEN, stored_arrival
from hourcast.session import clustered_by_date, stored

ATTRIBUTES = ["country", "latitude", "longitude", "timezone"]


def _city_key() -> Column:
    return city_key(trim_spaces(F.col("city_name")))


def city_history(raw: DataFrame) -> DataFrame:
    """Each city's country, position and time zone as versions without gaps or overlaps.

    A load writes a city's rows at one moment, nearly always alike, so loads
    are compared instead of rows. Only loads that disagree within themselves
    are looked at row by row.
    """
    known = raw.select("id", "ingested_at", "city_name", *ATTRIBUTES).na.drop()
    rows = known.select(_city_key().alias("city_key"), "ingested_at", "id", F.struct(*ATTRIBUTES).alias("now"))
    moment = ["city_key", "ingested_at"]
    loads = rows.groupBy(*moment).agg(F.min("id").alias("id"), F.min("now").alias("now"), F.max("now").alias("other"))
    mixed = rows.join(loads.filter("now <> other").select(*moment), moment, "left_semi")
    steps = loads.filter("now = other").drop("other").union(mixed)
    order = Window.partitionBy("city_key").orderBy("ingested_at", "id")
    changes = steps.withColumn("before", F.lag("now").over(order)).filter("before is null or before <> now")
    return changes.select(
        "city_key",
        F.row_number().over(order).cast("bigint").alias("version"),
        "now.*",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(order).alias("valid_to"),
    )


def with_one_identity(raw: DataFrame) -> DataFrame:
    """The raw table with one row per city and hour, and one name, country, position and zone per city.

    Names that differ in case or outer blanks are one city. Its identity is
    that of its first complete row. An hour keeps the id and the audit text of
    its first arrival and the measures of its last. Rows come with their date,
    dealt by it.
    """
    keyed = raw.filter("city_name is not null and observation_time is not null")
    keyed = keyed.withColumns({"_city": F.lower(trim_spaces(F.col("city_name"))), "_arrival": stored_arrival()})
    identity = ["city_name", *ATTRIBUTES]
    incomplete = F.exists(F.array(*(F.col(c).isNull() for c in identity)), lambda x: x)
    cities = stored(keyed.groupBy("_city").agg(F.min_by(F.struct(*identity), F.struct(incomplete, "_arrival")).alias("_identity")))
    narrow = keyed.select("_city", "observation_time", "id", "raw_payload", *LAST_SEEN)
    dealt = clustered_by_date(narrow.withColumn(DAY, F.col("observation_time").cast("date")), raw.count(), then="_city")
    hours = dealt.withColumn("_arrival", stored_arrival()).groupBy(DAY, "_city", "observation_time").agg(
        F.min_by(F.struct("id", "raw_payload"), "_arrival").alias("_first"), F.max_by(F.struct(*LAST_SEEN), "_arrival").alias("_last")
    )
    rows = hours.join(cities, "_city").select(DAY, "observation_time", "_identity.*", "_first.*", "_last.*")
    return rows.select(*schemas.RAW_COLUMNS, DAY)
