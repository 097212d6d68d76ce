"""Keep the dimension, fact and daily summary current while raw rows are appended.

A city's day depends on that city's raw rows of that day alone, and on how
many rows the dimension holds for the city. Each micro-batch therefore:

1. finds the city-days its rows touch and folds them into the newest raw row
   of each city and hour;
2. recomputes, for these city-days, the identities seen on the day, and from
   them the touched cities' rows of the dimension;
3. adds all days of the cities whose number of dimension rows changed, since
   that multiplies their facts;
4. recomputes the fact and daily rows of exactly these city-days.

Tables are cut into slices, each a group of cities in a month. Only slices
with a touched city-day are written again; their other rows are copied, not
recomputed. Each row says which version of its table brought its key, so the
rows that a batch replaces or adds are found without joining hourly rows to
lists of city-days: they move between tasks once for each table written. The
dimension is published last: a batch that failed before that finds the same
cities changed when it is replayed.

No watermark: late rows for old days, revisions and new spellings apply
whenever they arrive. Once every row is consumed the published tables equal
the batch models over the whole raw table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hourcast import schemas
from hourcast.functions import city_key, trim_spaces
from hourcast.operators.dedup import latest_raw_records
from hourcast.plans import models
from hourcast.session import checkpointed, clustered_by_date
from hourcast.sources.versioned import VersionedTable

DATE = "observation_date"
CITY_DAY = ["city_key", DATE]
SLICE = "slice"
# The version of the table that last brought rows of this key.
VERSION = "key_version"
# Groups of cities that a month is cut into.
CITY_GROUPS = 8


def city_group() -> Column:
    return F.concat(F.lit("g"), F.pmod(F.xxhash64("city_key"), F.lit(CITY_GROUPS)))


def month_slice() -> Column:
    return F.concat_ws("-", F.substring(F.col(DATE).cast("string"), 1, 7), city_group())


class IncrementalMarts:
    """Stores and published tables of the incremental marts under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        raw = spark.createDataFrame([], schemas.RAW_WEATHER)
        metrics = models.int_weather_hourly_metrics(models.stg_weather_observations(raw))
        cities = models.dim_cities(metrics)
        fact = models.fact_weather_observations(metrics, cities)

        def table(layer: str, name: str, like: DataFrame) -> VersionedTable:
            schema = T.StructType([*like.schema.fields, T.StructField(VERSION, T.LongType()), T.StructField(SLICE, T.StringType())])
            return VersionedTable(spark, os.path.join(root, layer, name), schema, SLICE)

        self.latest = table("raw", "latest_records", self._keyed(raw))
        self.identity_days = table("intermediate", "city_identity_days", self._identity_days(metrics))
        self.dim = table("analytics", "dim_cities", cities)
        self.fact = table("analytics", "fact_weather_observations", fact)
        self.daily = table("analytics", "mart_daily_weather_summary", models.mart_daily_weather_summary(fact))

    @staticmethod
    def _keyed(raw: DataFrame) -> DataFrame:
        rows = raw.filter("city_name is not null and observation_time is not null").drop("raw_payload")
        return rows.withColumns({"city_key": city_key(trim_spaces(F.col("city_name"))), DATE: F.col("observation_time").cast("date")})

    @staticmethod
    def _identity_days(metrics: DataFrame) -> DataFrame:
        return models.with_city_key(metrics).groupBy(*models.DIM_GROUP, DATE).agg(
            F.min("observation_time").alias("first_observation_at"), F.max("observation_time").alias("latest_observation_at")
        )

    @staticmethod
    def _metrics(latest: DataFrame) -> DataFrame:
        return models.int_weather_hourly_metrics(models.staged_records(latest))

    @staticmethod
    def _dealt(table: VersionedTable, rows: DataFrame, slices: list[str], keys: list[str], cut: Column, n_rows: int) -> DataFrame:
        """About ``n_rows`` rows: new ones and the stored ones of their slices, with the newest version of each key as ``_newest``."""
        rows = rows.withColumns({VERSION: F.lit(table.current().number + 1).cast("bigint"), SLICE: cut})
        dealt = clustered_by_date(rows.unionByName(table.read(slices)), n_rows, SLICE, "city_key")
        return dealt.withColumn("_newest", F.max(VERSION).over(Window.partitionBy(SLICE, *keys)))

    @staticmethod
    def _publish(table: VersionedTable, dealt: DataFrame, slices: list[str]) -> DataFrame:
        """Store dealt rows as the table's ``slices``; returns those of the keys that this version brought."""
        table.publish(table.write(dealt, dealt=True)[0], slices)
        return table.read(slices).filter(F.col(VERSION) == table.current().number)

    def _replace(
        self, table: VersionedTable, rows: DataFrame, slices: list[str], keys: list[str], cut: Column, n_rows: int = 0
    ) -> DataFrame:
        """Put ``rows`` in the place of all stored ones with the same keys and return them as stored."""
        dealt = self._dealt(table, rows, slices, keys, cut, n_rows)
        return self._publish(table, dealt.filter(F.col(VERSION) == F.col("_newest")), slices)

    def _folded(self, rows: DataFrame, slices: list[str]) -> DataFrame:
        """The newest raw row of each city and hour in ``slices``, new rows included; city-days they touch have a new version."""
        n_rows = rows.count() + self.latest.read(slices).count()
        dealt = self._dealt(self.latest, rows, slices, CITY_DAY, month_slice(), n_rows)
        dealt = dealt.withColumn(VERSION, F.col("_newest"))
        return latest_raw_records(dealt, dealt_by=[SLICE, *CITY_DAY])

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        rows = self._keyed(batch)
        slices = [r[0] for r in rows.select(month_slice()).distinct().collect()]
        if not slices:
            return
        touched = self._publish(self.latest, self._folded(rows, slices), slices)
        version = self.latest.current().number
        seen = self._replace(self.identity_days, self._identity_days(self._metrics(touched)), slices, CITY_DAY, month_slice())

        cities = seen.select("city_key").distinct()
        days = self.identity_days.read().join(cities, "city_key", "left_semi")
        dim = days.groupBy(*models.DIM_GROUP).agg(
            F.count_distinct(DATE).alias("total_days_tracked"),
            F.min("first_observation_at").alias("first_observation_at"),
            F.max("latest_observation_at").alias("latest_observation_at"),
        )
        dim = checkpointed(dim.select(*schemas.DIM_COLUMNS))
        counts = dim.groupBy("city_key").agg(F.count(F.lit(1)).alias("rows"))
        before = self.dim.read().groupBy("city_key").agg(F.count(F.lit(1)).alias("rows"))
        changed = checkpointed(counts.join(before, ["city_key", "rows"], "left_anti").select("city_key", F.lit(True).alias("_changed")))

        spread = days.join(changed, "city_key", "left_semi").select(SLICE).distinct().collect()
        slices = sorted({*slices, *(r[0] for r in spread)})
        latest = self.latest.read(slices)
        rebuilt = latest.join(changed, "city_key", "left").filter((F.col(VERSION) == version) | F.col("_changed"))
        fact = models.fact_weather_observations(self._metrics(rebuilt), dim)
        fact = self._replace(self.fact, fact, slices, CITY_DAY, month_slice(), latest.count())
        self._replace(self.daily, models.mart_daily_weather_summary(fact), slices, CITY_DAY, month_slice())
        groups = [r[0] for r in dim.select(city_group()).distinct().collect()]
        self._replace(self.dim, dim, groups, ["city_key"], city_group())

    def published(self) -> dict[str, DataFrame]:
        """The dimension, fact and daily summary as they stand."""
        return {
            "dim_cities": self.dim.read().drop(VERSION, SLICE),
            "fact_weather_observations": self.fact.read().drop(VERSION, SLICE),
            "mart_daily_weather_summary": self.daily.read().drop(VERSION, SLICE),
        }


def start_incremental_daily_summary(
    spark: SparkSession, raw_dir: str, root: str, checkpoint_location: str, max_files_per_trigger: int | None = None
) -> tuple[StreamingQuery, IncrementalMarts]:
    """Consume raw-table files appended since the last run, then stop when caught up."""
    reader = spark.readStream.schema(schemas.RAW_WEATHER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    marts = IncrementalMarts(spark, root)
    query = (
        reader.parquet(raw_dir)
        .writeStream.foreachBatch(marts.apply_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    return query, marts
