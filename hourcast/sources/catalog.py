"""Where the warehouse lives: one folder per layer, tables published by path.

The four layers are ``raw`` (the keyed raw table), ``staging`` (a view),
``intermediate`` (never stored) and ``analytics`` (the marts). Marts are
replaced in full on every build; the raw table is only ever upserted.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hourcast.sources.raw_table import RawTable
from hourcast.sources.versioned import hadoop_fs

LAYERS = ("raw", "staging", "intermediate", "analytics")
RAW_TABLE = "weather_observations"


@dataclass
class Catalog:
    """The warehouse rooted at ``root``."""

    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    def create_namespaces(self) -> "Catalog":
        """Create the layer folders if they are absent."""
        for layer in LAYERS:
            fs, jpath = hadoop_fs(self.spark, os.path.join(self.root, layer))
            fs.mkdirs(jpath)
        return self

    def raw_table(self) -> RawTable:
        return RawTable.at(self.spark, self.path("raw", RAW_TABLE))

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Staging is a view: nothing is stored, readers re-run its plan."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def publish_table(
        self,
        df: DataFrame,
        name: str,
        partition_by: str | None = None,
        counted: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Replace an analytics table in full and return it read back.

        Rows of a partitioned table come dealt by its partition column and are
        written where they lie. ``counted`` may observe the rows. It gets them
        after the last shuffle, where every row passes once even if tasks are
        repeated.
        """
        writer = (counted(df) if counted else df).write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        path = self.path("analytics", name)
        writer.parquet(path)
        return self.read_table(name)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path("analytics", name))
