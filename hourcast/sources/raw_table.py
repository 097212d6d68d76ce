"""The keyed raw observations table: Parquet partitioned by observation date.

Parquet has no MERGE, unique constraint or transaction, so an upsert here is:

1. land the typed batch once, checking the table's constraints and counting
   its records on the way;
2. read only the dates the batch touches and fold stored rows and batch
   records together, stored rows first (one shuffle on the key);
3. write the merged dates beside the stored ones and switch the table to a
   version that names them, in one step.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast import schemas
from hourcast.operators.upsert import (
    assign_new_ids,
    collapse_upserts,
    dealt_by_day,
    stored_arrival,
)
from hourcast.sources.versioned import Version, VersionedTable, hadoop_fs

PARTITION = "observation_date"
STORED = T.StructType([*schemas.RAW_WEATHER.fields, T.StructField(PARTITION, T.DateType(), True)])

# Column limits the raw table declares: text lengths and the columns that
# may not be NULL.
MAX_TEXT = {"city_name": 100, "country": 100, "timezone": 50}
REQUIRED = ["city_name", "country", "latitude", "longitude", "timezone", "observation_time"]


class ConstraintViolation(ValueError):
    """A batch breaks the raw table's declared constraints; nothing was written."""


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder the caller created earlier in the same run."""
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)


def constraint_counts() -> list[Column]:
    """Aggregates that count null required columns and over-long text."""
    checks = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REQUIRED]
    return checks + [F.count_if(F.length(c) > n).alias(f"long_{c}") for c, n in MAX_TEXT.items()]


@dataclass
class RawTable:
    """A raw observations table, staging its batches under ``staging_root``."""

    spark: SparkSession
    stored: VersionedTable
    staging_root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "RawTable":
        parent, name = os.path.split(path.rstrip("/"))
        return cls(spark, VersionedTable(spark, path, STORED, PARTITION), os.path.join(parent, "_staging", name))

    def read(self, dates: Collection | None = None) -> DataFrame:
        return self.stored.read(dates)

    def rows(self) -> DataFrame:
        """The stored rows in raw-table column order."""
        return self.read().select(*schemas.RAW_COLUMNS)

    def replace(self, rows: DataFrame, dates: Collection | None, base: Version | None = None) -> None:
        """Replace the given dates, or the whole table, by ``rows``.

        Rows bring their observation date and are dealt by it. Those without
        an id get new ones above the largest ever given out, which is kept
        with each version. Rows that replace the whole table bring their ids.
        """
        base = base or self.stored.current()
        highest = base.notes.get("highest_id", 0)
        write, seen = self.stored.write(assign_new_ids(rows, F.lit(highest)), dealt=True, highest_id=F.max("id"))
        self.stored.publish(write, dates, base, highest_id=max(highest, seen["highest_id"] or 0))

    def upsert(self, records: DataFrame) -> int:
        """Apply typed records (raw columns plus ``_arrival``) in arrival order.

        Returns the number of records applied. An empty batch returns 0 and
        touches nothing; a batch breaking the constraints raises before the
        table changes. Replaying a batch leaves the table as it is.
        """
        base = self.stored.current()
        staged = os.path.join(self.staging_root, uuid.uuid4().hex)
        observation = Observation()
        records.observe(observation, F.count(F.lit(1)).alias("records"), *constraint_counts()).write.option(
            "compression", "zstd"
        ).parquet(staged)
        try:
            violations = {name: n for name, n in observation.get.items() if n}
            applied = violations.pop("records", 0)
            if applied == 0:
                return 0
            if violations:
                raise ConstraintViolation(f"batch breaks the raw table constraints: {violations}")
            batch = self.spark.read.schema(records.schema).parquet(staged)
            dates = [r[0] for r in batch.select(F.col("observation_time").cast("date")).distinct().collect()]
            target = self.read(dates).select(*schemas.RAW_COLUMNS)
            rows = batch.select(*schemas.RAW_COLUMNS, "_arrival").unionByName(target, allowMissingColumns=True)
            rows = dealt_by_day(rows, target.count() + applied)
            merged = collapse_upserts(rows.withColumn("_arrival", F.coalesce("_arrival", stored_arrival())))
            self.replace(merged.drop("_applied"), dates, base)
            return applied
        finally:
            delete_own_folder(self.spark, staged)
