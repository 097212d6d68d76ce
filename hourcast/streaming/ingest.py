"""Keep the raw table current from a stream of landed response files.

Upserts depend on order, and a run may only load once all of its responses
are loadable, so a late response can change which records count and in what
order. Each micro-batch therefore:

1. stores its landed rows under its epoch, partitioned by run (a replayed
   epoch overwrites the same folder);
2. re-validates every run the batch touches from all of that run's landed
   responses;
3. rewrites, for the observation dates those runs cover, the table of
   accepted records: other runs' records stay, the touched runs' records are
   replaced by what their runs now contribute;
4. rebuilds those dates of the raw table by folding their accepted records in
   (fetch time, payload, position) order, keeping the ids of keys already
   stored and emptying dates that no longer hold a record.

After the stream has consumed every file, each date holds exactly what one
batch load of the whole input gives, whatever the micro-batch boundaries,
landing order, late landings or landed copies. No watermark is used:
revisions of any age apply.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourcast import schemas
from hourcast.operators import payloads as P
from hourcast.operators.upsert import KEY, collapse_upserts, dealt_by_day
from hourcast.session import clustered_by_date, stored
from hourcast.sources.raw_table import PARTITION, RawTable, delete_own_folder
from hourcast.sources.versioned import VersionedTable


class IncrementalLoader:
    """The per-micro-batch upsert logic, with its stores under ``root``."""

    def __init__(self, spark: SparkSession, tracked: DataFrame, root: str):
        self.spark = spark
        self.tracked = tracked
        self.root = root
        self.landed = os.path.join(root, "landed")
        self.accepted = os.path.join(root, "accepted_records")
        self.raw = RawTable.at(spark, os.path.join(root, "raw", "weather_observations"))

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        self._made: list[str] = []
        try:
            self._apply(batch, epoch_id)
        finally:
            for path in self._made:
                delete_own_folder(self.spark, path)

    def _apply(self, batch: DataFrame, epoch_id: int) -> None:
        runs = [r[0] for r in batch.select("run_id").distinct().collect()]
        if not runs:
            return
        batch.write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(self.landed, f"epoch={epoch_id}"))
        landed = self.spark.read.parquet(self.landed)
        landed = landed.select(*[F.col(f.name).cast(f.dataType) for f in schemas.FORECAST_PAYLOADS.fields])
        touched = landed.filter(F.col("run_id").isin(runs))
        acceptance = P.run_acceptance(P.payload_problems(touched, self.tracked)).select("run_id", "run_accepted")
        records = self._records(touched, acceptance)
        staged = os.path.join(self.root, "_staging", f"epoch-{epoch_id}-{uuid.uuid4().hex[:8]}")
        self._made.append(staged)
        records.write.option("compression", "zstd").parquet(os.path.join(staged, "records"))
        records = self.spark.read.schema(records.schema).parquet(os.path.join(staged, "records"))
        dates = [r[0] for r in records.select(PARTITION).distinct().collect()]
        if not dates:
            return
        now = records.filter(F.col("run_accepted")).drop("run_accepted")
        accepted = VersionedTable(self.spark, self.accepted, now.schema, PARTITION)
        kept = accepted.read(dates).filter(~F.col("run_id").isin(runs))
        renewed = clustered_by_date(now.unionByName(kept), now.count() + kept.count())
        accepted.publish(accepted.write(renewed, dealt=True)[0], dates)
        current = accepted.read(dates).select(*schemas.RAW_COLUMNS, "_arrival")
        # Rows without an arrival keep the ids of keys already stored.
        known = self.raw.read(dates).select(*KEY, "id")
        rows = dealt_by_day(current.unionByName(known, allowMissingColumns=True), current.count() + known.count())
        self.raw.replace(collapse_upserts(rows).filter("_applied > 0"), dates)

    def _records(self, bodies: DataFrame, acceptance: DataFrame) -> DataFrame:
        """Typed records of every loadable response of the touched runs, with whether its run is accepted."""
        typed = P.typed_records(P.flat_records(P.checked_payloads(bodies, self.tracked)), keep=["run_id"])
        # Stored, so that the few runs are sent to the records and no run's records have to meet in one task.
        return typed.join(stored(acceptance), "run_id").withColumn(
            PARTITION, F.col("observation_time").cast("date")
        )


def start_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    tracked: DataFrame,
    root: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process the files landed since the previous run, then stop when caught up.

    Progress lives in ``checkpoint_location``; a restart resumes from it and
    a replayed micro-batch recomputes the same dates from the same stores.
    """
    reader = spark.readStream.schema(schemas.FORECAST_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    loader = IncrementalLoader(spark, tracked, root)
    return (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(loader.apply_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )


def raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stream-maintained raw table in raw-table column order."""
    return RawTable.at(spark, os.path.join(root, "raw", "weather_observations")).rows()
