"""Pipelines: load landed responses, rebuild the marts, run a whole scheduled run."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.operators import payloads as P
from hourcast.operators import quality
from hourcast.operators.identities import with_one_identity
from hourcast.operators.upsert import DAY, dealt_by_day
from hourcast.plans import models
from hourcast.session import checkpointed, clustered_by_date, stored
from hourcast.sources.catalog import Catalog
from hourcast.sources.raw_table import RawTable

log = logging.getLogger(__name__)

MART_OUTPUTS = (
    "stg_weather_observations",
    "dim_cities",
    "fact_weather_observations",
    "mart_daily_weather_summary",
)


# The keys of this many cities can be sent to every task, about 50 MB.
CITIES_SENT = 500_000


@dataclass
class LoadResult:
    validated: DataFrame
    records_per_run: DataFrame
    records_applied: int


def accepted_records(payloads: DataFrame, tracked: DataFrame, validated: DataFrame) -> DataFrame:
    """Typed records of the runs validation accepts.

    Payloads landed twice give each record twice. They arrive at the same
    moment, so an upsert ends the same and no body has to be shuffled.
    """
    accepted_runs = stored(validated.filter(F.col("run_accepted")).select("run_id").distinct())
    bodies = payloads.join(accepted_runs, "run_id", "left_semi")
    return P.typed_records(P.flat_records(P.checked_payloads(bodies, tracked)))


def quarantine(payloads: DataFrame, validated: DataFrame, path: str) -> DataFrame:
    """Keep every response of a rejected run apart from the raw table, each once however often it runs."""
    rejected = stored(validated.filter(~F.col("run_accepted")).select("run_id").distinct())
    kept = payloads.join(rejected, "run_id", "left_semi").join(
        validated.select("payload_id", "problem"), "payload_id", "left"
    )
    kept = kept.dropDuplicates(["payload_id"])
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)
    return kept.sparkSession.read.schema(kept.schema).parquet(path)


def load_forecasts(
    spark: SparkSession, payloads: DataFrame, tracked: DataFrame, raw: RawTable, quarantine_path: str
) -> LoadResult:
    """Validate landed responses, quarantine rejected runs, upsert the rest.

    Every check runs before the raw table is written; a run with any harmful
    problem contributes no record.
    """
    validated = P.validate_payloads(payloads, tracked)
    quarantine(payloads, validated, quarantine_path)
    raw.upsert(accepted_records(payloads, tracked, validated))
    loaded = P.records_loaded(validated)
    applied = loaded.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    log.info("upserted %d records", applied)
    return LoadResult(validated, loaded, applied)


def publish_marts(catalog: Catalog, raw: DataFrame) -> dict[str, dict[str, int]]:
    """Rebuild and publish staging, dimension, fact and daily summary from ``raw``.

    The metrics are stored once for the staging view, the dimension and the
    fact. Raw rows are dealt by day before they are deduplicated, so metrics
    and facts are written without moving them again. The dimension is written
    before the fact so the fact's join reads a stored, counted table; the
    daily summary reads the stored fact. Rows, nulls and
    implausible temperatures are counted while each output is written: returns
    these counts by output. A failing step raises and stops the rest.
    """
    counts = {name: Observation() for name in MART_OUTPUTS}

    def counted(name: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.observe(counts[name], F.count(F.lit(1)).alias("rows"), *quality.row_checks(name))

    staging = models.stg_weather_observations(dealt_by_day(raw, raw.count()), [DAY])
    metrics = stored(counted("stg_weather_observations")(models.int_weather_hourly_metrics(staging)))
    # The metrics have every row and column of staging.
    catalog.publish_view(metrics.select(*schemas.STAGING_COLUMNS), "stg_weather_observations")
    cities = catalog.publish_table(models.dim_cities(metrics), "dim_cities", counted=counted("dim_cities"))
    if counts["dim_cities"].get["rows"] <= CITIES_SENT:
        fact = models.fact_weather_observations(metrics, F.broadcast(cities))
    else:  # The join deals the facts by city.
        fact = clustered_by_date(models.fact_weather_observations(metrics, cities), metrics.count())
    fact = catalog.publish_table(fact, "fact_weather_observations", DAY, counted("fact_weather_observations"))
    daily = models.mart_daily_weather_summary(fact.select(*schemas.FACT_COLUMNS))
    catalog.publish_table(daily, "mart_daily_weather_summary", counted=counted("mart_daily_weather_summary"))
    return {name: observation.get for name, observation in counts.items()}


def row_counts(spark: SparkSession, counts: dict[str, dict[str, int]]) -> DataFrame:
    """One row per published output with its number of rows."""
    return spark.createDataFrame([(name, seen["rows"]) for name, seen in counts.items()], "output string, row_count bigint")


def rebuild_marts(catalog: Catalog, raw: DataFrame) -> DataFrame:
    """Rebuild and publish every mart; returns one row per output with its row count."""
    return row_counts(catalog.spark, publish_marts(catalog, raw))


def published_models(catalog: Catalog) -> dict[str, DataFrame]:
    return {
        "stg_weather_observations": catalog.spark.table("stg_weather_observations"),
        "dim_cities": catalog.read_table("dim_cities"),
        "fact_weather_observations": catalog.read_table("fact_weather_observations").select(*schemas.FACT_COLUMNS),
        "mart_daily_weather_summary": catalog.read_table("mart_daily_weather_summary"),
    }


class RepeatedKeys(RuntimeError):
    """Marts built from repaired rows still repeat a key."""


def repair_city_identities(catalog: Catalog, raw: DataFrame) -> DataFrame:
    """Store ``raw`` with one identity per city as the raw table, rebuild the marts and check that no key repeats."""
    catalog.raw_table().replace(with_one_identity(raw), None)
    repaired = catalog.raw_table().rows()
    rebuild_marts(catalog, repaired)
    repeated = quality.unique_violations(published_models(catalog), are_stored=True).take(1)
    if repeated:
        raise RepeatedKeys(f"{repeated[0].model}.{repeated[0].column_name} repeats {repeated[0].value}")
    return repaired


@dataclass
class RunResult:
    records_applied: int
    records_per_run: DataFrame
    outputs: DataFrame
    report: DataFrame


class DataQualityError(RuntimeError):
    """Some data check failed; the marts stay published. ``result`` tells what the run did."""

    def __init__(self, result: RunResult, failed: list[str]):
        super().__init__(f"{len(failed)} data checks failed after {result.records_applied} records: {', '.join(failed)}")
        self.result = result
        self.report = result.report
        self.failed = failed


def weather_etl_run(
    spark: SparkSession, payloads: DataFrame, tracked: DataFrame, warehouse_root: str, fail_on_check: bool = True
) -> RunResult:
    """One scheduled run: load, rebuild and publish the marts, then run every check.

    Checks run after publishing, so a failed check fails the run but leaves
    the new marts visible. A failed load or build raises before the later
    steps.
    """
    catalog = Catalog(spark, warehouse_root).create_namespaces()
    loaded = load_forecasts(
        spark, payloads, tracked, catalog.raw_table(), os.path.join(warehouse_root, "quarantine", "payloads")
    )
    counts = publish_marts(catalog, catalog.raw_table().rows())
    report = checkpointed(quality.quality_report(spark, published_models(catalog), counts))
    result = RunResult(loaded.records_applied, loaded.records_per_run, row_counts(spark, counts), report)
    failed = [f"{r.model}.{r.check_name}.{r.column_name}" for r in report.filter(~F.col("passed")).collect()]
    if failed and fail_on_check:
        raise DataQualityError(result, failed)
    return result
