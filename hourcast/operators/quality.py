"""Data-quality checks on the staging view and the three marts.

Each check counts violations and passes when there are none. Counts of all
not-null and range checks of one model come from a single aggregate; each
uniqueness check is one grouped count and the relationship check one anti
join, all gathered into one row by scalar subqueries and unpivoted. A run that
writes the models counts their rows on the way and needs no such aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import stored

# Plausible hourly temperatures, bounds included.
TEMPERATURE_LOW = Decimal("-60")
TEMPERATURE_HIGH = Decimal("60")


@dataclass(frozen=True)
class ModelChecks:
    """The checks configured for one model."""

    model: str
    key: str
    unique: tuple[str, ...]
    not_null: tuple[str, ...]


# The configured checks, in report order.
CHECKS = (
    ModelChecks(
        "stg_weather_observations",
        "observation_id",
        ("observation_id",),
        ("observation_id", "city_name", "observation_time", "temperature_celsius"),
    ),
    ModelChecks("dim_cities", "city_key", ("city_key",), ("city_key", "city_name")),
    ModelChecks(
        "fact_weather_observations",
        "fact_weather_key",
        ("fact_weather_key",),
        ("fact_weather_key", "city_key", "temperature_celsius"),
    ),
    ModelChecks(
        "mart_daily_weather_summary",
        "daily_summary_key",
        ("daily_summary_key",),
        ("daily_summary_key", "min_temperature_celsius", "max_temperature_celsius"),
    ),
)

FACT = "fact_weather_observations"
DIM = "dim_cities"


def out_of_range(temperature):
    return (temperature < TEMPERATURE_LOW) | (temperature > TEMPERATURE_HIGH)


def not_null_violations(models: dict[str, DataFrame]) -> DataFrame:
    """One row per checked model row and null checked column, keyed by the row's key.

    Each model is read once: a row emits the names of its null columns.
    """
    parts = []
    for spec in CHECKS:
        df = models[spec.model]
        null_cols = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.not_null]),
            lambda x: x.isNotNull(),
        )
        parts.append(
            df.select(
                F.lit(spec.model).alias("model"),
                F.explode(null_cols).alias("column_name"),
                F.col(spec.key).cast("string").alias("row_key"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_keys(df: DataFrame, column: str) -> DataFrame:
    """Non-null values held by more than one row, with how many rows hold each."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def sharing_a_hash(df: DataFrame, column: str) -> DataFrame:
    """The non-null values of ``column`` whose 64-bit hash comes more than once, so all that repeat.

    Only hashes are shuffled to find them. ``df`` is read twice.
    """
    keys = df.filter(F.col(column).isNotNull()).select(column, F.xxhash64(column).alias("_hash"))
    hashes = keys.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash")
    return keys.join(stored(hashes), "_hash", "left_semi").drop("_hash")


def unique_violations(models: dict[str, DataFrame], are_stored: bool = False) -> DataFrame:
    """One row per model and key that repeats. Models that ``are_stored`` are read twice to shuffle less."""
    parts = []
    for spec in CHECKS:
        df = models[spec.model]
        for column in spec.unique:
            parts.append(
                repeated_keys(sharing_a_hash(df, column) if are_stored else df, column).select(
                    F.lit(spec.model).alias("model"),
                    F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"),
                    "n_records",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(child: DataFrame, parent: DataFrame, column: str = "city_key") -> DataFrame:
    """Child rows whose non-null key matches no parent row."""
    parent_keys = parent.select(column).filter(F.col(column).isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")


def relationship_violations(fact: DataFrame, cities: DataFrame) -> DataFrame:
    return orphan_keys(fact, cities).select("fact_weather_key", "city_key")


def temperature_range_violations(fact: DataFrame) -> DataFrame:
    return fact.filter(out_of_range(F.col("temperature_celsius"))).select(
        "fact_weather_key", "city_name", "observation_time", "temperature_celsius"
    )


def row_checks(model: str) -> list[Column]:
    """Aggregates that count a model's rows failing its not-null checks, by column, and its ``_range`` check.

    They need no other row, so they can be observed while the model is written.
    """
    spec = next(spec for spec in CHECKS if spec.model == model)
    counts = [F.count_if(F.col(c).isNull()).alias(c) for c in spec.not_null]
    if model == FACT:
        counts.append(F.count_if(out_of_range(F.col("temperature_celsius"))).alias("_range"))
    return counts


def quality_report(
    spark: SparkSession, models: dict[str, DataFrame], observed: Mapping[str, Mapping[str, int]] | None = None
) -> DataFrame:
    """The 18 configured checks: model, check name, column, failures, passed.

    ``observed`` holds each model's ``row_checks`` if they were counted when
    the models were written; only keys are then read again.
    """
    entries: list[tuple[str, str, str, object]] = []
    for spec in CHECKS:
        df = models[spec.model]
        row = None if observed else df.agg(*row_checks(spec.model))

        def failing(count: str) -> Column:
            return F.lit(observed[spec.model][count]) if observed else row.select(count).scalar()

        for column in spec.unique:
            entries.append(
                (spec.model, "unique", column, repeated_keys(df, column).select(F.count(F.lit(1))).scalar())
            )
        for column in spec.not_null:
            entries.append((spec.model, "not_null", column, failing(column)))
        if spec.model == FACT:
            entries.append(
                (
                    spec.model,
                    "relationships",
                    "city_key",
                    orphan_keys(df, models[DIM]).select(F.count(F.lit(1))).scalar(),
                )
            )
            entries.append((spec.model, "temperature_range", "temperature_celsius", failing("_range")))
    one_row = spark.range(1).select(*[e[3].cast("bigint").alias(f"c{i}") for i, e in enumerate(entries)])
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("model"),
                    F.lit(check).alias("check_name"),
                    F.lit(col).alias("column_name"),
                    F.col(f"c{i}").alias("failures"),
                )
                for i, (m, check, col, _) in enumerate(entries)
            ]
        )
    )
    return one_row.select(stacked).withColumn("passed", F.col("failures") == 0)
