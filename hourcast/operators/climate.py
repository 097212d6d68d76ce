"""Long-term reports from summaries that merge: percentiles by season, coverage by country and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.plans.models import with_city_key

# A sketch of this size misplaces a percentile by about 0.2 % of the rows.
SKETCH_SIZE = 1600

PERCENTILES = {
    "temperature_celsius": {"temperature_p10": 0.1, "temperature_p50": 0.5, "temperature_p90": 0.9},
    "wind_speed_kmh": {"wind_speed_p50": 0.5, "wind_speed_p95": 0.95},
}


def season(day: Column) -> Column:
    """The months of a day's season, as their initials: DJF, MAM, JJA or SON."""
    names = F.array(*map(F.lit, ("DJF", "MAM", "JJA", "SON")))
    return F.get(names, F.floor(F.month(day) % 12 / 3).cast("int"))


def climate_percentiles(metrics: DataFrame) -> DataFrame:
    """How each city's hourly temperature and wind speed are spread in each season, all years together.

    Quantile sketches are built before the shuffle and merged after it, so a
    city's hours are never sorted or gathered.
    """
    sketches = [F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE).alias(f"{c}_sketch") for c in PERCENTILES]
    counts = [F.count(c).alias(f"{c}_values") for c in PERCENTILES]
    groups = metrics.groupBy("city_name", season(F.col("observation_date")).alias("season"))
    groups = groups.agg(F.count(F.lit(1)).alias("observation_hours"), *sketches, *counts)
    # An empty sketch has no percentile.
    estimates = [
        F.when(F.col(f"{c}_values") > 0, F.kll_sketch_get_quantile_double(f"{c}_sketch", F.lit(share))).alias(name)
        for c, names in PERCENTILES.items()
        for name, share in names.items()
    ]
    return groups.select("city_name", "season", "observation_hours", *estimates)


def country_coverage(metrics: DataFrame) -> DataFrame:
    """Cities and days observed per country, by month, quarter, year and overall.

    A city's days in a month are the bits of one number. Such numbers merge
    by a bitwise or, which counts days exactly however often they occur, and
    longer periods add up their months.
    """
    months = with_city_key(metrics).groupBy("country", "city_key", F.trunc("observation_date", "month").alias("month"))
    day_bit = F.expr("shiftleft(1L, day(observation_date))")
    months = months.agg(F.bit_or(day_bit).alias("days"), F.min("observation_date").alias("first_day"))
    per_country = months.groupBy("country", "month").agg(
        F.bit_count(F.bit_or("days")).alias("days"), F.sum(F.bit_count("days")).alias("city_days"), F.min("first_day").alias("first_day")
    )

    def by_period(rows: DataFrame) -> DataFrame:
        starts = [F.trunc("month", period).alias("start") for period in ("month", "quarter", "year")] + [F.lit(None).cast("date").alias("start")]
        periods = [F.struct(F.lit(name).alias("period"), start) for name, start in zip(("month", "quarter", "year", "all"), starts)]
        return rows.withColumn("_period", F.explode(F.array(*periods))).select("*", "_period.*").drop("_period")

    # Both counts meet in one sum, where a null country is a group like any other.
    none = F.lit(0).cast("bigint")
    cities = by_period(months).select("country", "period", "start", "city_key").distinct()
    cities = cities.select("country", "period", "start", F.lit(1).cast("bigint").alias("cities"), none.alias("days"), none.alias("city_days"), F.lit(None).cast("date").alias("first_day"))
    days = by_period(per_country).select("country", "period", "start", none.alias("cities"), "days", "city_days", "first_day")
    summed = cities.union(days).groupBy("country", "period", "start")
    summed = summed.agg(*(F.sum(c).alias(c) for c in ("cities", "days", "city_days")), F.min("first_day").alias("first_day"))
    return summed.select("country", "period", F.coalesce("start", "first_day").alias("period_start"), "cities", "days", "city_days")
