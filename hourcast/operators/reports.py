"""Dashboard queries over the published marts.

Every report is a DataFrame; only the caller collects. City selections come
from saved dashboard filters: a NULL list selects every city, an empty list
none, and names match the daily summary's ``city_name`` exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast import schemas
from hourcast.operators.ordering import rank_rows

D382 = T.DecimalType(38, 2)

# The dashboard reads at most this many hourly facts and previews this many.
LATEST_FACT_ROWS = 1000
PREVIEW_FACT_ROWS = 100

# Parts into which rows are cut to meet the filters that select every city.
SELECT_ALL_SLOTS = 64


def _one_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """A one-row frame of scalar subqueries; each subquery runs once."""
    return spark.range(1).select(*[c.alias(n) for n, c in columns.items()])


def kpis(cities: DataFrame, fact: DataFrame, daily: DataFrame) -> DataFrame:
    """Headline figures; no city selection applies.

    The observation count stops at the 1,000 facts the dashboard loads, and
    the temperature is the plain mean of daily means, each day counted once.
    """
    mean_of_means = F.try_divide(
        F.sum("avg_temperature_celsius").cast("double"), F.count("avg_temperature_celsius")
    )
    return _one_row(
        cities.sparkSession,
        cities_tracked=cities.select(F.count(F.lit(1))).scalar(),
        hourly_observations=fact.limit(LATEST_FACT_ROWS).select(F.count(F.lit(1))).scalar(),
        global_avg_temperature_celsius=daily.select(mean_of_means).scalar(),
        total_precipitation_mm=daily.select(
            F.coalesce(F.sum("total_precipitation_mm"), F.lit(0)).cast(D382)
        ).scalar(),
    )


def city_options(daily: DataFrame) -> DataFrame:
    """Distinct city names with their 1-based rank in code-point order."""
    names = daily.select("city_name").distinct()
    return rank_rows(names, [F.col("city_name").asc()]).select("city_name", "position")


def _explicit_selections(filters: DataFrame) -> DataFrame:
    """(filter_id, city_name) for filters that list names; repeats count once."""
    return filters.filter(F.col("city_names").isNotNull()).select(
        "filter_id", F.explode(F.array_distinct("city_names")).alias("city_name")
    )


def _unrestricted_selections(rows: DataFrame, filters: DataFrame) -> DataFrame:
    """``rows`` once for every filter with no stored list, tagged with ``filter_id``.

    Both sides carry a slot number, every such filter once per slot, so that
    the join spreads over tasks whatever the size of either side.
    """
    slots = F.explode(F.sequence(F.lit(0), F.lit(SELECT_ALL_SLOTS - 1))).alias("_slot")
    select_all = filters.filter(F.col("city_names").isNull()).select("filter_id", slots)
    slot = F.pmod(F.hash(*rows.columns), F.lit(SELECT_ALL_SLOTS))
    return rows.withColumn("_slot", slot).join(select_all, "_slot").drop("_slot")


def select_cities(rows: DataFrame, filters: DataFrame) -> DataFrame:
    """Rows of the cities each saved filter selects, tagged with ``filter_id``.

    Listed names are an equi-join on ``city_name``. Filters with no stored
    list select everything: each row meets them all.
    """
    explicit = rows.join(_explicit_selections(filters), "city_name")
    return explicit.unionByName(_unrestricted_selections(rows, filters))


def filter_cities(daily: DataFrame, filters: DataFrame) -> DataFrame:
    return select_cities(daily, filters).select("filter_id", *schemas.DAILY_COLUMNS)


def precipitation_by_city(daily: DataFrame, filters: DataFrame) -> DataFrame:
    """Total daily precipitation per selected city; all-NULL totals give 0.

    Daily rows are summed per city before the selection, so the selection
    works on one row per city.
    """
    per_city = daily.groupBy("city_name").agg(
        F.coalesce(F.sum("total_precipitation_mm"), F.lit(0)).cast(D382).alias("total_precipitation_mm")
    )
    return select_cities(per_city, filters).select("filter_id", "city_name", "total_precipitation_mm")


def max_wind_by_city(daily: DataFrame, filters: DataFrame) -> DataFrame:
    """Highest daily maximum wind speed per selected city."""
    per_city = daily.groupBy("city_name").agg(F.max("max_wind_speed_kmh").alias("max_wind_speed_kmh"))
    return select_cities(per_city, filters).select("filter_id", "city_name", "max_wind_speed_kmh")


def temperature_series(daily: DataFrame, filters: DataFrame) -> DataFrame:
    """Daily mean temperature per selected city, ranked newest day first, then name.

    Filters that select every city share one ranking of all rows, made before
    the rows are repeated for each filter. Only listed cities are ranked anew.
    """
    series = daily.select("observation_date", "city_name", "avg_temperature_celsius")
    ranked = rank_rows(series, [F.col("observation_date").desc(), F.col("city_name").asc()])
    listed = ranked.join(_explicit_selections(filters), "city_name").withColumnRenamed("position", "_place")
    listed = rank_rows(listed, [F.col("_place")], by=["filter_id"]).drop("_place")
    return listed.unionByName(_unrestricted_selections(ranked, filters)).select(
        "filter_id", "observation_date", "city_name", "avg_temperature_celsius", "position"
    )


def daily_summary_sorted(daily: DataFrame) -> DataFrame:
    """The whole daily summary with its position: newest day first, then name."""
    ranked = rank_rows(daily, [F.col("observation_date").desc(), F.col("city_name").asc()])
    return ranked.select(*schemas.DAILY_COLUMNS, "position")


def latest_observations(fact: DataFrame, n: int = LATEST_FACT_ROWS) -> DataFrame:
    """The newest ``n`` facts: time descending, then name and key ascending.

    Planned as a per-partition top-k merged into one list of at most ``n``
    rows, so numbering them in a single window is bounded.
    """
    order = [F.col("observation_time").desc(), F.col("city_name").asc(), F.col("fact_weather_key").asc()]
    top = fact.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def preview_observations(fact: DataFrame, n: int = PREVIEW_FACT_ROWS) -> DataFrame:
    """The first ``n`` rows of the newest facts, the table preview."""
    return latest_observations(fact).filter(F.col("position") <= n)


def daily_coverage_gaps(daily: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """City-days resting on fewer hourly records than a full day."""
    return daily.filter(F.col("total_hourly_records") < hours_per_day).select(
        "daily_summary_key",
        "city_name",
        "observation_date",
        "total_hourly_records",
        (F.lit(hours_per_day) - F.col("total_hourly_records")).cast("bigint").alias("missing_hours"),
    )


def stale_locations(tracked: DataFrame, raw: DataFrame) -> DataFrame:
    """Active places whose exact name never appears with an observation time."""
    seen = raw.filter(F.col("observation_time").isNotNull()).select("city_name").distinct()
    return (
        tracked.filter(F.col("is_active"))
        .join(seen, "city_name", "left_anti")
        .select("location_id", "city_name", "added_at")
    )


def dimension_conflicts(cities: DataFrame) -> DataFrame:
    """City keys the dimension holds more than once, with what splits them."""
    return (
        cities.groupBy("city_key")
        .agg(
            F.count(F.lit(1)).alias("dim_rows"),
            F.array_sort(F.collect_set("city_name")).alias("names"),
            F.array_sort(F.collect_set("country")).alias("countries"),
            F.array_sort(F.collect_set("timezone")).alias("timezones"),
            F.count_distinct(F.struct("latitude", "longitude")).alias("coordinate_pairs"),
        )
        .filter(F.col("dim_rows") >= 2)
    )


def forecast_revisions(raw: DataFrame) -> DataFrame:
    """How each city-hour's forecast changed across loads with distinct ids.

    Arrival order is ``ingested_at`` ascending with NULL last, then id.
    """
    order = F.struct(F.col("ingested_at").isNull(), F.col("ingested_at"), F.col("id"))
    t = F.col("temperature_2m")
    return (
        raw.filter(F.col("city_name").isNotNull() & F.col("observation_time").isNotNull())
        .groupBy("city_name", "observation_time")
        .agg(
            F.count_distinct("id").alias("versions"),
            F.min_by(t, order).alias("first_temperature"),
            F.max_by(t, order).alias("last_temperature"),
            (F.max(t) - F.min(t)).cast(T.DecimalType(6, 2)).alias("temperature_spread"),
            F.min_by("ingested_at", order).alias("first_ingested_at"),
            F.max_by("ingested_at", order).alias("last_ingested_at"),
        )
        .filter(F.col("versions") >= 2)
    )
