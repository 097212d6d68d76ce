"""Reports on the places' own weather stations: when they fall silent, and what to put in the gaps."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.time import hour_number, hour_start
from hourcast.operators.ordering import running_totals
from hourcast.session import checkpointed

EARTH_RADIUS_KM = 6371.0
# Places that a cell of the finest grid and its neighbours hold on average.
NEIGHBOURS = 10


def _next_hour() -> Column:
    return F.lead("hour").over(Window.partitionBy("location_id").orderBy("hour"))


def station_outages(readings: DataFrame) -> DataFrame:
    """Each stretch of hours in which a place sends nothing, and how many places were silent when it began.

    Outages are swept in time order: each adds a silent place where it begins
    and takes it away where it ends, so the places silent in an hour are a
    running total, and no outage is compared with another.
    """
    reports = readings.filter("observed_at is not null").select("location_id", hour_number(F.col("observed_at")).alias("hour"))
    reports = checkpointed(reports.distinct())
    newest = reports.select(F.max("hour")).scalar()
    after = reports.withColumn("next", _next_hour())
    silent = after.filter((F.col("next") > F.col("hour") + 1) | (F.col("next").isNull() & (F.col("hour") < newest)))
    outages = checkpointed(silent.select("location_id", (F.col("hour") + 1).alias("stopped"), F.col("next").alias("resumed")))

    def events(hour: str, rows: DataFrame, **counts: int) -> DataFrame:
        columns = [F.lit(counts.get(c, 0)).cast("bigint").alias(c) for c in ("begun", "change", "reporting")]
        return rows.filter(F.col(hour).isNotNull()).select(F.col(hour).alias("stopped"), *columns)

    hours = events("stopped", outages, begun=1, change=1).union(events("resumed", outages, change=-1)).union(events("hour", reports, reporting=1))
    hours = hours.groupBy("stopped").agg(*(F.sum(c).alias(c) for c in ("begun", "change", "reporting")))
    hours = running_totals(hours, "stopped", {"silent": F.col("change")})
    return outages.join(hours, "stopped").select(
        "location_id",
        hour_start(F.col("stopped")).alias("stopped_at"),
        hour_start(F.col("resumed")).alias("resumed_at"),
        F.col("begun").alias("places_stopped"),
        F.col("silent").alias("places_silent"),
        F.col("reporting").alias("places_reporting"),
    )


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the positions ``a`` and ``b``, structs of radians."""
    lat_a, lat_b = F.col(f"{a}.lat"), F.col(f"{b}.lat")
    across = F.pow(F.sin((F.col(f"{a}.lon") - F.col(f"{b}.lon")) / 2), 2)
    half_chord = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * across
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def _cells(place: str, width: float, neighbours: bool) -> Column:
    """The cell of a cubic grid that holds a place on the unit sphere, or it with the 26 around it.

    A grid in space has no date line and no poles.
    """
    lat, lon = F.col(f"{place}.lat"), F.col(f"{place}.lon")
    axes = [F.floor(v / width) for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    if not neighbours:
        return F.struct(*(v.alias(n) for v, n in zip(axes, "xyz")))
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    return F.explode(F.array(*(F.struct(*((v + d).alias(n) for v, d, n in zip(axes, step, "xyz"))) for step in steps)))


def fill_missing_hours(tracked: DataFrame, readings: DataFrame) -> DataFrame:
    """Each hour without a temperature between a place's first and last one, with the nearest other place's.

    The search starts on a fine grid and looks in the cells around a place. A
    find within one cell's width is the nearest; all other hours go on to a
    grid twice as wide, up to one that spans the globe.
    """
    at = F.struct(F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))
    places = tracked.filter("latitude is not null and longitude is not null").select("location_id", at.alias("place"))
    known = readings.filter("observed_at is not null and temperature_2m is not null")
    latest = F.max_by("temperature_2m", F.struct("received_at", "reading_id")).alias("temperature")
    known = known.groupBy("location_id", hour_number(F.col("observed_at")).alias("hour")).agg(latest)
    known = checkpointed(known.join(places, "location_id"))
    gaps = known.withColumn("next", _next_hour()).filter("next > hour + 1")
    gaps = checkpointed(gaps.select("location_id", "place", F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour")))

    sources = known.select(F.col("location_id").alias("source"), F.col("place").alias("there"), "hour", "temperature")
    # In an hour without any temperature there is nothing to find.
    open_, found = gaps.join(known.select("hour").distinct(), "hour", "left_semi"), []
    # Cells this wide hold a few places, were these spread over the whole sphere.
    width = min(2.0, math.sqrt(4 * math.pi * NEIGHBOURS / 9 / max(1, places.count())))
    while True:
        width = 2.0 if width > 1 else width
        near = open_.withColumn("cell", _cells("place", width, neighbours=True)).join(
            sources.withColumn("cell", _cells("there", width, neighbours=False)), ["hour", "cell"]
        )
        # Straight through the globe, a cell's width is this far along its surface.
        reach = 2 * EARTH_RADIUS_KM * math.asin(width / 2) * (1 - 1e-9) if width < 2 else math.inf
        near = near.withColumn("km", _distance_km("place", "there")).filter(F.col("km") <= reach)
        best = F.min(F.struct("km", "source", "temperature")).alias("best")
        found.append(checkpointed(near.groupBy("location_id", "hour").agg(best)))
        open_ = checkpointed(open_.join(found[-1], ["location_id", "hour"], "left_anti"))
        if width == 2 or not open_.take(1):
            break
        width *= 2
    filled = found[0]
    for more in found[1:]:
        filled = filled.union(more)
    return gaps.join(filled, ["location_id", "hour"], "left").select(
        "location_id",
        hour_start(F.col("hour")).alias("hour"),
        F.col("best.source").alias("source_location_id"),
        F.col("best.km").alias("distance_km"),
        F.col("best.temperature").alias("temperature_2m"),
    )
