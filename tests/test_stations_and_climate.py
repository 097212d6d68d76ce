"""Station gaps near the date line, and percentile estimates against sorted values."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

from hourcast import jobs, schemas
from hourcast.operators.stations import fill_missing_hours
from tests.conftest import tables_dir


def test_nearest_place_across_the_date_line_and_the_pole(spark):
    # Invented places: the first and second face each other over the date line, the last two over the pole.
    positions = [(0.0, 179.9), (0.0, -179.9), (0.0, 178.0), (89.9, 10.0), (89.9, -170.0), (80.0, 10.0), (None, 0.0)]
    places = [(k, "", "", lat, lon, True, None, None) for k, (lat, lon) in enumerate(positions)]
    start = datetime.datetime(2026, 12, 2)
    silent = {0: 1, 3: 1}
    readings = [
        (100 * k + hour, k, start + datetime.timedelta(hours=hour, minutes=59), start, float(10 * k + hour))
        for k in range(len(positions))
        for hour in range(3)
        if silent.get(k) != hour
    ]
    found = fill_missing_hours(
        spark.createDataFrame(places, schemas.TRACKED_LOCATIONS), spark.createDataFrame(readings, schemas.STATION_READINGS)
    )
    filled = {r.location_id: (r.source_location_id, round(r.distance_km, 3), r.temperature_2m) for r in found.collect()}
    arc = round(math.radians(0.2) * 6371, 3)
    assert filled == {0: (1, arc, 11.0), 3: (4, arc, 41.0)}


def test_percentiles_lie_within_one_percent_of_the_ranks(spark):
    folder = tables_dir("odd")
    groups = defaultdict(list)
    for r in jobs.int_weather_hourly_metrics(spark, folder).collect():
        season = ["DJF", "MAM", "JJA", "SON"][r.observation_date.month % 12 // 3]
        groups[r.city_name, season].append((r.temperature_celsius, r.wind_speed_kmh))
    found = jobs.climate_percentiles(spark, folder).collect()
    assert len(found) == len(groups)
    for r in found:
        rows = groups[r.city_name, r.season]
        assert r.observation_hours == len(rows)
        for values, name, p in ((0, "temperature", 10), (0, "temperature", 50), (0, "temperature", 90), (1, "wind_speed", 50), (1, "wind_speed", 95)):
            known = sorted(float(row[values]) for row in rows if row[values] is not None)
            estimate = r[f"{name}_p{p}"]
            if not known:
                assert estimate is None
                continue
            low, high = (min(max(rank, 1), len(known)) for rank in (len(known) * (p - 1) // 100 - 1, -(-len(known) * (p + 1) // 100) + 1))
            assert known[low - 1] <= estimate <= known[high - 1]
