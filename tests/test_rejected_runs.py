"""Streams of landed responses whose runs turn out bad, and bodies that are no single JSON object."""

from __future__ import annotations

import datetime
import json

from hourcast import schemas
from hourcast.sources.raw_table import RawTable
from hourcast.plans.pipeline import load_forecasts
from hourcast.streaming.ingest import IncrementalLoader

START = datetime.datetime(2026, 5, 1)


def body(day: int, degrees: float) -> str:
    """A response made up for the tests: two hours of one day, all measures alike."""
    times = [f"2026-05-{day:02}T{hour:02}:00" for hour in (0, 1)]
    return json.dumps({"hourly": {"time": times} | {m: [degrees, degrees + 1] for m in schemas.MEASURES}})


def landed(spark, *rows):
    made = [(i, run, 1, START + datetime.timedelta(hours=i), START, 1, 200 if text else 503, text) for i, run, text in rows]
    return spark.createDataFrame(made, schemas.FORECAST_PAYLOADS)


def places(spark):
    return spark.createDataFrame([(1, "Testby", "Nowhere", 1.0, 2.0, True, None, START)], schemas.TABLES["tracked_locations"])


def test_stream_follows_runs_that_turn_bad(spark, tmp_path):
    batches = [
        [(1, 10, body(1, 5.0)), (2, 10, None)],
        [(3, 11, body(2, 6.0)), (4, 12, body(2, 7.0)), (5, 13, body(3, 8.0))],
        [(6, 13, None)],
        [(7, 12, None), (8, 14, body(1, 9.0))],
    ]
    loader = IncrementalLoader(spark, places(spark), f"{tmp_path}/stream")
    for epoch, rows in enumerate(batches):
        loader.apply_batch(landed(spark, *rows), epoch)
    # A restarted stream may replay its last batch.
    IncrementalLoader(spark, places(spark), f"{tmp_path}/stream").apply_batch(landed(spark, *batches[-1]), 3)
    everything = landed(spark, *[r for b in batches for r in b])
    table = RawTable.at(spark, f"{tmp_path}/batch/raw")
    result = load_forecasts(spark, everything, places(spark), table, f"{tmp_path}/batch/quarantine")
    columns = [c for c in schemas.RAW_COLUMNS if c != "id"]
    streamed = sorted(map(tuple, loader.raw.rows().select(*columns).collect()))
    assert streamed == sorted(map(tuple, table.rows().select(*columns).collect()))
    assert len(streamed) == result.records_applied == 4
