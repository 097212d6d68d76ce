"""Validation, flattening and loading of landed responses, against a plain-Python reading.

The Python side parses each body with ``json`` and applies the rules one
payload at a time; Spark must agree payload by payload and record by record.
"""

from __future__ import annotations

import datetime
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from hourcast import jobs
from tests.conftest import tables_dir

MEASURES = [
    "temperature_2m", "relative_humidity_2m", "apparent_temperature", "precipitation", "rain",
    "weather_code", "surface_pressure", "wind_speed_10m", "wind_direction_10m",
]
LIMITS = {m: (2, Decimal("999.99")) for m in MEASURES}
LIMITS["surface_pressure"] = (2, Decimal("99999.99"))
LIMITS["weather_code"] = (0, Decimal(2**31 - 1))
LIMITS["wind_direction_10m"] = (0, Decimal(2**31 - 1))
TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$")


def rounded(x: float, scale: int) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def valid_time(t) -> bool:
    if not isinstance(t, str) or not TIME.match(t):
        return False
    try:
        datetime.datetime(int(t[0:4]), int(t[5:7]), int(t[8:10]), int(t[11:13]), int(t[14:16]))
    except ValueError:
        return False
    return True


def python_problem(row: dict, places: dict):
    if row["http_status"] != 200 or row["body"] is None:
        return "fetch_failed"
    try:
        body = json.loads(row["body"])
    except ValueError:
        return "bad_json"
    if not isinstance(body, dict):
        return "bad_json"
    place = places.get(row["location_id"])
    if place is None:
        return "unknown_location"
    if (
        place["country"] is None or place["latitude"] is None or place["longitude"] is None
        or len(place["city_name"]) > 100 or len(place["country"]) > 100
    ):
        return "bad_location"
    if "timezone" in body and (body["timezone"] is None or len(body["timezone"]) > 50):
        return "bad_timezone"
    hourly = body.get("hourly") or {}
    times = hourly.get("time") or []
    n = len(times)
    if n == 0:
        return None
    if any(not isinstance(hourly.get(m), list) or len(hourly[m]) < n for m in MEASURES):
        return "bad_array"
    if not all(valid_time(t) for t in times):
        return "bad_time"
    for m in MEASURES:
        scale, top = LIMITS[m]
        if any(x is not None and abs(rounded(float(x), scale)) > top for x in hourly[m][:n]):
            return "out_of_range"
    return None


def load_python(folder: str):
    payloads = pq.read_table(f"{tables_dir(folder)}/forecast_payloads.parquet").to_pylist()
    places = {r["location_id"]: r for r in pq.read_table(f"{tables_dir(folder)}/tracked_locations.parquet").to_pylist()}
    by_id = {}
    for row in payloads:
        by_id.setdefault(row["payload_id"], row)
    problems = {pid: python_problem(row, places) for pid, row in by_id.items()}
    harmful = {by_id[pid]["run_id"] for pid, p in problems.items() if p not in (None, "unknown_location")}
    return by_id, places, problems, harmful


def python_records(by_id, places, problems, only_runs=None):
    out = []
    for pid, row in by_id.items():
        if problems[pid] is not None or (only_runs is not None and row["run_id"] not in only_runs):
            continue
        body = json.loads(row["body"])
        hourly = body.get("hourly") or {}
        place = places[row["location_id"]]
        for i, t in enumerate(hourly.get("time") or []):
            rec = {
                "payload_id": pid, "position": i, "run_id": row["run_id"], "fetched_at": row["fetched_at"],
                "city_name": place["city_name"], "country": place["country"],
                "latitude": place["latitude"], "longitude": place["longitude"],
                "timezone": body.get("timezone", "UTC"),
                "observation_time": datetime.datetime.strptime(t, "%Y-%m-%dT%H:%M"),
                "time_text": t.replace("T", " "),
            }
            for m in MEASURES:
                v = hourly[m][i]
                rec[m] = None if v is None else float(v)
            out.append(rec)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_validate_payloads_matches_python(spark, folder):
    by_id, _, problems, harmful = load_python(folder)
    got = {r.payload_id: (r.problem, r.run_accepted) for r in jobs.validate_payloads(spark, tables_dir(folder)).collect()}
    expected = {pid: (p, by_id[pid]["run_id"] not in harmful) for pid, p in problems.items()}
    assert got == expected


@pytest.mark.parametrize("folder", ["odd"])
def test_flatten_payloads_matches_python(spark, folder):
    by_id, places, problems, _ = load_python(folder)
    expected = {
        (r["payload_id"], r["position"]): (r["city_name"], r["timezone"], r["observation_time"], *[r[m] for m in MEASURES])
        for r in python_records(by_id, places, problems)
    }
    rows = jobs.flatten_payloads(spark, tables_dir(folder)).collect()
    got = {
        (r.payload_id, r.position): (r.city_name, r.timezone, r.observation_time, *[r[m] for m in MEASURES])
        for r in rows
    }
    assert len(rows) == len(got)
    assert got == expected


def test_quarantine_and_records_loaded(spark):
    folder = "odd"
    by_id, places, problems, harmful = load_python(folder)
    q = {r.run_id: (r.payloads, r.problem_payloads, tuple(r.problems)) for r in jobs.quarantine_runs(spark, tables_dir(folder)).collect()}
    expected_q = {}
    for run in harmful:
        pids = [pid for pid, row in by_id.items() if row["run_id"] == run]
        bad = sorted({problems[p] for p in pids if problems[p] not in (None, "unknown_location")})
        n_bad = sum(1 for p in pids if problems[p] not in (None, "unknown_location"))
        expected_q[run] = (len(pids), n_bad, tuple(bad))
    assert q == expected_q
    loaded = {r.run_id: (r.payloads, r.records) for r in jobs.records_loaded(spark, tables_dir(folder)).collect()}
    runs = {row["run_id"] for row in by_id.values()} - harmful
    recs = python_records(by_id, places, problems, only_runs=runs)
    for run in runs:
        n_ok = sum(1 for pid, row in by_id.items() if row["run_id"] == run and problems[pid] is None)
        n_rec = sum(1 for r in recs if r["run_id"] == run)
        assert loaded[run] == (n_ok, n_rec)
    assert set(loaded) == runs


def test_ingest_forecasts_applies_records_in_order(spark):
    folder = "odd"
    by_id, places, problems, harmful = load_python(folder)
    runs = {row["run_id"] for row in by_id.values()} - harmful
    recs = sorted(
        python_records(by_id, places, problems, only_runs=runs),
        key=lambda r: (r["fetched_at"], r["payload_id"], r["position"]),
    )
    expected = {}
    for r in recs:
        key = (r["city_name"], r["observation_time"])
        measures = tuple(
            None if r[m] is None else rounded(r[m], LIMITS[m][0]) for m in MEASURES
        )
        if key not in expected:
            expected[key] = {"country": r["country"], "timezone": r["timezone"], "first": r}
        expected[key]["measures"] = measures
        expected[key]["ingested_at"] = r["fetched_at"]
    rows = jobs.ingest_forecasts(spark, tables_dir(folder)).collect()
    assert len(rows) == len(expected)
    assert len({r.id for r in rows}) == len(rows)
    for row in rows:
        e = expected[(row.city_name, row.observation_time)]
        assert row.country == e["country"] and row.timezone == e["timezone"]
        assert tuple(None if row[m] is None else Decimal(row[m]) for m in MEASURES) == e["measures"]
        assert row.ingested_at == e["ingested_at"]
        audit = json.loads(row.raw_payload)
        assert audit["observation_time"] == e["first"]["time_text"]
        assert audit["temperature_2m"] == e["first"]["temperature_2m"]
        assert len(audit) == 15
