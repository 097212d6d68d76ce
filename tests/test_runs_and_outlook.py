"""Loads on top of a stored table, whole runs with failing checks, and the outlook reports."""

from __future__ import annotations

import datetime
import itertools
from decimal import Decimal

import pytest

from hourcast import jobs
from hourcast.operators import  quality
from hourcast.plans import pipeline
from hourcast.sources import tables
from hourcast.sources.catalog import Catalog
from tests.conftest import tables_dir
from tests.test_payloads import LIMITS, MEASURES, load_python, python_records, rounded
from tests.test_rejected_runs import body, landed, places

HOUR = datetime.timedelta(hours=1)


def by_key(rows):
    return {(r.city_name, r.observation_time): r for r in rows}


def test_merge_updates_stored_keys_and_adds_new_ones(spark):
    folder = tables_dir("odd")
    stored = by_key(jobs.compact_raw(spark, folder).collect())
    responses, tracked, problems, harmful = load_python("odd")
    accepted = {r["run_id"] for r in responses.values()} - harmful
    records = python_records(responses, tracked, problems, only_runs=accepted)
    latest = {}
    for r in sorted(records, key=lambda r: (r["fetched_at"], r["payload_id"], r["position"])):
        latest[r["city_name"], r["observation_time"]] = r

    rows = jobs.merge_payloads_into_raw(spark, folder).collect()
    merged = by_key(rows)
    assert len(rows) == len(merged) == len({r.id for r in rows})
    assert merged.keys() == stored.keys() | latest.keys()
    for key, row in merged.items():
        if key in latest:
            expected = [None if latest[key][m] is None else rounded(latest[key][m], LIMITS[m][0]) for m in MEASURES]
            assert [None if row[m] is None else Decimal(row[m]) for m in MEASURES] == expected
            assert row.ingested_at == latest[key]["fetched_at"]
        else:
            assert row.asDict() == stored[key].asDict() | {"id": row.id}
        if key in stored:
            assert (row.id, row.country, row.raw_payload) == (stored[key].id, stored[key].country, stored[key].raw_payload)


def test_failed_check_reports_the_load_and_keeps_the_marts(spark, tmp_path):
    # Colder than any place on record, so the temperature check must fail.
    responses = landed(spark, (1, 1, body(1, 5.0)), (2, 2, body(2, -70.0)))
    with pytest.raises(pipeline.DataQualityError) as failure:
        pipeline.weather_etl_run(spark, responses, places(spark), str(tmp_path))
    assert failure.value.result.records_applied == 4
    assert failure.value.failed == ["fact_weather_observations.temperature_range.temperature_celsius"]
    counts = {r.output: r.row_count for r in failure.value.result.outputs.collect()}
    assert counts == {
        "stg_weather_observations": 4, "dim_cities": 1, "fact_weather_observations": 4, "mart_daily_weather_summary": 2,
    }


def test_estimated_days_are_close_to_the_exact_count(spark):
    folder = tables_dir("sf0.001")
    identity = ["city_name", "country", "latitude", "longitude", "timezone"]
    exact = {tuple(r[c] for c in identity): r for r in jobs.dim_cities(spark, folder).collect()}
    estimates = jobs.approx_days_tracked(spark, folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        days = exact[tuple(row[c] for c in identity)]
        assert abs(row.days_tracked_estimate - days.total_days_tracked) <= max(1, 0.05 * days.total_days_tracked)
        assert row.latest_observation_at == days.latest_observation_at


def test_counts_taken_while_writing_equal_a_later_look(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path)).create_namespaces()
    counts = pipeline.publish_marts(catalog, tables.raw_weather(spark, tables_dir("odd")))
    published = pipeline.published_models(catalog)
    assert {name: seen["rows"] for name, seen in counts.items()} == {name: df.count() for name, df in published.items()}
    observed = quality.quality_report(spark, published, counts)
    assert sorted(map(tuple, observed.collect())) == sorted(map(tuple, quality.quality_report(spark, published).collect()))
    assert sum(r.failures for r in observed.collect()) > 0
