"""The fetch job with a fake transport: retries, waits and landing, no network."""

from __future__ import annotations

import http.client
import json
import os
import tempfile

from hourcast import schemas
from hourcast.sources import fetch
from hourcast.sources.locations import default_locations

# A forecast response made up for the tests: three hours, with a null and a fractional direction.
SAMPLE = {
    "timezone": "Atlantic/Reykjavik",
    "hourly": {
        "time": [f"2026-03-09T{hour:02}:00" for hour in (5, 6, 7)],
        "temperature_2m": [-3.4, None, 0.7],
        "relative_humidity_2m": [91, 88, 73],
        "apparent_temperature": [-8.1, -7.2, -4.6],
        "precipitation": [0.3, 1.9, 0.2],
        "rain": [0.1, 0.4, 0.2],
        "weather_code": [71, 73, 61],
        "surface_pressure": [987.6, 988.9, 990.1],
        "wind_speed_10m": [31.7, 28.2, 22.9],
        "wind_direction_10m": [214, 221.5, 230],
    },
}


def test_two_failures_then_success_waits_2_then_4():
    calls, waits = [], []

    def flaky(params, timeout):
        calls.append(params)
        if len(calls) < 3:
            raise OSError("connection reset")
        return 200, json.dumps(SAMPLE)

    attempts, status, body, error = fetch.fetch_one({"latitude": 1}, flaky, sleep=waits.append)
    assert (attempts, status, error) == (3, 200, None)
    assert waits == [2, 4]
    assert json.loads(body) == SAMPLE


def test_three_failures_give_up_with_the_last_status():
    waits = []
    attempts, status, body, error = fetch.fetch_one({}, lambda p, t: (503, "busy"), sleep=waits.append)
    assert (attempts, status, body) == (3, 503, "busy")
    assert "503" in error and waits == [2, 4]


def test_cut_off_and_unreadable_answers_are_retried():
    answers = [http.client.IncompleteRead(b"{"), '{"hourly": ', json.dumps(SAMPLE)]

    def flaky(params, timeout):
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return 200, answer

    assert fetch.fetch_one({}, flaky, sleep=lambda s: None)[:2] == (3, 200)


def test_request_asks_for_three_days_of_nine_measures():
    params = fetch.request_params(48.85, 2.35)
    assert params["forecast_days"] == 3 and params["timezone"] == "auto"
    assert params["hourly"].split(",")[0] == "temperature_2m" and len(params["hourly"].split(",")) == 9


def test_default_locations_start_with_paris(spark):
    rows = default_locations(spark).collect()
    assert rows[0].name == "Paris" and len(rows) == 7
    assert default_locations(spark, []).count() == 7


def test_fetch_job_lands_every_place_once(spark):
    body = json.dumps(SAMPLE)

    def fake(params, timeout):
        return 200, body

    fetched = fetch.fetch_forecasts(default_locations(spark), transport=fake, concurrency=3)
    landing = os.path.join(tempfile.mkdtemp(prefix="hourcast-landing-"), "payloads")
    landed = fetch.land_forecasts(fetched, 7, landing)
    rows = landed.collect()
    assert len(rows) == 7 and {r.attempts for r in rows} == {1} and {r.http_status for r in rows} == {200}
    assert len({r.payload_id for r in rows}) == 7


def recording(number, latitude, attempt, status, body, **other):
    asked = fetch.request_params(latitude, 0.0)
    request = {"hourly": asked["hourly"].split(","), "timezone": "auto", "forecast_days": 3} | other
    return (number, latitude, 0.0, request["hourly"], request["timezone"], request["forecast_days"], attempt, status, body)


def test_replayed_requests_follow_the_recorded_attempts(spark):
    good = json.dumps(SAMPLE)
    recordings = [
        recording(1, 1.0, 1, 200, good),
        recording(2, 1.0, 2, 200, "{}"),  # made after a good answer: never asked for
        recording(3, 2.0, 1, None, None),
        recording(4, 2.0, 2, 200, '{"cut o'),
        recording(5, 2.0, 3, 200, good),
        recording(6, 3.0, 1, 503, "busy"),
        recording(7, 3.0, 2, 500, "broken"),
        recording(8, 3.0, 3, 400, "refused"),
        recording(9, 3.0, 4, 200, good),  # beyond the attempts a client makes
        recording(10, 4.0, 1, 200, good, timezone="UTC"),
        recording(11, 4.0, 1, 200, good, forecast_days=1),
        recording(12, 4.0, 1, 200, good, hourly=["temperature_2m"]),
        recording(14, 6.0, 1, 200, "{}"),
        recording(13, 6.0, 1, 200, good),
    ]
    places = [(k, "", "", float(k) if k < 7 else None, 0.0) for k in range(1, 8)]
    fetched = fetch.replay_forecasts(
        spark.createDataFrame(places, schemas.LOCATION), spark.createDataFrame(recordings, schemas.SERVICE_RESPONSES)
    )
    found = {r.location_id: (r.attempts, r.http_status, r.body) for r in fetched.collect()}
    nothing = (3, None, None)
    assert found == {1: (1, 200, good), 2: (3, 200, good), 3: (3, 400, "refused"), 4: nothing, 5: nothing, 6: (1, 200, good), 7: nothing}
