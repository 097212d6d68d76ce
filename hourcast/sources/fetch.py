"""Fetch three-day hourly forecasts for every place, in parallel on executors.

Each Spark task takes a slice of the place list and asks the forecast service
for each place, retrying failed requests with growing waits. The number of
partitions caps how many requests run at once. Fetching is a side effect, so
callers land the result once (``land_forecasts``) and read it back instead of
letting Spark re-run the requests when a plan is re-evaluated.
"""

from __future__ import annotations

import datetime
import http.client
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast import schemas

FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
FORECAST_DAYS = 3
TIMEOUT_SECONDS = 15
MAX_ATTEMPTS = 3

# A transport takes the request parameters and a timeout and returns
# (http status, body text); it raises OSError when no response comes back.
Transport = Callable[[dict, float], tuple[int, str]]

FETCHED = "location_id bigint, fetched_at timestamp_ntz, attempts int, http_status int, body string, error string"


def request_params(latitude: float, longitude: float) -> dict:
    """Query parameters for one place: nine hourly measures, local zone, three days."""
    return {
        "latitude": latitude,
        "longitude": longitude,
        "hourly": ",".join(schemas.MEASURES),
        "timezone": "auto",
        "forecast_days": FORECAST_DAYS,
    }


def http_transport(params: dict, timeout: float) -> tuple[int, str]:
    """GET the public forecast endpoint; a 4xx or 5xx status is returned, not raised."""
    url = f"{FORECAST_URL}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def fetch_one(
    params: dict,
    transport: Transport,
    timeout: float = TIMEOUT_SECONDS,
    max_attempts: int = MAX_ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[int, int | None, str | None, str | None]:
    """Request until a 200 arrives or attempts run out, waiting 2 s, then 4 s, ...

    Any failure is retried, client errors and unreadable answers included. Returns (attempts,
    status, body, error); the status is None when no response came back.
    """
    status, body, error = None, None, None
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = transport(params, timeout)
            error = None if status == 200 else f"http status {status}"
            if status == 200:
                json.loads(body)
        except (OSError, http.client.HTTPException, ValueError) as exc:
            status, body, error = None, None, repr(exc)
        if error is None:
            return attempt, status, body, None
        if attempt < max_attempts:
            sleep(2**attempt)
    return max_attempts, status, body, error


def _answered(requests: DataFrame, answer: Callable[..., tuple], concurrency: int) -> DataFrame:
    """One row per place with what ``answer`` returns for its row; at most ``concurrency`` requests run at once."""

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                attempts, status, body, error = answer(row)
                now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
                out.append((row.location_id, now, attempts, status, body, error))
            yield pd.DataFrame(out, columns=["location_id", "fetched_at", "attempts", "http_status", "body", "error"])

    return requests.repartition(concurrency).mapInPandas(fetch_partition, FETCHED)


def fetch_forecasts(
    locations: DataFrame,
    transport: Transport = http_transport,
    concurrency: int = 8,
    timeout: float = TIMEOUT_SECONDS,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """One fetched response per place (``location_id, name, latitude, longitude`` in).

    The transport must be importable on executors; a test passes a fake one.
    """

    def answer(row) -> tuple:
        return fetch_one(request_params(row.latitude, row.longitude), transport, timeout, max_attempts)

    return _answered(locations.select("location_id", "latitude", "longitude"), answer, concurrency)


def recorded_transport(answers: Mapping[int, tuple[int | None, str | None]]) -> Transport:
    """A transport that replays the answers recorded for the first, second, ... attempt at one request.

    An attempt that was never recorded, or that got no answer, fails like a
    lost connection.
    """
    attempts = itertools.count(1)

    def transport(params: dict, timeout: float) -> tuple[int, str]:
        status, body = answers.get(next(attempts), (None, None))
        if status is None:
            raise OSError("no recorded answer")
        return status, body or ""

    return transport


def replay_forecasts(locations: DataFrame, recordings: DataFrame, concurrency: int = 8, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Fetch every place's forecast from recorded answers instead of the service, without waiting.

    ``recordings`` name a request by position, variables, zone and days, and
    say which attempt they answer. Of two recordings of one attempt the one
    with the smaller ``response_id`` counts. Recordings of other requests and
    of attempts that the client would not make are left aside.
    """
    asked = request_params(0.0, 0.0)
    same_request = (
        (F.concat_ws(",", "hourly") == asked["hourly"])
        & (F.col("timezone") == asked["timezone"])
        & (F.col("forecast_days") == asked["forecast_days"])
        & F.col("attempt").between(1, max_attempts)
    )
    place = ["latitude", "longitude"]
    attempts = recordings.filter(same_request).groupBy(*place, "attempt").agg(F.min_by(F.struct("http_status", "body"), "response_id").alias("answer"))
    answers = attempts.groupBy(*place).agg(F.collect_list(F.struct("attempt", "answer.http_status", "answer.body")).alias("answers"))
    requests = locations.select("location_id", *place).join(answers, place, "left")

    def answer(row) -> tuple:
        recorded = {} if row.answers is None else {a["attempt"]: (a["http_status"], a["body"]) for a in row.answers}
        return fetch_one(request_params(row.latitude, row.longitude), recorded_transport(recorded), 0, max_attempts, sleep=lambda seconds: None)

    return _answered(requests, answer, concurrency)


def land_forecasts(fetched: DataFrame, run_id: int, landing_path: str) -> DataFrame:
    """Write one run's responses once, with ids and landing time, and read them back.

    A place whose attempts all failed is landed too, with its status or a
    null status, so validation can reject the run.
    """
    landed = fetched.select(
        (F.lit(run_id).cast("bigint") * F.lit(1_000_000_000) + F.col("location_id")).alias("payload_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "location_id",
        "fetched_at",
        # The clock of this machine may be behind those that fetched.
        F.greatest("fetched_at", F.lit(datetime.datetime.now(datetime.UTC).replace(tzinfo=None)).cast("timestamp_ntz")).alias("landed_at"),
        "attempts",
        "http_status",
        "body",
    )
    landed.write.mode("append").parquet(landing_path)
    stored = fetched.sparkSession.read.schema(schemas.FORECAST_PAYLOADS).parquet(landing_path)
    return stored.filter(F.col("run_id") == run_id)
