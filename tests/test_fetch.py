"""The fetcher runs the transport on executors and lands one payloads row per request."""

from __future__ import annotations

import json
import urllib.error

from pyspark.sql import functions as F

from tests.conftest import landing
from wxstar.plans import analytics, batch
from wxstar.sinks import snapshot
from wxstar.sinks.landing import land_run
from wxstar.sources import fetch
from wxstar.sources import payloads as gate
from wxstar.sources.tables import read_locations


def test_fetch_lands_responses_and_errors(spark, scratch_dir):
    locations = read_locations(spark, f"{landing('sf0.01')}/locations.parquet")

    # A made-up, in-process forecast service: even places answer, odd ones fail.
    def transport(url: str) -> tuple[int, str]:
        from urllib.parse import parse_qs, urlparse

        query = parse_qs(urlparse(url).query)
        lat = float(query["latitude"][0])
        if int(round(abs(lat) * 1000)) % 2:
            raise ConnectionError("refused")
        days = [f"2026-06-{d:02d}" for d in range(1, 15)]
        daily = {"time": days}
        for name in fetch.schemas.DAILY_VARIABLES:
            if name in ("sunrise", "sunset"):
                daily[name] = [f"{d}T06:00" for d in days]
            else:
                daily[name] = [1.0] * len(days)
        body = {"latitude": lat, "longitude": float(query["longitude"][0]), "daily": daily}
        return 200, json.dumps(body)

    answers = fetch.fetch(locations, "https://forecast.test/v1/forecast", transport, partitions=4)
    landed = land_run(answers, f"{scratch_dir}/landing", "first", ["location_id"])
    rows = landed.collect()
    assert len(rows) == fetch.build_requests(locations).count()
    assert all(r["fetched_at"] <= r["landed_at"] for r in rows)
    classified = gate.classify(landed).groupBy(
        F.coalesce("reject_reason", F.lit("accepted")).alias("o")
    ).count()
    outcomes = {r["o"]: r["count"] for r in classified.collect()}
    assert set(outcomes) <= {"accepted", "connection_error"}
    assert outcomes.get("accepted", 0) > 0
    days = gate.explode_days(gate.classify(landed))
    assert days.count() == 14 * outcomes["accepted"]


def test_requests_use_each_place_and_defaults(spark):
    locations = read_locations(spark, f"{landing('odd')}/locations.parquet")
    requests = fetch.build_requests(locations).collect()
    problems = fetch.location_problems(locations).collect()
    assert len(requests) + len(problems) == locations.count()
    assert all(r["past_days"] is not None and r["forecast_days"] == 7 for r in requests)
    assert all(r["daily_variables"].split(",") == fetch.schemas.DAILY_VARIABLES for r in requests)


def test_runs_from_places_to_star_keep_earlier_answers(spark, scratch_dir):
    # Two made-up places; the service refuses the second one.
    rows = [(1, "Here", 10.0, 20.0, "UTC", None, None), (2, "There", 30.0, 40.0, None, 3, None)]
    places = spark.createDataFrame(rows, fetch.schemas.LOCATIONS)

    def transport(url: str) -> tuple[int, str]:
        if "latitude=30.0" in url:
            raise urllib.error.URLError(ConnectionRefusedError("refused"))
        daily = {n: [1.0] for n in fetch.schemas.DAILY_VARIABLES}
        return 200, json.dumps({"daily": daily | {"time": ["2026-06-10"], "sunrise": [None], "sunset": [None]}})

    def service(requested):
        return fetch.fetch(requested, "https://forecast.test", transport)

    land, star = f"{scratch_dir}/landing", f"{scratch_dir}/star"
    reports = [batch.star_from_places(places, service, land, run, star) for run in ("a", "b", "b")]
    landed = spark.read.parquet(land).collect()
    assert sorted(r.payload_seq for r in landed) == [1, 2, 3, 4]
    assert {r.error.split(":")[0] for r in landed if r.location_id == 2} == {"ConnectionError"}
    facts = analytics.labelled_facts(snapshot.read_star(spark, star, reports[-1].snapshot_id)).collect()
    assert [(r.location_name, r.latitude, str(r.date)) for r in facts] == [("Here", 10.0, "2026-06-10")]


def test_failures_are_named_as_the_gate_reads_them():
    assert fetch.transport_error(TimeoutError("slow")).startswith("Timeout:")
    assert fetch.transport_error(urllib.error.URLError(TimeoutError("slow"))).startswith("Timeout:")
    assert fetch.transport_error(urllib.error.URLError("no host")).startswith("ConnectionError:")
    assert fetch.transport_error(ValueError("odd")).startswith("ValueError:")
