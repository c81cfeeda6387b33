"""Results written out by hand for small made-up inputs, so an error in a shared constant shows."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import landing
from wxstar import schemas
from wxstar.functions import calendar, conditions, times
from wxstar.functions.sums import exact_sum
from wxstar.operators import clean as clean_ops
from wxstar.plans import analytics, models, staged
from wxstar.plans import star as star_plan
from wxstar.sinks import partitioned, snapshot
from wxstar.sources import payloads as gate

# Weather codes with their published descriptions.
DESCRIPTIONS = {
    0: "Clear sky", 1: "Mainly clear", 2: "Partly cloudy", 3: "Overcast", 45: "Fog",
    48: "Icy fog", 51: "Light drizzle", 53: "Moderate drizzle", 55: "Dense drizzle",
    61: "Slight rain", 63: "Moderate rain", 65: "Heavy rain", 80: "Slight showers",
    81: "Moderate showers", 82: "Violent showers", 95: "Thunderstorm", 71: "Unknown", 99: "Unknown",
}
UTC = dt.timezone.utc


def landed_day(arrival=1, time="2026-06-10", **other):
    """One landed row with made-up readings."""
    row = {f.name: None for f in schemas.DAILY_RAW.fields}
    now = dt.datetime(2026, 6, 10, 5, tzinfo=UTC)
    row |= {"arrival_seq": arrival, "fetch_seq": 1, "location_id": 1, "fetched_at": now, "landed_at": now}
    row |= {"location_name": "Lagos", "latitude": 6.45, "longitude": 3.4, "timezone": "Africa/Lagos", "time": time}
    row |= {"temperature_2m_max": 30.0, "rain_sum": 0.0, "weather_code": 1, "daylight_duration": 43800.0}
    return tuple((row | other).values())


def response(seq, daily, status=200, location=1):
    """One landed response of a made-up forecast."""
    now = dt.datetime(2026, 6, 10, 5, tzinfo=UTC) + dt.timedelta(seconds=seq % 1000)
    full = {n: [1.0] * len(daily["time"]) for n in schemas.DAILY_VARIABLES} | {"sunrise": [None] * len(daily["time"])}
    body = json.dumps({"daily": full | {"sunset": full["sunrise"]} | daily})
    return (seq, location, "Lagos", 6.45, 3.4, "Africa/Lagos", 7, now, now, status, body, None)


def test_condition_texts(spark):
    codes = spark.createDataFrame([(c,) for c in [*DESCRIPTIONS, None]], "code int")
    got = {r[0]: r[1] for r in codes.select("code", conditions.describe_condition(F.col("code"))).collect()}
    assert got == {**DESCRIPTIONS, None: "Unknown"}


def test_star_of_three_days(spark):
    raw = spark.createDataFrame(
        [
            landed_day(1), landed_day(2, "2026-06-11", weather_code=61, daylight_duration=43740.0),
            landed_day(3, "2026-06-12", daylight_duration=43740.0), landed_day(4),
        ],
        schemas.DAILY_RAW,
    )
    star = star_plan.build_star(star_plan.clean_readings(clean_ops.usable_rows(raw)))
    days = star.dim_date.orderBy("date_id").drop("time").collect()
    assert [tuple(r) for r in days] == [
        (1, 2026, 6, "June", "Wednesday", 24, dt.date(2026, 6, 10)),
        (2, 2026, 6, "June", "Thursday", 24, dt.date(2026, 6, 11)),
        (3, 2026, 6, "June", "Friday", 24, dt.date(2026, 6, 12)),
    ]
    assert [tuple(r) for r in star.dim_location.collect()] == [(1, "Lagos", 6.45, 3.4, "Africa/Lagos")]
    texts = star.dim_weather_condition.orderBy("condition_id").collect()
    assert [tuple(r) for r in texts] == [(1, 1, "Mainly clear"), (2, 61, "Slight rain")]
    facts = star.fact_weather.select("fact_id", "date_id", "location_id", "condition_id", "daylight_hours")
    assert sorted(map(tuple, facts.collect())) == [(1, 1, 1, 1, 12.17), (2, 2, 1, 2, 12.15), (3, 3, 1, 1, 12.15)]
    broken = star_plan.Star(
        star.dim_date, star.dim_location.where("false"), star.dim_weather_condition,
        star.fact_weather.unionByName(star.fact_weather.limit(1)),
    )
    sound, bad = (sorted(map(tuple, analytics.audit_keys(s).collect())) for s in (star, broken))
    assert sound != bad


def test_calendar_and_daylight_edges(spark):
    row = spark.sql("SELECT DATE'2024-12-30' AS a, DATE'2027-01-01' AS b, 43650D AS x, 36270D AS y")
    columns = [calendar.calendar_columns(F.col(c))[k] for c in "ab" for k in ("year", "week_number", "day_of_week")]
    assert tuple(row.select(*columns).first()) == (2024, 1, "Monday", 2027, 53, "Friday")
    assert tuple(row.select(*(calendar.daylight_hours(F.col(c)) for c in "xy")).first()) == (12.12, 10.07)


def test_only_exact_day_texts_parse(spark):
    texts = ["2026-06-10", "2026-06-10T00:00", "2026-06-10\n", "2026-06-10T00:00\n", "2026-6-1", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r[0] is not None for r in rows.select(times.parse_wall_clock(F.col("t"))).collect()]
    assert parsed == [True, True, False, False, False, False]


def test_responses_with_huge_codes_and_sequence_numbers(spark):
    big = (1 << 62) + 5
    rows = [response(big, {"time": ["2026-06-11", "2026-06-10"], "weather_code": [99999999999, 61.0]}), response(7, {"time": ["2026-06-12"]})]
    days = gate.explode_days(gate.classify(spark.createDataFrame(rows, schemas.PAYLOADS)))
    assert {(r.date.day, r.weather_code) for r in days.collect()} == {(11, None), (10, 61), (12, 1)}
    dates = star_plan.build_dim_date(star_plan.payload_readings(days))
    assert {r.date.day: r.date_id for r in dates.collect()} == {12: 1, 11: 2, 10: 3}


def test_long_records_and_fine_readings(spark):
    months = [(1850 + i // 12, i % 12 + 1) for i in range(1900)]
    table = spark.createDataFrame([(1850, 1), (2008, 4), (2008, 5)], "year int, month int")
    assert table.where(partitioned.in_months(months)).count() == 2
    fine = spark.createDataFrame([(0.123456789,), (1.000000001,)], "x double")
    assert fine.agg(exact_sum("x")).first()[0] == 1.12345679


def test_staged_run_without_accepted_responses_publishes_nothing(spark, scratch_dir):
    good = spark.createDataFrame([response(1, {"time": ["2026-06-10"]})], schemas.PAYLOADS)
    first = staged.run(good, f"{scratch_dir}/stage", f"{scratch_dir}/star")
    assert staged.run(good.withColumn("status_code", F.lit(500)), f"{scratch_dir}/stage", f"{scratch_dir}/star") is None
    assert snapshot.latest_snapshot(spark, f"{scratch_dir}/star") == first


def test_rain_probability_equals_the_model(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    raw = spark.read.parquet(f"{landing('sf0.001')}/daily_raw.parquet")
    days = models.rain_examples(clean_ops.usable_rows(raw))
    stages = [
        VectorAssembler(inputCols=models.RAIN_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001, labelCol="label"),
    ]
    model = Pipeline(stages=stages).fit(days)
    _, scaler, logistic = model.stages
    rows = days.select(models.rain_probability(model), *models.RAIN_FEATURES).collect()
    assert len(rows) > 100
    for probability, *values in rows:
        scaled = [(v - m) / d for v, m, d in zip(values, scaler.mean, scaler.std)]
        margin = sum(c * x for c, x in zip(logistic.coefficients, scaled)) + logistic.intercept
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))
