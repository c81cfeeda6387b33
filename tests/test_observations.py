"""Station reports, missing days, kept reports, limits, trends and level shifts against direct computations.

All rows are made up for the tests or cut from the landing folders.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import landing
from wxstar.functions.statistics import two_sided_p
from wxstar.operators import backfill, level_shifts, validity
from wxstar.operators.clean import daily_clean
from wxstar.plans import kept_reports, seasonal_limits
from wxstar.sources.tables import read_daily_raw

START = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)


def hours(n):
    return START + dt.timedelta(hours=n)


def test_events_take_the_version_valid_at_their_time(spark):
    rng = random.Random(4)
    versions, events = [], [(i, rng.choice([1, 1, 1, 2, 3, None]), hours(rng.randint(-50, 3000))) for i in range(500)]
    for place in (1, 2, 9):
        cuts = sorted(rng.choices(range(0, 2500), k=12))
        versions += [(place, v, hours(a), hours(b)) for v, (a, b) in enumerate(itertools.pairwise(cuts), 1)]
        versions.append((place, 12, hours(cuts[-1]), None))
    got = validity.join_valid(
        spark.createDataFrame(events, "id int, place int, at timestamp"),
        spark.createDataFrame(versions, "place int, version int, valid_from timestamp, valid_to timestamp"),
        "place", "at", ["version"],
    )
    expected = [
        (i, place, at, next((v for p, v, a, b in versions if p == place and a <= at and (b is None or at < b)), None))
        for i, place, at in events
    ]
    assert_same_rows(got.collect(), expected, got.columns)
    assert got.limit(0).count() == 0


def test_a_busy_place_spreads_over_its_months(spark):
    events = spark.range(4000).select(F.lit(7).alias("place"), F.timestamp_seconds(F.col("id") * 50_000).alias("at"))
    versions = spark.sql("SELECT 7 AS place, 1 AS version, timestamp_seconds(0) AS valid_from, CAST(NULL AS timestamp) AS valid_to")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sizes = validity.join_valid(events, versions, "place", "at", ["version"]).groupBy(F.spark_partition_id()).count()
        sizes = [r["count"] for r in sizes.collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 and len(sizes) > 5 and max(sizes) < 1500


def test_missing_ranges_equal_days_found_one_by_one(spark):
    rng = random.Random(5)
    day = dt.date(2024, 2, 1)
    span = [day + dt.timedelta(i) for i in range(40)]
    places = [(p, rng.choice(span)) for p in range(6)] + [(6, span[-1] + dt.timedelta(3)), (7, span[-1])]
    covered = [(rng.randrange(6), rng.choice(span)) for _ in range(150)] + [(7, span[-1]), (99, day), (1, None)]
    got = backfill.missing_ranges(
        spark.createDataFrame(places, "location_id int, first_day date"),
        spark.createDataFrame(covered, "location_id int, date date"), span[-1],
    ).collect()
    lacking = {(p, d) for p, first in places for d in span if d >= first} - set(covered)
    found = [(r.location_id, r.start_date + dt.timedelta(i)) for r in got for i in range(r.n_days)]
    assert sorted(found) == sorted(lacking)
    # Ranges are as long as can be.
    assert not {(r.location_id, r.end_date + dt.timedelta(1)) for r in got} & {(r.location_id, r.start_date) for r in got}


def test_a_repeated_load_changes_no_report(spark, scratch_dir):
    raw = read_daily_raw(spark, f"{landing('sf0.001')}/daily_raw.parquet")
    half = F.col("arrival_seq") % 3 == 0
    assert kept_reports.add_load(raw.where(half), scratch_dir, 1)
    assert kept_reports.add_load(raw, scratch_dir, 2)
    once = kept_reports.reports(spark, scratch_dir).collect()
    assert not kept_reports.add_load(raw.where(half), scratch_dir, 1)
    again = kept_reports.reports(spark, scratch_dir).collect()
    assert_same_rows(again, once, [])
    # The last state equals the reports over everything at once.
    assert kept_reports.add_load(raw, f"{scratch_dir}/fresh", 2)
    fresh = kept_reports.reports(spark, f"{scratch_dir}/fresh").collect()
    assert_same_rows([r for r in once if r.load_year == 2], fresh, [])


def test_kept_reports_without_rows(spark, scratch_dir):
    raw = read_daily_raw(spark, f"{landing('sf0.001')}/daily_raw.parquet").limit(0)
    assert kept_reports.load_by_year(raw, scratch_dir).count() == 0


@pytest.mark.parametrize("loads", ["by year", "at once"])
def test_seasonal_limits_are_within_their_rank_error(spark, scratch_dir, loads):
    clean = daily_clean(read_daily_raw(spark, f"{landing('sf0.01')}/daily_raw.parquet"))
    if loads == "at once":
        clean = clean.withColumn("landed_at", F.lit(START))
    # One place for all rows, so that sketches hold more values than they keep.
    clean = clean.withColumn("location_id", F.lit(1))
    values = {}
    for r in clean.where("temperature_2m_max IS NOT NULL").select(F.month("date").alias("m"), "temperature_2m_max").collect():
        values.setdefault(r[0], []).append(r[1])
    rows = seasonal_limits.range_check(clean, scratch_dir).collect()
    assert {r.month: r.n_values for r in rows} == {m: len(v) for m, v in values.items()}
    for r in rows:
        v = np.sort(values[r.month])
        for q, limit in ((0.01, r.low), (0.99, r.high)):
            first, last = np.searchsorted(v, limit, "left") + 1, np.searchsorted(v, limit, "right")
            wanted, allowed = math.ceil(q * len(v)), 0.005 * len(v) + 1
            assert last >= first and first - allowed <= wanted <= last + allowed
        assert (r.n_below, r.n_above) == ((v < r.low).sum(), (v > r.high).sum())


def test_seasonal_limits_read_the_clean_rows_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(40).selectExpr(
        "1L AS location_id", "DATE'2024-01-05' AS date", "double(id) AS temperature_2m_max",
        "timestamp_seconds(1500000000 + id % 4 * 40000000) AS landed_at",
    )
    assert seasonal_limits.range_check(rows.mapInArrow(counted, rows.schema), scratch_dir).first().n_values == 40
    assert read.value == 40


def test_probability_of_a_normal_value(spark):
    z = [i / 10 for i in range(-60, 61)]
    rows = spark.createDataFrame([(x,) for x in z], "z double").select("z", two_sided_p(F.col("z")).alias("p")).collect()
    assert all(abs(r.p - math.erfc(abs(r.z) / math.sqrt(2))) < 2e-7 for r in rows)


def cheapest(values, price):
    """All ways to cut a short series: the lowest cost, then the fewest segments."""
    n, best = len(values), None
    for inner in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        parts = [values[a:b] for a, b in itertools.pairwise([0, *inner, n])]
        cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts)
        if best is None or cost < best[0] - 1e-9:
            best = cost, len(parts)
    return best


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(6)
    for _ in range(60):
        values = np.repeat(rng.integers(-3, 4, 5), rng.integers(1, 4, 5))[:11] + rng.choice([0, 0.3], 1) * rng.normal(size=1)
        values = values + rng.choice([0.0, 0.4]) * rng.normal(size=len(values))
        starts = level_shifts.cut(values)
        parts = np.split(values, starts[1:])
        cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 2.0 * len(parts)
        assert (pytest.approx(cost, abs=1e-7), len(parts)) == cheapest(values, 2.0)
        assert level_shifts.cut(values + 1000) == starts


def test_planted_shifts_are_found(spark):
    rng = random.Random(7)
    day, rows = dt.date(2020, 1, 1), []
    for i in range(600):
        level = 0.2 if i < 250 else 1.4 if i < 420 else -0.5
        for _ in range(rng.choice([0, 1, 1, 2])):
            rows.append((1, day + dt.timedelta(i), 20 + level + rng.gauss(0, 0.1), 20.0))
    rows += [(1, None, 1.0, 1.0), (1, day, float("nan"), 1.0), (2, day, None, 1.0), (3, day, 5.0, 4.0)]
    pairs = spark.createDataFrame(rows, "location_id bigint, measured_on date, main_max double, backup_max double")
    got = sorted(level_shifts.level_shifts(pairs).collect())
    assert [(r.location_id, r.segment) for r in got] == [(1, 1), (1, 2), (1, 3), (3, 1)]
    assert [round(r.level, 1) for r in got] == [0.2, 1.4, -0.5, 1.0] and got[0].shift is None
    assert [(r.first_date - day).days for r in got[1:3]] == pytest.approx([250, 420], abs=3)
    assert sum(r.n_days for r in got[:3]) == len({d for p, d, m, _ in rows if p == 1 and d and m == m})
    assert level_shifts.level_shifts(pairs.limit(0)).count() == 0
