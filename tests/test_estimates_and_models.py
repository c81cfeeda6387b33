"""Jobs whose result is an estimate or a fitted model, checked against brute force.

Sketch-based estimates must stay within their stated error; k-means and the
least-squares normal must equal a direct NumPy computation over the same
rows; the rain classifier must beat always guessing the majority class on
held-out days.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.conftest import duck, landing
from wxstar.jobs import daily_sql, history, payloads

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def con():
    return duck(landing(FOLDER))


def _history_frame(con):
    return con.execute(f"WITH {daily_sql.HISTORY_CTES} SELECT * FROM history").fetchdf()


def _rank_window_ok(values, estimate, q, slack):
    """The estimate is a value whose ascending rank lies within slack of ceil(q * n)."""
    ordered = np.sort(np.asarray(values, dtype=float))
    n = len(ordered)
    target = math.ceil(q * n)
    lo = np.searchsorted(ordered, estimate, side="left") + 1
    hi = np.searchsorted(ordered, estimate, side="right")
    return hi >= lo and lo <= target + slack and hi >= target - slack


def test_distinct_days_estimate_within_five_percent(spark, con):
    exact = dict(
        con.execute(
            f"WITH {daily_sql.CLEAN_CTES} SELECT location_id, count(DISTINCT date) FROM clean "
            "GROUP BY 1"
        ).fetchall()
    )
    est = {r[0]: r[1] for r in history.approx_distinct_days_per_location(spark, landing(FOLDER)).collect()}
    assert set(est) == set(exact)
    for place, n in exact.items():
        assert abs(est[place] - n) <= 0.05 * n


def test_temperature_quantiles_lie_in_rank_window(spark, con):
    frame = _history_frame(con)
    frame = frame[frame.temperature_2m_max.notna()]
    frame["year"] = frame.date.dt.year
    frame["month"] = frame.date.dt.month
    got = history.approx_temperature_quantiles_by_month(spark, landing(FOLDER)).collect()
    groups = {k: g.temperature_2m_max.values for k, g in frame.groupby(["year", "month"])}
    assert {(r["year"], r["month"]) for r in got} == set(groups)
    for r in got:
        values = groups[(r["year"], r["month"])]
        assert r["n"] == len(values)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_window_ok(values, r[col], q, 0.01 * len(values))


def test_landing_delay_percentiles_lie_in_rank_window(spark, con):
    rows = con.execute(
        "SELECT location_id, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 FROM payloads"
    ).fetchall()
    delays: dict[int, list[float]] = {}
    for place, d in rows:
        delays.setdefault(place, []).append(d)
    got = payloads.approx_landing_delay_percentiles(spark, landing(FOLDER)).collect()
    assert {r["location_id"] for r in got} == set(delays)
    for r in got:
        values = delays[r["location_id"]]
        assert r["n_payloads"] == len(values)
        assert _rank_window_ok(values, r["p50_delay"], 0.5, 0.01 * len(values) + 1)
        assert _rank_window_ok(values, r["p95_delay"], 0.95, 0.01 * len(values) + 1)


def test_code_heavy_hitters_meet_their_bounds(spark, con):
    frame = _history_frame(con)
    coded = frame[frame.weather_code.notna()]
    n = coded.groupby("location_id").size()
    counts = coded.groupby(["location_id", "weather_code"]).size()
    got = {
        (r["location_id"], r["weather_code"]): r["count_est"]
        for r in history.approx_code_heavy_hitters(spark, landing(FOLDER)).collect()
    }
    for (place, code), c in counts.items():
        if c >= 0.10 * n[place]:
            assert (place, int(code)) in got
        if c < 0.09 * n[place]:
            assert (place, int(code)) not in got
    for (place, code), est in got.items():
        assert abs(est - counts[(place, code)]) <= 0.01 * n[place]


def _lloyd(x, k=6, rounds=100):
    centres = x[:k].copy()
    previous = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if previous is not None and (assign == previous).all():
            break
        previous = assign
        for i in range(k):
            members = x[assign == i]
            if len(members):
                centres[i] = members.mean(axis=0)
    return assign


def test_kmeans_equals_brute_force_lloyd(spark, con):
    frame = _history_frame(con)
    frame["precip"] = frame.precipitation_sum.where(frame.precipitation_sum >= 0)
    feats = (
        frame.groupby("location_id")
        .agg(t1=("temperature_2m_max", "mean"), t2=("temperature_2m_min", "mean"),
             p=("precip", "mean"))
        .dropna()
        .sort_index()
    )
    x = feats.values
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    expected = dict(zip(feats.index, _lloyd(x)))
    got = {r["location_id"]: r["cluster"] for r in history.climate_kmeans(spark, landing(FOLDER)).collect()}
    assert got == {k: int(v) for k, v in expected.items()}


def test_temperature_normal_matches_least_squares(spark, con):
    frame = con.execute(
        f"""WITH {daily_sql.HISTORY_CTES}
        SELECT h.location_id, h.date, h.temperature_2m_max AS t, l.latitude AS lat
        FROM history h JOIN locations l USING (location_id)
        WHERE h.temperature_2m_max IS NOT NULL AND l.latitude BETWEEN -90 AND 90
          AND l.longitude BETWEEN -180 AND 180"""
    ).fetchdf()
    angle = 2 * math.pi * (frame.date.dt.dayofyear - 1) / 365.25
    s, c = np.sin(angle), np.cos(angle)
    design = np.column_stack(
        [np.ones(len(frame)), frame.lat, frame.lat.abs(), s, c, frame.lat * s, frame.lat * c]
    )
    beta, *_ = np.linalg.lstsq(design, frame.t.values, rcond=None)
    frame["r"] = frame.t.values - design @ beta
    expected = frame.groupby("location_id").r.agg(["size", "mean"])
    got = history.temperature_normal_regression(spark, landing(FOLDER)).collect()
    assert {r["location_id"] for r in got} == set(expected.index)
    for r in got:
        assert r["n_days"] == expected.loc[r["location_id"], "size"]
        assert r["mean_residual"] == pytest.approx(expected.loc[r["location_id"], "mean"], abs=1e-6)


def test_rain_classifier_beats_majority_on_held_out_days(spark):
    scored = history.rain_occurrence_classifier(spark, landing(FOLDER)).collect()
    assert scored
    observed = np.array([r["rain_observed"] for r in scored])
    predicted = np.array([r["rain_predicted"] for r in scored])
    accuracy = (observed == predicted).mean()
    majority = max(observed.mean(), 1 - observed.mean())
    assert accuracy >= majority
