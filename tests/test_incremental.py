"""Incremental and streaming jobs: batches, restarts and replays change nothing twice.

Landing folders for these cases are made by splitting the landed tables into
several files, so a stream sees several micro-batches, copies of one fetch in
different batches, and older fetches landing after newer ones.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck, landing
from wxstar.jobs import history_sql
from wxstar.operators import clean as clean_ops
from wxstar.operators import history as hist
from wxstar.plans import staged
from wxstar.sinks import history as history_sink
from wxstar.sinks import partitioned, snapshot
from wxstar.sources.tables import read_daily_raw, read_payloads

FOLDER = "odd"


def _split(con, table: str, out_dir: str, parts: list[str]) -> str:
    """Writes ``table`` as one file per WHERE clause in ``parts``, landed in that order."""
    os.makedirs(out_dir, exist_ok=True)
    for i, where in enumerate(parts):
        path = os.path.join(out_dir, f"{table}-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM {table} WHERE {where}) TO '{path}' (FORMAT parquet)")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out_dir


def _daily_parts(con) -> list[str]:
    """Three landing batches by arrival_seq, then one of older fetches landing late."""
    lo, hi = con.execute("SELECT min(arrival_seq), max(arrival_seq) FROM daily_raw").fetchone()
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    first_fetch = con.execute("SELECT quantile_disc(fetched_at, 0.2) FROM daily_raw").fetchone()[0]
    late = f"fetched_at < TIMESTAMPTZ '{first_fetch.isoformat()}'"
    return [
        f"arrival_seq <= {cut1} AND NOT ({late})",
        f"arrival_seq > {cut1} AND arrival_seq <= {cut2} AND NOT ({late})",
        f"arrival_seq > {cut2} AND NOT ({late})",
        late,
    ]


@pytest.fixture(scope="module")
def con():
    return duck(landing(FOLDER))


def test_history_merge_is_order_free_and_idempotent(spark, con, scratch_dir):
    raw = read_daily_raw(spark, f"{landing(FOLDER)}/daily_raw.parquet")
    clean = clean_ops.daily_clean(raw)
    path = f"{scratch_dir}/history"
    # Newest fetches first, oldest last: late older fetches must not overwrite.
    order = clean.select("fetch_seq").distinct().orderBy(F.desc("fetch_seq")).collect()
    thirds = [r["fetch_seq"] for r in order]
    groups = [thirds[: len(thirds) // 3], thirds[len(thirds) // 3 : 2 * len(thirds) // 3], thirds[2 * len(thirds) // 3 :]]
    for group in groups:
        assert history_sink.upsert(clean.where(F.col("fetch_seq").isin(group)), path)
    expected = con.execute(history_sql.HISTORY_UPSERT_MERGE)
    got = history_sink.current_rows(spark, path)
    assert_same_rows(got.collect(), expected.fetchall(), got.columns)
    files_before = sorted(os.listdir(path))
    assert history_sink.upsert(clean, path) is False
    assert sorted(os.listdir(path)) == files_before
    assert got.count() == hist.newest_wins(clean).count()


def test_export_replaces_only_touched_months(spark, scratch_dir):
    raw = read_daily_raw(spark, f"{landing(FOLDER)}/daily_raw.parquet")
    rows = partitioned.with_month(hist.newest_wins(clean_ops.daily_clean(raw)), "date")
    out = f"{scratch_dir}/export"
    months = partitioned.touched_months(rows)
    partitioned.replace_months(rows, out, months, ["location_id", "date"])
    listing = {}
    for year_dir in os.listdir(out):
        if year_dir.startswith("year="):
            for month_dir in os.listdir(f"{out}/{year_dir}"):
                listing[(year_dir, month_dir)] = sorted(os.listdir(f"{out}/{year_dir}/{month_dir}"))
    one = months[len(months) // 2]
    changed = rows.where(partitioned.in_months([one])).withColumn("rain_sum", F.lit(1.5))
    partitioned.replace_months(changed, out, [one], ["location_id", "date"])
    for (year_dir, month_dir), files in listing.items():
        now = sorted(os.listdir(f"{out}/{year_dir}/{month_dir}"))
        if (year_dir, month_dir) == (f"year={one[0]}", f"month={one[1]}"):
            assert now != files
        else:
            assert now == files
    back = spark.read.parquet(out)
    assert back.count() == rows.count()
    assert back.where(partitioned.in_months([one])).agg(F.min("rain_sum")).first()[0] == 1.5


def test_failed_staged_task_publishes_nothing(spark, scratch_dir):
    payloads = read_payloads(spark, f"{landing(FOLDER)}/payloads.parquet")
    stage, target = f"{scratch_dir}/stage", f"{scratch_dir}/star"
    with pytest.raises(Exception):
        # No raw stage was written: the transform task fails and the load never runs.
        staged.transform_task(spark, stage)
    assert snapshot.latest_snapshot(spark, target) is None
    staged.extract_task(payloads, stage)
    staged.transform_task(spark, stage)
    sid = staged.load_task(spark, stage, target)
    assert snapshot.latest_snapshot(spark, target) == sid


def test_batch_without_accepted_payloads_keeps_previous_star(spark, scratch_dir):
    from wxstar.plans import batch

    payloads = read_payloads(spark, f"{landing(FOLDER)}/payloads.parquet")
    target = f"{scratch_dir}/star"
    first = batch.star_from_payloads(payloads, target)
    assert first.snapshot_id is not None
    rejected_only = payloads.where(F.col("status_code") != 200)
    second = batch.star_from_payloads(rejected_only, target)
    assert second.snapshot_id is None
    assert snapshot.latest_snapshot(spark, target) == first.snapshot_id


def test_the_star_is_built_from_rows_without_their_fetch(spark, scratch_dir, monkeypatch):
    from wxstar.plans import batch

    written, write = [], batch.materialize
    monkeypatch.setattr(batch, "materialize", lambda df, *a: written.append(df.columns) or write(df, *a))
    batch.star_from_daily(read_daily_raw(spark, f"{landing(FOLDER)}/daily_raw.parquet"), f"{scratch_dir}/star")
    assert written and not {"fetch_seq", "fetched_at", "landed_at"} & set(written[0])


def test_fail_mode_publishes_nothing_when_input_is_rejected(spark, scratch_dir):
    from wxstar.plans import batch

    raw = read_daily_raw(spark, f"{landing(FOLDER)}/daily_raw.parquet")
    target = f"{scratch_dir}/star"
    with pytest.raises(batch.RejectedInput):
        batch.star_from_daily(raw, target, on_error="fail")
    assert snapshot.latest_snapshot(spark, target) is None
    good = (
        clean_ops.with_parsed_times(raw).where(F.col("time_status") == "ok").select(*raw.columns)
    )
    report = batch.star_from_daily(good, target, on_error="fail")
    assert report.rows_quarantined == 0 and report.snapshot_id is not None


def test_missing_flat_columns_checks_names_only(spark):
    from wxstar.operators import quality

    raw = read_daily_raw(spark, f"{landing(FOLDER)}/daily_raw.parquet")
    assert quality.missing_columns(raw) == []
    assert quality.missing_columns(raw.drop("time", "wind_speed_10m_max")) == [
        "time",
        "wind_speed_10m_max",
    ]


def test_star_round_trips_through_catalog_tables(spark):
    from wxstar.plans import analytics
    from wxstar.plans import star as star_plan
    from wxstar.sinks import catalog

    readings = star_plan.clean_readings(
        clean_ops.daily_clean(read_daily_raw(spark, f"{landing('sf0.001')}/daily_raw.parquet"))
    )
    built = star_plan.build_star(readings)
    catalog.write_star_tables(built, "weather_star_test")
    assert all(catalog.star_tables_exist(spark, "weather_star_test").values())
    back = catalog.read_star_tables(spark, "weather_star_test")
    for name, df in built.tables().items():
        got = back.tables()[name]
        assert_same_rows(got.collect(), df.collect(), got.columns)
    assert analytics.fact_count_sql(spark, back).first()["n"] == built.fact_weather.count()


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_stage_round_trip_keeps_types_and_values(spark, scratch_dir, fmt):
    from wxstar import schemas
    from wxstar.sinks import staging
    from wxstar.sources import payloads as gate

    days = gate.explode_days(gate.classify(read_payloads(spark, f"{landing(FOLDER)}/payloads.parquet")))
    path = f"{scratch_dir}/stage-{fmt}"
    staging.write_stage(days, path, fmt)
    back = staging.read_stage(spark, path, schemas.PAYLOAD_DAYS, fmt)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in days.schema]
    assert_same_rows(back.collect(), days.collect(), back.columns)
