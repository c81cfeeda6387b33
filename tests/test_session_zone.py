"""Results do not depend on the session time zone.

Landed times are zone-less wall-clock text and fetch instants are UTC, so a
session running in a zone with a half-hour offset must give the same rows.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import landing
from wxstar.jobs import daily, history, payloads

JOBS = {
    "parse_daily_times": daily.parse_daily_times,
    "enrich_daily": daily.enrich_daily,
    "daylight_consistency_check": daily.daylight_consistency_check,
    "payload_reject_summary": payloads.payload_reject_summary,
    "payload_window_coverage": payloads.payload_window_coverage,
    "forecast_skill_by_lead": history.forecast_skill_by_lead,
    "history_as_of": history.history_as_of,
    "late_fetch_report": history.late_fetch_report,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_in_another_session_zone(spark, name):
    folder = landing("sf0.01")
    expected = JOBS[name](spark, folder).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        result = JOBS[name](spark, folder)
        got = result.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, expected, result.columns)
