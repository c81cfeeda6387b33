"""Whole batch runs: landed rows or responses in, a published star out.

A run validates before it publishes: bad rows (or whole bad responses) are
quarantined with their reason, the row accounting is logged, out-of-range
temperatures raise a warning without removing anything, and only then are the
four tables written and published together as one snapshot. The clean day
rows are written once below the shared checkpoint folder; all four tables are
built from that copy instead of recomputing the cleaning four times.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wxstar import schemas
from wxstar.functions import times
from wxstar.operators import clean as clean_ops
from wxstar.operators import quality
from wxstar.plans import star as star_plan
from wxstar.session import materialize
from wxstar.sinks import snapshot
from wxstar.sinks.landing import land_run
from wxstar.sources import fetch

log = logging.getLogger("wxstar.batch")


@dataclass(frozen=True)
class RunReport:
    snapshot_id: str | None
    rows_in: int
    rows_quarantined: int
    duplicates_removed: int
    rows_out: int
    places_out_of_range: int


def warn_temperatures(clean: DataFrame) -> int:
    """Logs a warning when any place leaves -50..60 °C; returns how many places do."""
    summary = (
        quality.temperature_range_report(clean)
        .agg(
            F.count_if("out_of_range").alias("n"),
            F.max("max_temp").alias("hi"),
            F.min("min_temp").alias("lo"),
        )
        .first()
    )
    if summary["n"]:
        log.warning(
            "temperatures outside -50..60 C at %d place(s): highest %s, lowest %s; rows kept",
            summary["n"],
            summary["hi"],
            summary["lo"],
        )
    return int(summary["n"])


class RejectedInput(RuntimeError):
    """Raised by a run with ``on_error="fail"`` when some input would be quarantined."""


def _check_mode(on_error: str) -> None:
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")


def star_from_daily(raw: DataFrame, target: str, on_error: str = "quarantine") -> RunReport:
    """Flat landed daily rows to a published star under ``target``.

    With ``on_error="fail"`` a run that would quarantine any row raises
    :class:`RejectedInput` before anything is published.

    The clean rows are written once (a lineage cut) and feed every later step. The
    quarantine write observes the landed and quarantined row counts as it
    runs, so the row accounting costs no extra pass over the landed rows.
    """
    _check_mode(on_error)
    # The star has no column for the fetch a reading came from, so these only tell copies apart.
    clean = clean_ops.daily_clean(raw).drop("fetch_seq", "fetched_at", "landed_at")
    clean = materialize(clean, "clean", "zstd")
    landed = Observation("landed")
    parsed = clean_ops.with_parsed_times(raw).observe(
        landed,
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("time_status") != times.OK).alias("rows_quarantined"),
    )
    clean_ops.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{target}/quarantine")
    rows_out = clean.count()
    seen = landed.get
    rows_in, quarantined = int(seen["rows_in"]), int(seen["rows_quarantined"])
    duplicates = rows_in - quarantined - rows_out
    log.info(
        "rows in %d, quarantined %d, duplicates removed %d, rows out %d",
        rows_in,
        quarantined,
        duplicates,
        rows_out,
    )
    if on_error == "fail" and quarantined:
        raise RejectedInput(f"{quarantined} landed row(s) have no usable day; nothing published")
    hot = warn_temperatures(clean)
    snapshot_id = snapshot.publish_star(star_plan.clean_readings(clean), target)
    log.info("published star snapshot %s", snapshot_id)
    return RunReport(snapshot_id, rows_in, quarantined, duplicates, rows_out, hot)


def star_from_places(
    locations: DataFrame,
    answers: Callable[[DataFrame], DataFrame],
    landing_path: str,
    run: str,
    target: str,
) -> RunReport:
    """From configured places to the published star in one run.

    ``answers`` turns the fetchable places into response rows, one per place; normally
    it is `fetch.fetch` with the service's address. Every answer is landed, failures included,
    before anything reads it.
    """
    responses = answers(fetch.fetchable(locations))
    landed = land_run(responses, landing_path, run, ["location_id"])
    payloads = landed.select(*[f.name for f in schemas.PAYLOADS.fields])
    return star_from_payloads(payloads, target)


def star_from_payloads(
    payloads: DataFrame, target: str, on_error: str = "quarantine"
) -> RunReport:
    """Landed responses to a published star under ``target``.

    Rejected responses are quarantined whole, with their reason, and never
    contribute a row. With no accepted response nothing is published and the
    previous snapshot stays visible. Each body is parsed once: the classified
    rows are written with their parsed body, counted while they are written,
    and both the quarantine and the day rows are read from them.

    With ``on_error="fail"`` a run with any rejected response raises
    :class:`RejectedInput` before anything is published.
    """
    from wxstar.sources import payloads as gate

    _check_mode(on_error)
    gated = Observation("gated")
    # Parsed once: the classified rows (with the parsed body) feed both outputs.
    classified = materialize(
        gate.classify(payloads)
        .drop("_top", "_daily")
        .observe(
            gated,
            F.count(F.lit(1)).alias("payloads"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        ),
        "classified",
    )
    totals = gated.get
    if on_error == "fail" and totals["rejected"]:
        raise RejectedInput(f"{totals['rejected']} response(s) rejected; nothing published")
    rejected = classified.where(F.col("reject_reason").isNotNull()).select(
        *payloads.columns, "reject_reason"
    )
    rejected.write.mode("overwrite").parquet(f"{target}/quarantine")
    days = materialize(gate.explode_days(classified), "days")
    n_days = days.count()
    if n_days == 0 and totals["payloads"] == totals["rejected"]:
        log.warning("no accepted payload; the published star is left as it was")
        return RunReport(None, 0, int(totals["rejected"]), 0, 0, 0)
    hot = warn_temperatures(days)
    snapshot_id = snapshot.publish_star(star_plan.payload_readings(days), target)
    n_facts = snapshot.snapshot_counts(days.sparkSession, target, snapshot_id).where(
        F.col("table_name") == "fact_weather"
    ).first()["n_rows"]
    log.info(
        "payloads %d, rejected %d; rows in %d, duplicates removed %d, rows out %d",
        totals["payloads"],
        totals["rejected"],
        n_days,
        n_days - n_facts,
        n_facts,
    )
    log.info("published star snapshot %s", snapshot_id)
    return RunReport(snapshot_id, n_days, int(totals["rejected"]), n_days - n_facts, n_facts, hot)
