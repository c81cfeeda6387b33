"""Jobs over landed API responses (``payloads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar import session
from wxstar.operators import monitoring
from wxstar.plans import analytics, batch, staged
from wxstar.plans import star as star_plan
from wxstar.sinks import snapshot
from wxstar.sources import payloads as gate
from wxstar.sources.tables import read_payloads, table_path


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_payloads(spark, table_path(folder, "payloads"))


def _days(spark: SparkSession, folder: str) -> DataFrame:
    return gate.explode_days(gate.classify(_payloads(spark, folder)))


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed response with its first failing check, or NULL when it can be loaded."""
    return gate.classify_payloads(_payloads(spark, folder))


def explode_payload_days(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted responses as typed day rows, one per array position."""
    return _days(spark, folder)


def payload_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For every decodable response, the required daily variables it lacks."""
    return gate.required_columns(_payloads(spark, folder))


def star_target(spark: SparkSession, folder: str) -> str:
    """The folder below the shared checkpoint folder where this landing's star is published."""
    return session.work_path(spark, "star_payloads", folder)


def star_batch_from_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Gates, explodes, checks and publishes the star; returns the published row counts."""
    target = star_target(spark, folder)
    report = batch.star_from_payloads(_payloads(spark, folder), target)
    return snapshot.snapshot_counts(spark, target, report.snapshot_id)


def rainfall_by_month_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily rain per calendar month over the star built from responses."""
    readings = star_plan.payload_readings(_days(spark, folder))
    dim_date = star_plan.build_dim_date(readings)
    return analytics.rainfall_by_month(star_plan.fact_measures(readings, dim_date), dim_date)


def staged_three_task_run(spark: SparkSession, folder: str) -> DataFrame:
    """Extract, transform and load as separate staged tasks; returns the published counts."""
    work = session.work_path(spark, "staged_run", folder)
    target = f"{work}/star"
    snapshot_id = staged.run(_payloads(spark, folder), f"{work}/stage", target)
    # None: nothing was accepted, and nothing was published.
    return snapshot.snapshot_counts(spark, target, snapshot_id)


def payload_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per UTC fetch day and outcome, with the places affected."""
    return monitoring.reject_summary(gate.classify(_payloads(spark, folder)))


def payload_relanded_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Responses landed again, with the first landing and the delay between them."""
    return monitoring.relanded_copies(_payloads(spark, folder))


def payload_window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each accepted response covers exactly the day window it asked for."""
    payloads = _payloads(spark, folder)
    return monitoring.window_coverage(gate.explode_days(gate.classify(payloads)), payloads)


def payload_grid_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from the requested point to the returned grid cell, flagging wrong places."""
    return monitoring.grid_offset(gate.grid_point(gate.classify(_payloads(spark, folder))))


def approx_landing_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile landing delay per place."""
    return monitoring.landing_delay_percentiles(_payloads(spark, folder))
