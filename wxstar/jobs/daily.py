"""Jobs over flat landed daily rows (``daily_raw``): cleaning, the star and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxstar import session
from wxstar.operators import clean as clean_ops
from wxstar.operators import label_versions, quality
from wxstar.plans import analytics, batch, growing, kept_reports, seasonal_limits
from wxstar.plans import star as star_plan
from wxstar.sinks import snapshot
from wxstar.sources.tables import read_daily_raw, table_path


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_daily_raw(spark, table_path(folder, "daily_raw"))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ops.daily_clean(_raw(spark, folder))


def parse_daily_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row's day, sunrise and sunset as zone-less times, and whether the day is usable."""
    return clean_ops.parse_daily_times(_raw(spark, folder))


def daily_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows whose time is missing, malformed or not midnight, once each, with the reason."""
    return clean_ops.daily_quarantine(_raw(spark, folder))


def daily_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Usable day rows, typed, NaN as NULL, with landing copies merged onto the earliest arrival."""
    return _clean(spark, folder)


def enrich_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar names, ISO week, daylight hours and condition text of each clean row."""
    return clean_ops.enrich_daily(_clean(spark, folder))


def daylight_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Daylight seconds of each clean row as hours with two decimals, halves to even."""
    return clean_ops.daylight_hours_report(_clean(spark, folder))


def row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed, set aside, merged as copies and kept, in one row."""
    raw = _raw(spark, folder)
    return clean_ops.row_accounting(raw, clean_ops.daily_clean(raw))


def rows_to_payload_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows packed back into one record per fetch with date-ordered parallel arrays."""
    return clean_ops.rows_to_payload_arrays(_clean(spark, folder))


def temperature_range_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, the extreme temperatures and whether they leave -50..60 C; removes nothing."""
    return quality.temperature_range_report(_clean(spark, folder))


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure column of the landed rows: missing, NaN and negative counts and the extremes."""
    return quality.data_quality_profile(_raw(spark, folder))


def seasonal_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and calendar month, the usual range of daily maxima and how many lie outside it."""
    return seasonal_limits.range_check(_clean(spark, folder), session.work_path(spark, "seasonal_limits", folder))


def location_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per place id, how many distinct location labels and names its fetches used."""
    return quality.location_label_variants(_clean(spark, folder))


def daylight_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, readings whose sunset minus sunrise is more than an hour off the daylight."""
    return quality.daylight_consistency(_clean(spark, folder))


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    # Every star table groups by reading, which also merges landing copies.
    return star_plan.clean_readings(clean_ops.usable_rows(_raw(spark, folder)))


def dim_date_build(spark: SparkSession, folder: str) -> DataFrame:
    """The star's date dimension: one row per observed day, keyed in first-seen order."""
    return star_plan.build_dim_date(_readings(spark, folder))


def dim_location_build(spark: SparkSession, folder: str) -> DataFrame:
    """The star's location dimension: one row per exact location label, keyed in first-seen order."""
    return star_plan.build_dim_location(_readings(spark, folder))


def dim_condition_build(spark: SparkSession, folder: str) -> DataFrame:
    """The star's condition dimension: one row per observed weather code with its text."""
    return star_plan.build_dim_condition(_readings(spark, folder))


def fact_weather_build(spark: SparkSession, folder: str) -> DataFrame:
    """The star's fact table: one row per distinct reading, keyed to the three dimensions."""
    return star_plan.build_star(_readings(spark, folder)).fact_weather


def dim_location_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of every place's name, coordinates and zone, as its fetches labelled it."""
    return label_versions.label_versions(_clean(spark, folder))


def star_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the landed rows year by year into a star that keeps its keys; returns the facts."""
    return growing.load_by_year(_raw(spark, folder), session.work_path(spark, "star_growing", folder))


def star_reports_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rainfall by month and temperature by weekday after each yearly load, updated by what it changed."""
    return kept_reports.load_by_year(_raw(spark, folder), session.work_path(spark, "kept_reports", folder))


def star_target(spark: SparkSession, folder: str) -> str:
    """The folder below the shared checkpoint folder where this landing's star is published."""
    return session.work_path(spark, "star_daily", folder)


def star_batch_from_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans, checks and publishes the star; returns the published row counts."""
    target = star_target(spark, folder)
    report = batch.star_from_daily(_raw(spark, folder), target)
    return snapshot.snapshot_counts(spark, target, report.snapshot_id)


def _published_star(spark: SparkSession, folder: str) -> star_plan.Star:
    """Runs the batch job and reads back the snapshot it published."""
    target = star_target(spark, folder)
    report = batch.star_from_daily(_raw(spark, folder), target)
    return snapshot.read_star(spark, target, report.snapshot_id)


def _report_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(fact_weather, dim_date) of the current input's star, as the date reports read them."""
    readings = _readings(spark, folder)
    dim_date = star_plan.build_dim_date(readings)
    return star_plan.fact_measures(readings, dim_date), dim_date


def star_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the star's primary and foreign keys, over the published snapshot."""
    return analytics.audit_keys(_published_star(spark, folder))


def star_fact_count_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The published star's fact rows counted with SQL over its registered table names."""
    return analytics.fact_count_sql(spark, _published_star(spark, folder))


def rainfall_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily rain_sum per calendar month over the star's facts."""
    return analytics.rainfall_by_month(*_report_tables(spark, folder))


def temperature_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily maximum and minimum per day of the week over the star's facts, Monday first."""
    return analytics.temperature_by_weekday(*_report_tables(spark, folder))
