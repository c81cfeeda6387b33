"""Jobs over the newest-wins daily history built from flat landed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar import session
from wxstar.operators import clean as clean_ops
from wxstar.operators import forecast, monitoring, runs, trends
from wxstar.operators import history as hist
from wxstar.operators import history_merge
from wxstar.plans import climate, clustering, models
from wxstar.session import materialize
from wxstar.sinks import history as history_sink
from wxstar.sinks import partitioned
from wxstar.sources import payloads as gate
from wxstar.sources.tables import read_daily_raw, read_locations, read_payloads, table_path

AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
FEED_UNTIL = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_daily_raw(spark, table_path(folder, "daily_raw"))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ops.daily_clean(_raw(spark, folder))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    # Landing copies tie with their originals, so the newest-wins choice removes them as well.
    return hist.newest_wins(clean_ops.usable_rows(_raw(spark, folder)))


def history_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the clean rows into the persistent history and returns its current rows."""
    path = session.work_path(spark, "history", folder)
    history_sink.upsert(clean_ops.usable_rows(_raw(spark, folder)), path)
    return history_sink.current_rows(spark, path)


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The newest-wins history as it stood at the start of 2025, from rows landed by then."""
    return hist.as_of(_clean(spark, folder), AS_OF)


def history_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Days that the year 2025 added to the history or revised, with their values at its end."""
    return history_merge.change_feed(_clean(spark, folder), AS_OF, FEED_UNTIL)


def history_from_both_landings(spark: SparkSession, folder: str) -> DataFrame:
    """One newest-wins reading per place and day from responses and flat rows together."""
    responses = gate.classify(read_payloads(spark, table_path(folder, "payloads")))
    return history_merge.merge_landings(
        clean_ops.usable_rows(_raw(spark, folder)), gate.explode_days(responses, ("fetched_at",))
    )


def partitioned_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the history partitioned by year and month, replacing only touched partitions."""
    out = session.work_path(spark, "history_export", folder)
    rows = materialize(partitioned.with_month(_history(spark, folder), "date"), "history")
    months = partitioned.touched_months(rows)
    if not months:
        return spark.createDataFrame([], "year int, month int, n_rows bigint")
    partitioned.replace_months(rows, out, months, ["location_id", "date"], cut_lineage=False)
    written = partitioned.read(spark, out).where(partitioned.in_months(months))
    return written.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))


def rainfall_by_location_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and month: days, rainy days, exact rain total and mean rain."""
    return climate.rainfall_by_location_month(_history(spark, folder))


def monthly_climate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and month: temperature means and extremes, precipitation total and wet days."""
    return climate.monthly_climate_summary(_history(spark, folder))


def condition_frequency_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Days per weather condition and month across all places, with their share."""
    return climate.condition_frequency_by_month(_history(spark, folder))


def rainfall_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Rain totals per month, per year and overall in one grouping-sets aggregation."""
    return climate.rainfall_rollup(_history(spark, folder))


def monthly_rain_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per place and year with the twelve monthly rain totals as columns."""
    return climate.monthly_rain_pivot(_history(spark, folder))


def measures_long(spark: SparkSession, folder: str) -> DataFrame:
    """The history reshaped to one row per place, day and non-NULL measure."""
    return climate.measures_long(_history(spark, folder))


def wettest_locations_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the ten places with the most rain, ties kept."""
    return climate.wettest_locations_top(climate.rainfall_by_location_month(_history(spark, folder)))


def hottest_days_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, its five hottest days, ties kept."""
    return climate.hottest_days_top(_history(spark, folder))


def yearly_extremes_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and year: hottest day, coldest night and strongest gust, with their days."""
    return climate.yearly_extremes(_history(spark, folder))


def wind_direction_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, days and mean wind speed per sixteen-point compass sector."""
    return climate.wind_direction_rose(_history(spark, folder))


def degree_days_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Heating and cooling degree days (base 18 C) per place and month."""
    return climate.degree_days_monthly(_history(spark, folder))


def condition_temperature_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily maximum by year and condition with every subtotal of the cube."""
    return climate.condition_temperature_cube(_history(spark, folder))


def location_fact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Configured places matched to the history: days recorded, span and coverage."""
    locations = read_locations(spark, table_path(folder, "locations"))
    return climate.location_fact_coverage(locations, _history(spark, folder))


def approx_distinct_days_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct days recorded per place, estimated with HyperLogLog sketches."""
    return climate.approx_distinct_days(_clean(spark, folder))


def approx_temperature_quantiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily maxima per month."""
    return climate.approx_temperature_quantiles(_history(spark, folder))


def approx_code_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Weather codes making up at least a tenth of a place's coded days."""
    return climate.code_heavy_hitters(_history(spark, folder))


def temperature_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's maximum against the place's normal for that calendar month, with a z-score."""
    return climate.temperature_anomaly(_history(spark, folder))


def rolling_7day_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and day, precipitation over the trailing seven calendar days."""
    return runs.rolling_precipitation(_history(spark, folder))


def day_over_day_temperature_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and day, the change in daily maximum from the day before."""
    return runs.day_over_day_change(_history(spark, folder))


def dry_spell_longest(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, its longest run of consecutive days with no rain."""
    return runs.longest_dry_spell(_history(spark, folder))


def heat_wave_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive days reaching 35 C at a place."""
    return runs.heat_waves(_history(spark, folder))


def rain_event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Rainy days grouped into events per place, allowing one dry day inside an event."""
    return runs.rain_events(_history(spark, folder))


def missing_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar gaps between the recorded days of each place."""
    return runs.missing_day_gaps(_history(spark, folder)).select(
        "location_id", "gap_start", "gap_end", "n_missing"
    )


def gap_fill_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily maxima for gaps of up to three days, interpolated between the neighbouring days."""
    return runs.gap_fill(_history(spark, folder))


def record_high_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a place beat its highest daily maximum so far."""
    return runs.record_highs(_history(spark, folder))


def forecast_revision_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and day, how the daily maximum changed across the fetches that reported it."""
    return forecast.revision_spread(_clean(spark, folder))


def forecast_skill_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast error of the daily maximum by lead time against later observations."""
    return forecast.skill_by_lead(forecast.forecast_pairs(_clean(spark, folder)))


def forecast_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast error and rain hits by lead time, against station reports."""
    reports = spark.read.parquet(table_path(folder, "station_reports"))
    return forecast.verify(_clean(spark, folder), reports)


def forecast_bias_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Mean forecast bias per place and lead learnt before 2025, and the error it removes after."""
    return forecast.bias_correction(forecast.forecast_pairs(_clean(spark, folder)))


def late_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, fetches landing over an hour late and the worst landing delay."""
    return monitoring.late_fetches(_raw(spark, folder))


def climate_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Six climate types of places from their long-run temperature and precipitation."""
    return clustering.kmeans(clustering.place_features(_history(spark, folder)))


def rain_occurrence_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Rain / no rain predicted for held-out (latest) days from the day's other readings."""
    return models.rain_classifier(_history(spark, folder))


def temperature_normal_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Residuals per place of daily maxima against a latitude-and-season normal."""
    from wxstar.sources.fetch import fetchable

    places = fetchable(read_locations(spark, table_path(folder, "locations")))
    return models.normal_residuals(_history(spark, folder), places)


def frost_days_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Frost and ice days per place and month, for agriculture and road-weather reports."""
    return climate.frost_days_monthly(_history(spark, folder))


def growing_degree_days_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Growing degree days (base 10 °C) per place and year, for crop-season reports."""
    return climate.growing_degree_days_yearly(_history(spark, folder))


def uv_extreme_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days with a UV index of 8 or more per place and month, for public-health reports."""
    return climate.uv_extreme_days(_history(spark, folder))


def temperature_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, how fast daily maxima rise or fall over the years, and how likely chance alone does that."""
    return trends.trends(trends.monthly_means(_history(spark, folder), "temperature_2m_max"))
