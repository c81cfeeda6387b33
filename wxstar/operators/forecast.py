"""Forecast revisions and skill: how fetches of one place-day disagree, and
how far forecasts of each lead time land from the later observation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.functions import instants

BIAS_SPLIT = dt.date(2025, 1, 1)


def revision_spread(clean: DataFrame) -> DataFrame:
    first = F.min_by("temperature_2m_max", F.struct("fetched_at", "fetch_seq", "arrival_seq"))
    last = F.max_by(
        "temperature_2m_max",
        F.struct(F.col("fetched_at"), F.col("fetch_seq"), (-F.col("arrival_seq")).alias("a")),
    )
    return (
        clean.groupBy("location_id", "date")
        .agg(
            F.count_distinct("fetch_seq").alias("n_fetches"),
            first.alias("first_tmax"),
            last.alias("last_tmax"),
            F.min("temperature_2m_max").alias("min_tmax"),
            F.max("temperature_2m_max").alias("max_tmax"),
        )
        .withColumn("spread", F.col("max_tmax") - F.col("min_tmax"))
    )


def forecast_pairs(clean: DataFrame) -> DataFrame:
    """Forecasts (lead 0..6, non-NULL) paired with the observation of their place-day.

    The observation is the reading fetched after the day (lead <= -1) with the
    latest fetched_at, then larger fetch_seq, then smaller arrival_seq.
    """
    leads = clean.withColumn(
        "lead", F.datediff(F.col("date"), instants.utc_date(F.col("fetched_at")))
    )
    observed = (
        leads.where(F.col("lead") <= -1)
        .groupBy("location_id", "date")
        .agg(
            F.max_by(
                "temperature_2m_max",
                F.struct(
                    F.col("fetched_at"), F.col("fetch_seq"), (-F.col("arrival_seq")).alias("a")
                ),
            ).alias("observed")
        )
        .where(F.col("observed").isNotNull())
    )
    forecasts = leads.where(
        F.col("lead").between(0, 6) & F.col("temperature_2m_max").isNotNull()
    ).select("location_id", "date", "lead", F.col("temperature_2m_max").alias("forecast"))
    return forecasts.join(observed, ["location_id", "date"])


WET_DAY_MM = 1.0


def verify(clean: DataFrame, reports: DataFrame) -> DataFrame:
    """Forecasts of each lead time scored against what stations observed.

    The last report of a place-day counts whole: an older one never fills its gaps. NULL, NaN
    and negative precipitation are missing. Temperatures give mean error and bias, wet and
    dry days (from 1 mm) a contingency table.
    """
    measured = {
        "seen_temp": F.nanvl("temperature_max", F.lit(None).cast("double")),
        "seen_rain": F.when(~F.isnan("precipitation") & (F.col("precipitation") >= 0), F.col("precipitation")),
    }
    last = F.max_by(F.struct(*measured), F.struct("reported_at", "report_seq"))
    observed = reports.where("observed_on is not null").withColumns(measured)
    observed = observed.groupBy("location_id", F.col("observed_on").alias("date")).agg(last.alias("o"))
    lead = F.datediff("date", instants.utc_date(F.col("fetched_at"))).alias("lead")
    rain = F.when(F.col("precipitation_sum") >= 0, F.col("precipitation_sum")).alias("rain")
    forecasts = clean.select("location_id", "date", lead, "temperature_2m_max", rain)
    pairs = forecasts.where(F.col("lead").between(0, 6)).join(observed, ["location_id", "date"])
    error = F.col("temperature_2m_max") - F.col("o.seen_temp")
    told, wet = F.col("rain") >= WET_DAY_MM, F.col("o.seen_rain") >= WET_DAY_MM
    return pairs.groupBy("lead").agg(
        F.count(error).alias("n_temp"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.count_if(told & wet).alias("hits"),
        F.count_if(~told & wet).alias("misses"),
        F.count_if(told & ~wet).alias("false_alarms"),
        F.count_if(~told & ~wet).alias("correct_dry"),
    )


def skill_by_lead(pairs: DataFrame) -> DataFrame:
    err = F.col("forecast") - F.col("observed")
    return pairs.groupBy("lead").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )


def bias_correction(pairs: DataFrame, split: dt.date = BIAS_SPLIT) -> DataFrame:
    """Mean bias per place and lead learnt before ``split``, scored on later pairs."""
    err = F.col("forecast") - F.col("observed")
    train = pairs.where(F.col("date") < F.lit(split))
    bias = train.groupBy("location_id", "lead").agg(F.avg(err).alias("_bias"))
    test = pairs.where(F.col("date") >= F.lit(split)).join(bias, ["location_id", "lead"])
    return test.groupBy("lead").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("mae_raw"),
        F.avg(F.abs(err - F.col("_bias"))).alias("mae_corrected"),
    )
