"""The star's analytical questions and its key audit.

Each report joins the fact table to ``dim_date`` by broadcast (the date
dimension is bounded by the number of calendar days) and aggregates with a
partial, map-side step, so only one small row per group crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar import schemas
from wxstar.functions import calendar
from wxstar.plans.star import Star


def _facts_with_dates(fact_weather: DataFrame, dim_date: DataFrame) -> DataFrame:
    return fact_weather.join(F.broadcast(dim_date), "date_id")


def rainfall_by_month(fact_weather: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average daily rain_sum per (year, month); n_obs counts fact rows."""
    return (
        _facts_with_dates(fact_weather, dim_date)
        .groupBy("year", "month", "month_name")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.avg("rain_sum").alias("avg_rain"),
        )
        .select("year", "month", "month_name", "n_obs", "avg_rain")
    )


def temperature_by_weekday(fact_weather: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean daily maximum and minimum per weekday, Monday first."""
    return (
        _facts_with_dates(fact_weather, dim_date)
        .withColumn("weekday_number", calendar.iso_weekday(F.col("date")))
        .groupBy("weekday_number", "day_of_week")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.avg("temperature_2m_max").alias("avg_temp_max"),
            F.avg("temperature_2m_min").alias("avg_temp_min"),
        )
        .orderBy("weekday_number")
    )


def register_views(star: Star) -> None:
    """Expose the four tables to SQL under their star names."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)


def labelled_facts(star: Star) -> DataFrame:
    """The facts with the place, day and condition that their keys name."""
    facts = star.fact_weather.join(star.dim_location, "location_id")
    facts = facts.join(star.dim_date.select("date_id", "date"), "date_id")
    return facts.join(star.dim_weather_condition, "condition_id").select(
        *schemas.LOCATION_LABEL, "date", "condition_description",
        "temperature_2m_max", "temperature_2m_min", "rain_sum", "daylight_hours",
    )


def fact_count_sql(spark: SparkSession, star: Star) -> DataFrame:
    register_views(star)
    return spark.sql("SELECT count(*) AS n FROM fact_weather")


def _primary_key_rule(table: str, df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)),
            F.lit(0),
        ).alias("violations")
    ).select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), "violations")


def _foreign_key_rule(fact: DataFrame, dim: DataFrame, key: str, rule: str) -> DataFrame:
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    orphans = fact.select(key).join(keys, key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("fact_weather").alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def audit_keys(star: Star) -> DataFrame:
    """Violations of the star's declared primary and foreign keys (seven rules).

    A NULL foreign key never matches in the anti join, so it counts as an orphan.
    """
    rules = [
        _primary_key_rule("dim_date", star.dim_date, "date_id"),
        _primary_key_rule("dim_location", star.dim_location, "location_id"),
        _primary_key_rule("dim_weather_condition", star.dim_weather_condition, "condition_id"),
        _primary_key_rule("fact_weather", star.fact_weather, "fact_id"),
        _foreign_key_rule(star.fact_weather, star.dim_date, "date_id", "fk_date"),
        _foreign_key_rule(star.fact_weather, star.dim_location, "location_id", "fk_location"),
        _foreign_key_rule(
            star.fact_weather, star.dim_weather_condition, "condition_id", "fk_condition"
        ),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out.withColumn("violations", F.col("violations").cast("bigint"))
