"""The four-table weather star: date, location and condition dimensions plus facts.

Input is a DataFrame of day readings with a numeric ``_seen`` column that
orders rows by first appearance (``arrival_seq`` for flat landed rows,
``payload_seq`` then ``position`` for responses, packed into one number so
that every "first seen" is a plain ``min`` that Spark hash-aggregates). Every surrogate key is gapless
1..n in first-seen order, so a rerun over the same input reproduces the same
keys. Dimensions come from one partial aggregation each; the fact table joins
the date dimension by broadcast (it is bounded by the calendar) and leaves the
condition and location joins to adaptive execution, which broadcasts a side when
its measured size allows and otherwise shuffles with skew splitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstar import schemas
from wxstar.functions import calendar, conditions
from wxstar.operators import keys

# Columns that make one fact reading: label, day, twelve measures, sun times.
READING_KEY = [
    *schemas.LOCATION_LABEL,
    "date",
    *schemas.MEASURES,
    "daylight_duration",
    "sunrise",
    "sunset",
]
# The same once its label, day and weather code are keys.
FACT_KEY = [
    "date_id",
    "location_id",
    "condition_id",
    *[m for m in schemas.MEASURES if m != "weather_code"],
    "daylight_duration",
    "sunrise",
    "sunset",
]


@dataclass(frozen=True)
class Star:
    dim_date: DataFrame
    dim_location: DataFrame
    dim_weather_condition: DataFrame
    fact_weather: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_location": self.dim_location,
            "dim_weather_condition": self.dim_weather_condition,
            "fact_weather": self.fact_weather,
        }


def clean_readings(clean: DataFrame) -> DataFrame:
    """Star input from clean flat rows: first seen = smallest arrival_seq."""
    return clean.withColumn("_seen", F.col("arrival_seq"))


def payload_seen(payload_seq: Column, position: Column) -> Column:
    """One decimal that orders rows by (payload_seq, position) for any bigint and any position."""
    return payload_seq.cast("decimal(19,0)") * F.lit(1 << 31).cast("decimal(10,0)") + position


def payload_readings(days: DataFrame) -> DataFrame:
    """Star input from exploded responses: first seen = payload_seq, then position."""
    return days.withColumn("_seen", payload_seen(F.col("payload_seq"), F.col("position")))


def build_dim_date(readings: DataFrame) -> DataFrame:
    firsts = readings.groupBy("date").agg(F.min("_seen").alias("_first"))
    numbered = keys.number_small(firsts, ["_first"], "date_id")
    cols = calendar.calendar_columns(F.col("date"))
    return numbered.select(
        "date_id",
        cols["time"].alias("time"),
        cols["year"].alias("year"),
        cols["month"].alias("month"),
        cols["month_name"].alias("month_name"),
        cols["day_of_week"].alias("day_of_week"),
        cols["week_number"].alias("week_number"),
        "date",
    )


def build_dim_location(readings: DataFrame) -> DataFrame:
    firsts = readings.groupBy(*schemas.LOCATION_LABEL).agg(F.min("_seen").alias("_first"))
    return keys.number_rows(firsts, ["_first"], "location_id").select(
        "location_id", *schemas.LOCATION_LABEL
    )


def build_dim_condition(readings: DataFrame) -> DataFrame:
    firsts = readings.groupBy("weather_code").agg(F.min("_seen").alias("_first"))
    return keys.number_small(firsts, ["_first"], "condition_id").select(
        "condition_id",
        "weather_code",
        conditions.describe_condition(F.col("weather_code")).alias("condition_description"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]):
    r = right.select(*[F.col(c).alias(f"_k_{c}") for c in cols], *[
        c for c in right.columns if c not in cols
    ])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_k_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, "left")
    return joined.drop(*[f"_k_{c}" for c in cols])


def keyed_readings(
    readings: DataFrame,
    dim_date: DataFrame,
    dim_location: DataFrame,
    dim_condition: DataFrame,
) -> DataFrame:
    """Every reading with its three dimension keys in place of label, day and code, and ``_seen``."""
    rows = readings.select(*READING_KEY, "_seen")
    rows = rows.join(F.broadcast(dim_date.select("date", "date_id")), "date", "left")
    rows = _null_safe_join(
        rows, dim_condition.select("weather_code", "condition_id"), ["weather_code"]
    )
    return _null_safe_join(rows, dim_location, schemas.LOCATION_LABEL).select(*FACT_KEY, "_seen")


def fact_rows(
    readings: DataFrame,
    dim_date: DataFrame,
    dim_location: DataFrame,
    dim_condition: DataFrame,
) -> DataFrame:
    """One row per distinct reading with its three dimension keys and ``_first``, not yet numbered.

    Readings get their keys first, so that no later shuffle carries the labels.
    """
    rows = keyed_readings(readings, dim_date, dim_location, dim_condition)
    return rows.groupBy(*FACT_KEY).agg(F.min("_seen").alias("_first"))


def number_facts(rows: DataFrame) -> DataFrame:
    """The fact table: ``fact_id`` in first-seen order, then keys and measures."""
    numbered = keys.number_rows(rows, ["_first"], "fact_id")
    return numbered.select(
        "fact_id",
        "date_id",
        "location_id",
        "condition_id",
        *schemas.FACT_MEASURES,
        calendar.daylight_hours(F.col("daylight_duration")).alias("daylight_hours"),
        "sunrise",
        "sunset",
    )


def build_fact(
    readings: DataFrame,
    dim_date: DataFrame,
    dim_location: DataFrame,
    dim_condition: DataFrame,
) -> DataFrame:
    return number_facts(fact_rows(readings, dim_date, dim_location, dim_condition))


def fact_measures(readings: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The fact table's date key and measures, one row per distinct reading.

    This is the fact table without the location and condition keys and
    ``fact_id``: exactly what reports over dates and measures read, planned
    without the joins and numbering they would never look at.
    """
    facts = readings.select(*READING_KEY).distinct()
    return facts.join(F.broadcast(dim_date.select("date", "date_id")), "date").select(
        "date_id", *schemas.FACT_MEASURES
    )


def build_star(readings: DataFrame) -> Star:
    dim_date = build_dim_date(readings)
    dim_location = build_dim_location(readings)
    dim_condition = build_dim_condition(readings)
    fact = build_fact(readings, dim_date, dim_location, dim_condition)
    return Star(dim_date, dim_location, dim_condition, fact)
