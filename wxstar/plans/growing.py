"""A star that grows load by load: keys once handed out never change.

Each load writes only what the star lacks, as a folder with one part of every table, and then
a small manifest. The star is the union of all parts that have a manifest, so the four tables
of a load appear together and a load that fails stays invisible. Repeating a load finds
nothing new.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxstar import schemas
from wxstar.functions import calendar, instants
from wxstar.operators import clean as clean_ops
from wxstar.operators import keys
from wxstar.plans import star
from wxstar.session import materialize, none_if_missing

_FACT = T.StructType(
    [
        T.StructField("fact_id", T.LongType()),
        T.StructField("load_year", T.IntegerType()),
        *[f for f in schemas.FACT_WEATHER.fields if f.name not in ("fact_id", "daylight_hours")],
        T.StructField("daylight_duration", T.DoubleType()),
    ]
)
TABLES = schemas.STAR_SCHEMAS | {"fact_weather": _FACT}


def _parts(spark: SparkSession, target: str) -> list[str]:
    """Names of the published loads: one for each load that added something."""
    try:
        manifests = spark.read.schema("part string").json(f"{target}/manifests/*")
    except AnalysisException as error:
        none_if_missing(error)
        return []
    return sorted(r.part for r in manifests.collect())


def _read_parts(spark: SparkSession, target: str, name: str, parts: list[str]) -> DataFrame:
    """One table of the star as the given loads left it; without any load it is empty."""
    if not parts:
        return spark.createDataFrame([], TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(*[f"{target}/parts/{part}/{name}" for part in parts])


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One table of the star as published by now; without any load it is empty."""
    return _read_parts(spark, target, name, _parts(spark, target))


def _lacking(known: DataFrame, found: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``found`` (key, ``_seen``) whose key is not in ``known``, once each."""
    old = known.select(*key, F.lit(None).cast(found.schema["_seen"].dataType).alias("_seen"), F.lit(1).alias("_old"))
    both = old.unionByName(found.select(*key, "_seen", F.lit(0).alias("_old")))
    groups = both.groupBy(*key).agg(F.min("_seen").alias("_seen"), F.max("_old").alias("_old"))
    return groups.where("_old = 0").drop("_old")


def _on_days_of(readings: DataFrame, dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    """The facts that lie on a day of ``readings``: no other can equal one of them.

    The list is bounded by the calendar. As a filter it reaches the scan, which skips files of other days.
    """
    days = readings.select("date").distinct().join(F.broadcast(dim_date), "date").select("date_id")
    return facts.where(F.col("date_id").isin([r["date_id"] for r in days.collect()]))


def _add(known: DataFrame, target: str, part: str, name: str, new: DataFrame) -> tuple[DataFrame, int]:
    """Writes the rows that a load adds to the ``known`` ones of a table, numbered on from the last key."""
    spark = known.sparkSession
    number = TABLES[name].fieldNames()[0]
    rows = new.withColumn(number, F.col(number) + F.lit(known.count()))
    path = f"{target}/parts/{part}/{name}"
    rows.select(*TABLES[name].fieldNames()).write.mode("errorifexists").parquet(path)
    added = spark.read.schema(TABLES[name]).parquet(path)
    return known.unionByName(added), added.count()


def append_load(raw: DataFrame, target: str, year: int) -> int:
    """Adds the readings of one load of landed rows to the star; returns how many rows it added.

    Rows with a bad or non-daily time go to the load's quarantine instead.
    """
    spark = raw.sparkSession
    part = f"{year:04d}-{uuid.uuid4().hex}"
    published = _parts(spark, target)
    # Written once: the quarantine and all four tables read these rows, and none searches the landing again.
    load = materialize(raw, "load", "zstd")
    clean_ops.daily_quarantine(load).write.parquet(f"{target}/quarantine/{part}")
    readings = star.clean_readings(clean_ops.usable_rows(load))
    dimensions, total = [], 0
    for name, key, build in (
        ("dim_date", ["date"], star.build_dim_date),
        ("dim_location", schemas.LOCATION_LABEL, star.build_dim_location),
        ("dim_weather_condition", ["weather_code"], star.build_dim_condition),
    ):
        known = _read_parts(spark, target, name, published)
        new = materialize(_lacking(known, readings, key), f"new-{name}")
        table, added = _add(known, target, part, name, build(new))
        dimensions.append(table)
        total += added
    found = star.keyed_readings(readings, *dimensions)
    known = _read_parts(spark, target, "fact_weather", published)
    new = _lacking(_on_days_of(readings, dimensions[0], known), found, star.FACT_KEY)
    numbered = keys.number_rows(new, ["_seen"], "fact_id").withColumn("load_year", F.lit(year))
    total += _add(known, target, part, "fact_weather", numbered)[1]
    if total:
        manifest = spark.createDataFrame([(part,)], "part string")
        manifest.coalesce(1).write.mode("errorifexists").json(f"{target}/manifests/{part}")
    return total


def load_by_year(raw: DataFrame, target: str) -> DataFrame:
    """Loads landed rows year by year (UTC year of landing) and returns the fact table."""
    landed = raw.withColumn("_year", F.year(instants.utc_date(F.col("landed_at"))))
    years = landed.where("_year is not null").select("_year").distinct().collect()
    for year in sorted(r["_year"] for r in years):
        append_load(landed.where(F.col("_year") == year).drop("_year"), target, year)
    return read_table(raw.sparkSession, target, "fact_weather").select(
        "fact_id",
        "load_year",
        "date_id",
        "location_id",
        "condition_id",
        "temperature_2m_max",
        "temperature_2m_min",
        "rain_sum",
        calendar.daylight_hours(F.col("daylight_duration")).alias("daylight_hours"),
    )
