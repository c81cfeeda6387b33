"""Rainfall by month and temperature by weekday, kept current load by load.

The reports cover one reading per place and day, that of the newest fetch. A load is compared with the
kept readings of the months it touches only. Each day that it adds or revises goes into the
reports as signed changes: the new reading counts once, the one it replaces counts minus once.
Counts and decimal sums are exact, so the reports equal those computed afresh from all rows.

A load writes its changed readings and the new totals, then one manifest that publishes both. A load
that fails before stays invisible, and repeating one finds nothing to change.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar.functions import instants
from wxstar.functions.sums import EXACT
from wxstar.operators import clean as clean_ops
from wxstar.operators import history as hist
from wxstar.session import materialize, none_if_missing
from wxstar.sinks import partitioned

MEANS = {"avg_rain": "rain_sum", "avg_temp_max": "temperature_2m_max", "avg_temp_min": "temperature_2m_min"}
_READING = "fetch_seq bigint, fetched_at timestamp, arrival_seq bigint, " + ", ".join(f"{m} double" for m in MEANS.values())
_KEPT = f"location_id bigint, date date, {_READING}"
_TOTALS = "report string, period int, n_days bigint, " + ", ".join(
    f"n_{m} bigint, sum_{m} {EXACT}" for m in MEANS.values()
)


def _loads(spark: SparkSession, target: str) -> list:
    """Published loads in order: number, part and load_year."""
    try:
        return sorted(spark.read.schema("number int, part string, load_year int").json(f"{target}/loads/*").collect())
    except AnalysisException as error:
        none_if_missing(error)
        return []


def _kept(spark: SparkSession, target: str, parts: list[str], months: list[tuple[int, int]]) -> DataFrame:
    """Readings that published loads kept for days of the given months, replaced ones included."""
    if not parts:
        return spark.createDataFrame([], _KEPT)
    rows = spark.read.schema(f"{_KEPT}, part string, year int, month int").parquet(f"{target}/readings")
    return rows.where(F.col("part").isin(parts) & partitioned.in_months(months)).drop("part", "year", "month")


def _summed(lines: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(t).alias(c) for c, t in (f.rsplit(" ", 1) for f in _TOTALS.split(", ")[2:])]
    return lines.groupBy("report", "period").agg(*sums).where("n_days > 0")


def _changes(days: DataFrame) -> DataFrame:
    """Signed report lines of days whose reading changed from ``old`` (NULL when new) to ``now``."""
    signed = days.select("date", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("r")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("r"))
    )).alias("c")).where("c.r IS NOT NULL")
    line = F.explode(F.array(
        F.struct(F.lit("month").alias("report"), (F.year("date") * 100 + F.month("date")).alias("period")),
        F.struct(F.lit("weekday").alias("report"), (F.weekday("date") + 1).alias("period")),
    ))

    def parts(measure: str) -> list[Column]:
        value, sign = F.col(f"c.r.{measure}").cast(EXACT), F.col("c.sign")
        return [
            F.when(value.isNotNull(), sign).otherwise(0).cast("bigint").alias(f"n_{measure}"),
            F.coalesce(F.when(sign > 0, value).otherwise(-value), F.lit(0)).cast(EXACT).alias(f"sum_{measure}"),
        ]

    measures = [c for m in MEANS.values() for c in parts(m)]
    lines = signed.select(line.alias("line"), F.col("c.sign").cast("bigint").alias("n_days"), *measures)
    return lines.select("line.*", *lines.columns[1:])


def add_load(raw: DataFrame, target: str, year: int) -> bool:
    """Brings the reports at ``target`` up to date with one load of landed rows; tells whether it published.

    Rows with a bad or non-daily time go to the load's quarantine and into no report.
    """
    spark = raw.sparkSession
    loads = _loads(spark, target)
    part = f"{len(loads):06d}-{uuid.uuid4().hex}"
    columns = ["location_id", "date", "fetch_seq", "fetched_at", *MEANS.values()]
    newest = hist.newest_wins_with_arrival(clean_ops.usable_rows(raw), columns)
    newest = materialize(partitioned.with_month(newest, "date"), "newest")
    stored = _kept(spark, target, [r.part for r in loads], partitioned.touched_months(newest))
    both = stored.withColumn("_kept", F.lit(True)).unionByName(newest.drop("year", "month").withColumn("_kept", F.lit(False)))
    rank = F.struct("fetched_at", "fetch_seq", -F.col("arrival_seq"))
    reading = F.struct(*[f.split(" ")[0] for f in _READING.split(", ")])
    days = both.groupBy("location_id", "date").agg(
        F.max_by(reading, F.when(F.col("_kept"), rank)).alias("old"), F.max_by(reading, rank).alias("now")
    )
    changed = materialize(days.where(~F.col("old").eqNullSafe(F.col("now"))), "changed-days")
    if changed.isEmpty() and any(r.load_year == year for r in loads):
        return False
    clean_ops.daily_quarantine(raw).write.parquet(f"{target}/quarantine/part={part}")
    partitioned.with_month(changed.select("location_id", "date", "now.*"), "date").repartition("year", "month").write.partitionBy(
        "year", "month"
    ).parquet(f"{target}/readings/part={part}")
    totals = _changes(changed)
    if loads:
        totals = totals.unionByName(spark.read.schema(_TOTALS).parquet(f"{target}/totals/part={loads[-1].part}"))
    _summed(totals).coalesce(1).write.parquet(f"{target}/totals/part={part}")
    manifest = spark.createDataFrame([(len(loads), part, year)], "number int, part string, load_year int")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{target}/loads/{part}")
    return True


def reports(spark: SparkSession, target: str) -> DataFrame:
    """Both reports as they stood after each load; of a load that came again with changes, the last state."""
    last = {r.load_year: r.part for r in _loads(spark, target)}
    columns = [F.col("load_year"), "report", "period", "n_days"] + [
        (F.col(f"sum_{m}").cast("double") / F.nullif(F.col(f"n_{m}"), F.lit(0))).alias(name) for name, m in MEANS.items()
    ]
    if not last:
        return spark.createDataFrame([], f"load_year int, {_TOTALS}").select(*columns)
    states = spark.createDataFrame(list(last.items()), "load_year int, part string")
    totals = spark.read.schema(f"{_TOTALS}, part string").parquet(f"{target}/totals")
    return totals.join(F.broadcast(states), "part").select(*columns)


def load_by_year(raw: DataFrame, target: str) -> DataFrame:
    """Takes landed rows in year by year (UTC year of landing) and returns the reports after each load."""
    landed = raw.withColumn("_year", F.year(instants.utc_date(F.col("landed_at"))))
    years = landed.where("_year is not null").select("_year").distinct().collect()
    for year in sorted(r["_year"] for r in years):
        add_load(landed.where(F.col("_year") == year).drop("_year"), target, year)
    return reports(raw.sparkSession, target)
