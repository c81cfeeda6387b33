"""The usual temperature range of every place and calendar month, extended load by load.

Each load stores one quantile sketch per place and month. Sketches merge, so the limits over all
loads come from these small tables and no reading is sorted. A load that comes again replaces its
own sketches and counts once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar.functions import instants
from wxstar.session import materialize, none_if_missing

SKETCH_SIZE = 2000
"""Items of a sketch's top level: ranks are off by 0.25% of the values or less in 99 of 100 sketches."""
LOW, HIGH = 0.01, 0.99
_SKETCHES = "location_id bigint, month int, sketch binary, load_year int"


def store_load(readings: DataFrame, target: str, year: int) -> None:
    """Stores the sketches of one load of readings (location_id, month, value)."""
    sketch = F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    sketches = readings.groupBy("location_id", "month").agg(sketch)
    sketches.write.mode("overwrite").parquet(f"{target}/load_year={year}")


def limits(spark: SparkSession, target: str) -> DataFrame:
    """low and high of every place and month over all loads stored so far."""
    try:
        stored = spark.read.schema(_SKETCHES).parquet(target)
    except AnalysisException as error:
        none_if_missing(error)
        stored = spark.createDataFrame([], _SKETCHES)
    merged = stored.groupBy("location_id", "month").agg(F.kll_merge_agg_double("sketch").alias("all"))
    return merged.select("location_id", "month", *[
        F.kll_sketch_get_quantile_double("all", F.lit(q)).alias(name) for name, q in (("low", LOW), ("high", HIGH))
    ])


def range_check(clean: DataFrame, target: str) -> DataFrame:
    """Takes clean rows in by year of landing; counts per place and month what lies outside the limits."""
    spark = clean.sparkSession
    # Written once: every load and the final count read it, and none cleans the landed rows again.
    readings = materialize(clean.where("temperature_2m_max IS NOT NULL").select(
        "location_id", F.month("date").alias("month"), F.col("temperature_2m_max").alias("value"),
        F.year(instants.utc_date(F.col("landed_at"))).alias("load"),
    ), "seasonal-readings")
    for year in sorted(r["load"] for r in readings.select("load").distinct().collect()):
        store_load(readings.where(F.col("load") == year), target, year)
    return readings.join(limits(spark, target), ["location_id", "month"]).groupBy("location_id", "month").agg(
        F.count(F.lit(1)).alias("n_values"), F.first("low").alias("low"), F.first("high").alias("high"),
        F.count_if(F.col("value") < F.col("low")).alias("n_below"),
        F.count_if(F.col("value") > F.col("high")).alias("n_above"),
    )
