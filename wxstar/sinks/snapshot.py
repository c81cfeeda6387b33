"""Publishing the four star tables together.

Surrogate keys are renumbered on every load, so a reader that mixed tables of
two loads would join wrongly without any error. Each load therefore writes a
new snapshot folder holding all four tables and, only after every table is
committed, a small manifest. Readers take the newest snapshot that has a
manifest; a load that fails half-way leaves no manifest and stays invisible.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxstar import schemas
from wxstar.plans import star as star_plan
from wxstar.plans.star import Star

MANIFEST = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def _new_snapshot_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _manifests(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST).json(f"{target}/manifests/*")
    except AnalysisException:
        return None


def latest_snapshot(spark: SparkSession, target: str) -> str | None:
    """Id of the newest published snapshot under ``target``, or None."""
    manifests = _manifests(spark, target)
    if manifests is None:
        return None
    row = manifests.agg(F.max("snapshot_id").alias("s")).first()
    return row["s"] if row else None


def snapshot_counts(spark: SparkSession, target: str, snapshot_id: str | None) -> DataFrame:
    """table_name, n_rows of a snapshot (all zero when there is none)."""
    if snapshot_id is None:
        rows = [(name, 0) for name in schemas.STAR_TABLES]
        return spark.createDataFrame(rows, "table_name string, n_rows bigint")
    manifests = _manifests(spark, target)
    return manifests.where(F.col("snapshot_id") == snapshot_id).select("table_name", "n_rows")


def _commit(spark: SparkSession, target: str, snapshot_id: str, counts: list) -> None:
    manifest = spark.createDataFrame(counts, "table_name string, n_rows bigint").select(
        F.lit(snapshot_id).alias("snapshot_id"),
        F.current_timestamp().alias("committed_at"),
        "table_name",
        "n_rows",
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{target}/manifests/{snapshot_id}")


def _write_table(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes one star table and returns it read back (its row count comes from the footers)."""
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return spark.read.schema(schemas.STAR_SCHEMAS[name]).parquet(f"{folder}/{name}")


def publish_star(readings: DataFrame, target: str) -> str:
    """Builds the star from ``readings``, writes it as a new snapshot and publishes it.

    The three dimensions are written first; the fact table then takes its keys
    from the written dimensions, so it is never computed against a second
    evaluation of them and its keys always match the published dimensions.
    """
    spark = readings.sparkSession
    snapshot_id = _new_snapshot_id()
    folder = f"{target}/snapshots/{snapshot_id}"
    written = {
        "dim_date": _write_table(spark, star_plan.build_dim_date(readings), folder, "dim_date"),
        "dim_location": _write_table(
            spark, star_plan.build_dim_location(readings), folder, "dim_location"
        ),
        "dim_weather_condition": _write_table(
            spark, star_plan.build_dim_condition(readings), folder, "dim_weather_condition"
        ),
    }
    rows = star_plan.fact_rows(
        readings, written["dim_date"], written["dim_location"], written["dim_weather_condition"]
    )
    fact = star_plan.number_facts(rows)
    written["fact_weather"] = _write_table(spark, fact, folder, "fact_weather")
    counts = [(name, written[name].count()) for name in schemas.STAR_TABLES]
    _commit(spark, target, snapshot_id, counts)
    return snapshot_id


def write_star(star: Star, target: str) -> str:
    """Writes four already-built tables as a new snapshot and publishes it; returns its id."""
    spark = star.fact_weather.sparkSession
    snapshot_id = _new_snapshot_id()
    folder = f"{target}/snapshots/{snapshot_id}"
    counts = [
        (name, _write_table(spark, df, folder, name).count()) for name, df in star.tables().items()
    ]
    _commit(spark, target, snapshot_id, counts)
    return snapshot_id


def read_star(spark: SparkSession, target: str, snapshot_id: str | None = None) -> Star:
    """The tables of a published snapshot (the newest by default)."""
    snapshot_id = snapshot_id or latest_snapshot(spark, target)
    if snapshot_id is None:
        raise FileNotFoundError(f"no published star under {target}")
    folder = f"{target}/snapshots/{snapshot_id}"
    tables = {
        name: spark.read.schema(schemas.STAR_SCHEMAS[name]).parquet(f"{folder}/{name}")
        for name in schemas.STAR_TABLES
    }
    return Star(
        tables["dim_date"],
        tables["dim_location"],
        tables["dim_weather_condition"],
        tables["fact_weather"],
    )
