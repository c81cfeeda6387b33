"""Dated versions of each place's label.

A version is a run of successive rows, in fetch order, with one label. One window per place
would put all rows of a busy place into one task, so runs are found inside each month first.
Runs that go on over the end of a month are then joined by way of one small row per place and
month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstar.functions.text import name_key
from wxstar.session import materialize

LABEL = ["name_key", "latitude", "longitude", "timezone"]


def _runs(clean: DataFrame) -> DataFrame:
    """Runs of one label inside a place's month: ``_run`` 0, 1, ..., start and number of rows."""
    rows = clean.select(
        "location_id",
        "fetched_at",
        "fetch_seq",
        "arrival_seq",
        F.trunc("fetched_at", "month").alias("_month"),
        F.struct(name_key(F.col("location_name")).alias("name_key"), *LABEL[1:]).alias("_label"),
    )
    month = Window.partitionBy("location_id", "_month").orderBy(
        "fetched_at", "fetch_seq", "arrival_seq"
    )
    changed = (F.row_number().over(month) > 1) & ~F.col("_label").eqNullSafe(
        F.lag("_label").over(month)
    )
    return (
        rows.withColumn("_changed", changed.cast("int"))
        .withColumn("_run", F.sum("_changed").over(month))
        .groupBy("location_id", "_month", "_run", "_label")
        .agg(F.min("fetched_at").alias("_from"), F.count(F.lit(1)).alias("_n"))
    )


def label_versions(clean: DataFrame) -> DataFrame:
    """One row per place and version: the label, when it began and ended, and its rows.

    Spelling variants of a name (case, spaces, accent encoding) start no version; a label that
    returns after another one is a new version. Labels compare NULL equal to NULL.
    """
    runs = materialize(_runs(clean), "label-runs")
    place = Window.partitionBy("location_id").orderBy("_month")
    months = runs.groupBy("location_id", "_month").agg(
        F.min_by("_label", "_run").alias("_first"),
        F.max_by("_label", "_run").alias("_last"),
        F.max("_run").alias("_changes"),
    )
    begins = (F.row_number().over(place) == 1) | ~F.col("_first").eqNullSafe(
        F.lag("_last").over(place)
    )
    months = (
        months.withColumn("_begins", begins.cast("int"))
        .withColumn("_base", F.sum(F.col("_begins") + F.col("_changes")).over(place) - F.col("_changes"))
        .select(F.col("location_id").alias("_place"), F.col("_month").alias("_in"), "_base")
    )
    same_month = F.col("location_id").eqNullSafe(F.col("_place")) & F.col("_month").eqNullSafe(F.col("_in"))
    versions = (
        runs.join(months, same_month)
        .groupBy("location_id", (F.col("_base") + F.col("_run")).cast("int").alias("version"), "_label")
        .agg(F.min("_from").alias("valid_from"), F.sum("_n").alias("n_rows"))
    )
    # Each version also tells the one before it when it ended.
    ended = F.struct(
        (F.col("version") - 1).alias("version"),
        F.lit(None).cast(versions.schema["_label"].dataType).alias("label"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("valid_from").alias("valid_to"),
        F.lit(None).cast("bigint").alias("n_rows"),
    )
    own = F.struct(
        "version",
        F.col("_label").alias("label"),
        "valid_from",
        F.lit(None).cast("timestamp").alias("valid_to"),
        "n_rows",
    )
    return (
        versions.select("location_id", F.explode(F.array(own, ended)).alias("_v"))
        .select("location_id", "_v.*")
        .where("version > 0")
        .groupBy("location_id", "version")
        .agg(*[F.max(c).alias(c) for c in ("label", "valid_from", "valid_to", "n_rows")])
        .select("location_id", "version", "label.*", "valid_from", "valid_to", "n_rows")
    )
