"""Tables partitioned by year and month, updated by replacing only touched months.

A daily batch of weather rows touches a handful of months (the fetch window
plus the odd late fetch), so an upsert reads and rewrites those months only,
never the whole table. The months a batch touches are listed on the driver:
the list is bounded by the calendar span of one batch, not by its size.
Replacing uses Spark's dynamic partition overwrite; the new rows are first
written once below the shared checkpoint folder, so the job that replaces a
month never reads the files it is replacing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar.session import materialize, none_if_missing

PARTITIONS = ["year", "month"]


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def read(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the table (with its year and month columns), or None before the first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        return none_if_missing(error)


def touched_months(df: DataFrame) -> list[tuple[int, int]]:
    rows = df.select(*PARTITIONS).distinct().collect()
    return sorted((r["year"], r["month"]) for r in rows if r["year"] is not None)


def in_months(months: list[tuple[int, int]]) -> Column:
    """A filter on the partition columns, so the scan lists only these months' folders."""
    return (F.col("year") * 12 + F.col("month")).isin([12 * y + m for y, m in months])


def replace_months(
    df: DataFrame,
    path: str,
    months: list[tuple[int, int]],
    spread_by: list[str],
    cut_lineage: bool = True,
) -> None:
    """Writes ``df`` (holding year and month) so that its ``months`` replace theirs in ``path``.

    Each month is cut into about ``shuffle partitions / len(months)`` slices by
    a hash of ``spread_by``, so the write uses the whole cluster, files stay a
    bounded size, and the file count stays near the partition count however
    many months are written. Rows are sorted by ``spread_by`` inside each file,
    which makes row-group statistics selective for readers filtering by place.
    ``cut_lineage=False`` is for rows already materialized (or otherwise not
    read from ``path``).
    """
    spark = df.sparkSession
    staged = materialize(df, "months") if cut_lineage else df
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = max(1, -(-parts // max(1, len(months))))
    spread = F.pmod(F.xxhash64(*spread_by), F.lit(slices))
    (
        staged.withColumn("_slice", spread)
        .repartition(parts, *PARTITIONS, "_slice")
        .sortWithinPartitions(*PARTITIONS, *spread_by)
        .drop("_slice")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )
