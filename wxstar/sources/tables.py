"""Readers of the landed Parquet tables, each with its declared schema.

Filters and projections applied to these DataFrames reach the Parquet scan
(pushed filters, pruned read schema), so callers select only what they use.
"""

from pyspark.sql import DataFrame, SparkSession

from wxstar import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_daily_raw(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.DAILY_RAW)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.PAYLOADS)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.LOCATIONS)


def table_path(folder: str, name: str) -> str:
    """`<folder>/<name>.parquet`, the layout of a landing folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
