"""Typed staging datasets handed between the tasks of a scheduled run.

A stage is read back with the schema it was written with, so times stay
zone-less timestamps, dates stay dates and whole-valued doubles stay doubles,
in Parquet and in JSON alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite")
    if fmt == "json":
        writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported stage format: {fmt}")


def read_stage(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported stage format: {fmt}")
