"""Copy-on-write tables published by manifest.

Each publish writes the full table into a new version folder and then a small
manifest naming it; readers take the newest manifest, so they never see a
half-written version and a failed publish stays invisible.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar.session import none_if_missing


def current_version(spark: SparkSession, path: str) -> str | None:
    try:
        manifests = spark.read.schema("version string").json(f"{path}/manifests/*")
    except AnalysisException as error:
        return none_if_missing(error)
    row = manifests.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    version = current_version(spark, path)
    if version is None:
        return None
    return spark.read.parquet(f"{path}/versions/{version}")


def publish(df: DataFrame, path: str) -> str:
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{path}/versions/{version}")
    df.sparkSession.createDataFrame([(version,)], "version string").coalesce(1).write.json(
        f"{path}/manifests/{version}"
    )
    return version
