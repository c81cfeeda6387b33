"""Where jobs keep the tables they write.

Jobs write only below the shared folder that the cluster names in
``spark.checkpoint.dir``; that folder is read from the session and never
invented here, so nothing lands on a machine-local disk of a cluster node.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # a Connect session has no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when it has none."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        return fallback.rstrip("/")


def work_path(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over input ``source``.

    Reruns over the same input reuse the folder, so a rerun replaces (or
    upserts into) what the previous run published.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/wxstar/{job}/{digest}"


def none_if_missing(error: AnalysisException) -> None:
    """None when a table's folder is absent or still empty; any other error is raised again."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


_WRITTEN: list[str] = []


def remove_materialized(spark: SparkSession) -> None:
    """Deletes the intermediate tables that this process wrote; call it once results are stored.

    DataFrames returned by jobs may still read these tables until then.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _WRITTEN:
        path = jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop())
        path.getFileSystem(conf).delete(path, True)


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Writes ``df`` once as Parquet below the shared checkpoint folder and reads it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once (an eager RDD checkpoint of an unpersisted plan computes it twice:
    once to count, once to write), stores it columnar and compressed, and
    survives the loss of any executor. Each call writes a new folder.
    ``zstd`` makes wide rows of readings a good deal smaller than ``snappy`` does.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/wxstar/materialized/{label}-{uuid.uuid4().hex}"
    _WRITTEN.append(path)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
