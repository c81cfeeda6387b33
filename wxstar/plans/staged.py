"""The scheduled run as three tasks handing typed staged datasets to each other.

extract: responses → accepted day rows (raw stage);
transform: raw stage → enriched rows with landing copies merged (enriched stage);
load: enriched stage → star, published as one snapshot.

Each task reads its input stage with a declared schema, so a task can be rerun
alone from the stage before it, and an exception in one task stops the later
ones before anything is published. The staged run publishes exactly the
tables of the direct run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxstar import schemas
from wxstar.operators import clean as clean_ops
from wxstar.plans import star as star_plan
from wxstar.sinks import snapshot, staging
from wxstar.sources import payloads as gate

ENRICHED = T.StructType(
    [
        *schemas.PAYLOAD_DAYS.fields,
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("daylight_hours", T.DoubleType()),
        T.StructField("condition_description", T.StringType()),
    ]
)


def extract_task(payloads: DataFrame, stage_dir: str, fmt: str = "parquet") -> str:
    """Gate and explode responses; writes the raw stage and returns its path."""
    days = gate.explode_days(gate.classify(payloads))
    path = f"{stage_dir}/raw"
    staging.write_stage(days, path, fmt)
    return path


def transform_task(spark: SparkSession, stage_dir: str, fmt: str = "parquet") -> str:
    """Enrich the raw stage and merge rows equal in everything but their landing position."""
    raw = staging.read_stage(spark, f"{stage_dir}/raw", schemas.PAYLOAD_DAYS, fmt)
    key = [c for c in raw.columns if c not in ("payload_seq", "position")]
    first = raw.groupBy(*key).agg(F.min(F.struct("payload_seq", "position")).alias("_f"))
    merged = first.select(*key, "_f.*").select(*raw.columns)
    enriched = clean_ops.enrich(merged).select(*[f.name for f in ENRICHED.fields])
    path = f"{stage_dir}/enriched"
    staging.write_stage(enriched, path, fmt)
    return path


def load_task(spark: SparkSession, stage_dir: str, target: str, fmt: str = "parquet") -> str:
    """Build the star from the enriched stage and publish it; returns the snapshot id."""
    enriched = staging.read_stage(spark, f"{stage_dir}/enriched", ENRICHED, fmt)
    return snapshot.publish_star(star_plan.payload_readings(enriched), target)


def run(payloads: DataFrame, stage_dir: str, target: str, fmt: str = "parquet") -> str | None:
    """Runs the three tasks; with no accepted response the published star stays and None is returned."""
    spark = payloads.sparkSession
    raw = extract_task(payloads, stage_dir, fmt)
    if staging.read_stage(spark, raw, schemas.PAYLOAD_DAYS, fmt).isEmpty():
        return None
    transform_task(spark, stage_dir, fmt)
    return load_task(spark, stage_dir, target, fmt)
