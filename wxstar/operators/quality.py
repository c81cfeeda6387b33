"""Data-quality checks that report and never remove rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar import schemas
from wxstar.functions import calendar

MAX_PLAUSIBLE_C = 60.0
MIN_PLAUSIBLE_C = -50.0


def temperature_range_report(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Highest daily maximum, lowest daily minimum and whether either leaves -50..60 °C.

    NaN is turned into NULL first: Spark orders NaN above every number, so a
    NaN maximum would otherwise always look out of range. Bounds are strict.
    """
    by = by if by is not None else ["location_id"]
    tmax = calendar.nan_to_null(F.col("temperature_2m_max"))
    tmin = calendar.nan_to_null(F.col("temperature_2m_min"))
    out = clean.groupBy(*by).agg(F.max(tmax).alias("max_temp"), F.min(tmin).alias("min_temp"))
    flag = (F.col("max_temp") > MAX_PLAUSIBLE_C) | (F.col("min_temp") < MIN_PLAUSIBLE_C)
    return out.withColumn("out_of_range", F.coalesce(flag, F.lit(False)))


def data_quality_profile(raw: DataFrame) -> DataFrame:
    """Per measure column: rows, NULLs, NaNs, negatives and the finite extremes.

    One global aggregate computes every statistic of every column in a single
    pass; the one-row result is then turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    measures = [*schemas.MEASURES, "daylight_duration"]
    for m in measures:
        c = F.col(m)
        is_double = m not in schemas.INT_MEASURES
        finite = calendar.nan_to_null(c.cast("double"))
        nan = F.isnan(c) if is_double else F.lit(False)
        aggs += [
            F.count_if(c.isNull()).alias(f"{m}__null"),
            F.count_if(nan).alias(f"{m}__nan"),
            F.count_if(finite < 0).alias(f"{m}__neg"),
            F.min(finite).alias(f"{m}__min"),
            F.max(finite).alias(f"{m}__max"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"{m}__null").alias("n_null"),
                F.col(f"{m}__nan").alias("n_nan"),
                F.col(f"{m}__neg").alias("n_negative"),
                F.col(f"{m}__min").alias("n_min"),
                F.col(f"{m}__max").alias("n_max"),
            )
            for m in measures
        ]
    )
    return wide.select(F.inline(rows))


def location_label_variants(clean: DataFrame) -> DataFrame:
    """Per place id: distinct labels (NULL-safe, exact), distinct names and rows.

    Labels are first reduced per (place, label) so the distinct counts work on
    a small table; a place holding a large share of rows still has few labels.
    """
    per_label = clean.groupBy("location_id", *schemas.LOCATION_LABEL).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_label.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_distinct("location_name").alias("n_names"),
        F.sum("_rows").alias("n_rows"),
    )


def daylight_consistency(clean: DataFrame) -> DataFrame:
    """Per place: rows checked, rows whose sunset-sunrise differs from the daylight by over an hour."""
    # Zone-less difference: no daylight-saving shift can enter it.
    span = F.timestamp_diff("SECOND", F.col("sunrise"), F.col("sunset"))
    checked = clean.where(
        F.col("sunrise").isNotNull()
        & F.col("sunset").isNotNull()
        & F.col("daylight_duration").isNotNull()
    ).withColumn("_abs", F.abs(span.cast("double") - F.col("daylight_duration")))
    return checked.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if(F.col("_abs") > 3600).alias("n_flagged"),
        F.max("_abs").alias("max_abs_diff"),
    )


def missing_columns(df: DataFrame, required: list[str] | None = None) -> list[str]:
    """Required column names absent from a flat table, in the order required.

    Only names count, not values; the check reads the schema and runs no job.
    By default the five columns every day row needs; the whole fact needs all
    of :data:`wxstar.schemas.DAILY_VARIABLES` and ``time``.
    """
    required = required or schemas.REQUIRED_CORE
    present = set(df.columns)
    return [name for name in required if name not in present]
