"""Day-sequence operators over the newest-wins history: rolling sums, changes,
runs of consecutive days, sessions, gaps and records.

Windows partition by place and order by date. The history has one row per
place and day, so a partition is bounded by the calendar span of that place's
record however many landed rows the place produced. Runs of consecutive days
use the classic gaps-and-islands key ``date - row_number()``, which turns each
run into one aggregation group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOT_DAY_C = 35.0
MIN_HEAT_WAVE_DAYS = 3
RAIN_EVENT_MAX_GAP_DAYS = 2
MAX_FILLED_GAP_DAYS = 3

def _by_place() -> Window:
    return Window.partitionBy("location_id").orderBy("date")


def _day_number() -> F.Column:
    return F.unix_date("date")


def rolling_precipitation(history: DataFrame, days: int = 7) -> DataFrame:
    precip = F.when(F.col("precipitation_sum") >= 0, F.col("precipitation_sum"))
    span = (
        Window.partitionBy("location_id")
        .orderBy(_day_number())
        .rangeBetween(-(days - 1), 0)
    )
    return history.select(
        "location_id",
        "date",
        F.sum(precip).over(span).alias("precip_7d"),
        F.count(F.lit(1)).over(span).cast("int").alias("n_days_7d"),
    )


def day_over_day_change(history: DataFrame) -> DataFrame:
    prev_date = F.lag("date").over(_by_place())
    prev_tmax = F.lag("temperature_2m_max").over(_by_place())
    delta = F.when(
        F.date_add(prev_date, 1) == F.col("date"),
        F.col("temperature_2m_max") - prev_tmax,
    )
    return history.select("location_id", "date", prev_date.alias("prev_date"), delta.alias("delta_tmax"))


def _runs(days: DataFrame) -> DataFrame:
    """Groups rows of consecutive calendar days per place: adds ``_run``."""
    idx = F.row_number().over(_by_place())
    return days.withColumn("_run", F.date_sub(F.col("date"), idx))


def longest_dry_spell(history: DataFrame) -> DataFrame:
    runs = (
        _runs(history.where(F.col("rain_sum") == 0))
        .groupBy("location_id", "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("n_days"),
        )
    )
    best = F.max_by(
        F.struct("start_date", "end_date", "n_days"),
        F.struct(F.col("n_days"), (-F.unix_date("start_date")).alias("_earliest")),
    )
    return runs.groupBy("location_id").agg(best.alias("_b")).select(
        "location_id", "_b.start_date", "_b.end_date", "_b.n_days"
    )


def heat_waves(history: DataFrame, threshold: float = HOT_DAY_C) -> DataFrame:
    runs = (
        _runs(history.where(F.col("temperature_2m_max") >= threshold))
        .groupBy("location_id", "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("n_days"),
            F.max("temperature_2m_max").alias("peak_temp"),
        )
    )
    return runs.where(F.col("n_days") >= MIN_HEAT_WAVE_DAYS).drop("_run")


def rain_events(history: DataFrame, max_gap: int = RAIN_EVENT_MAX_GAP_DAYS) -> DataFrame:
    rainy = history.where(F.col("rain_sum") > 0)
    gap = F.datediff(F.col("date"), F.lag("date").over(_by_place()))
    starts = rainy.withColumn("_new", F.when(gap.isNull() | (gap > max_gap), 1).otherwise(0))
    running = _by_place().rowsBetween(Window.unboundedPreceding, 0)
    events = starts.withColumn("_event", F.sum("_new").over(running))
    return (
        events.groupBy("location_id", "_event")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("n_rain_days"),
            F.sum("rain_sum").alias("total_rain"),
        )
        .drop("_event")
    )


def missing_day_gaps(history: DataFrame) -> DataFrame:
    """Gaps between consecutive present dates, with the readings either side."""
    nxt = F.lead("date").over(_by_place())
    nxt_tmax = F.lead("temperature_2m_max").over(_by_place())
    pairs = history.select(
        "location_id",
        F.col("date").alias("_before"),
        F.col("temperature_2m_max").alias("_a"),
        nxt.alias("_after"),
        nxt_tmax.alias("_b"),
    ).where(F.datediff(F.col("_after"), F.col("_before")) > 1)
    return pairs.select(
        "location_id",
        F.date_add("_before", 1).alias("gap_start"),
        F.date_sub("_after", 1).alias("gap_end"),
        (F.datediff("_after", "_before") - 1).cast("int").alias("n_missing"),
        "_before",
        "_a",
        "_b",
    )


def gap_fill(history: DataFrame, max_missing: int = MAX_FILLED_GAP_DAYS) -> DataFrame:
    """Straight-line daily maximum for short gaps with readings on both sides."""
    gaps = missing_day_gaps(history).where(
        (F.col("n_missing") <= max_missing) & F.col("_a").isNotNull() & F.col("_b").isNotNull()
    )
    days = gaps.withColumn("date", F.explode(F.sequence("gap_start", "gap_end")))
    k = F.datediff("date", "_before")
    value = F.col("_a") + (F.col("_b") - F.col("_a")) * k / (F.col("n_missing") + 1)
    return days.select("location_id", "date", value.alias("temperature_2m_max"))


def record_highs(history: DataFrame) -> DataFrame:
    valued = history.where(F.col("temperature_2m_max").isNotNull())
    earlier = _by_place().rowsBetween(Window.unboundedPreceding, -1)
    with_prev = valued.withColumn("previous_record", F.max("temperature_2m_max").over(earlier))
    return with_prev.where(
        F.col("previous_record").isNull()
        | (F.col("temperature_2m_max") > F.col("previous_record"))
    ).select("location_id", "date", "temperature_2m_max", "previous_record")
