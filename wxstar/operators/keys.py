"""Gapless surrogate keys in first-seen order.

``row_number()`` over an un-partitioned window would pull every row into one
task. Instead Spark deals the rows out by ranges of the ordering key, of about
equal numbers of rows however unevenly the key is spread, and each range is
numbered on its own. A range starts after the number of rows in the ranges
before it, taken from a running sum over the small table of range sizes.

The dealt rows are written once, in order and with their places in the range,
so sizes and numbering see the same ranges, no row moves again, and a task recomputed after a lost executor produces the same keys. The key
is the rank in the full (unique) order, whatever the ranges were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxstar.session import materialize


def number_rows(df: DataFrame, order: list[str | Column], id_col: str) -> DataFrame:
    """Adds ``id_col`` = 1..n in ascending order of ``order`` (a unique key)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    dealt = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    # Spark's own ids count the rows of each range from 0 in their lower 33 bits.
    ranges = materialize(dealt.withColumn("_at", F.monotonically_increasing_id()), "numbering", "zstd")
    ranges = ranges.withColumn("_range", F.shiftright("_at", 33))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so the broadcast is bounded by the number of shuffle partitions.
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (
        ranges.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (F.col("_offset") + inside).cast("bigint"))
        .drop("_range", "_at", "_offset")
    )


def number_small(df: DataFrame, order: list[str | Column], id_col: str) -> DataFrame:
    """Adds ``id_col`` = 1..n with one window; only for tables bounded by a domain.

    Dimensions such as calendar days or weather codes stay small however much
    data arrives, so one ordered window over them is cheaper than bucketing.
    """
    return df.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
