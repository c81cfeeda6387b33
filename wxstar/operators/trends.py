"""Temperature trends per place: the Theil-Sen slope with the seasonal Mann-Kendall test.

Both compare monthly means of the same calendar month in different years, so seasons and missing months
do no harm. A place and calendar month has one value per year; pairs are formed among
these only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstar.functions.statistics import two_sided_p
from wxstar.functions.sums import exact_sum


def monthly_means(history: DataFrame, measure: str) -> DataFrame:
    """Mean of ``measure`` per place, year and month over the days that have it, to six decimals."""
    mean = exact_sum(measure) / F.count(measure)
    return (
        history.where(F.col(measure).isNotNull())
        .groupBy("location_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.round(mean, 6).alias("value"))
    )


def _ways(n: str) -> Column:
    return F.col(n) * (F.col(n) - 1) * (2 * F.col(n) + 5)


def trends(values: DataFrame) -> DataFrame:
    """One row per place with two years of some month: slope per year, rises minus falls, probability.

    ``values`` has location_id, year, month and value, once per place, year and month. The slope is the
    median over all pairs; the probability is that of a place without any trend.
    """
    later = values.select("location_id", "month", F.col("year").alias("later"), F.col("value").alias("to"))
    change = F.col("to") - F.col("value")
    pairs = (
        values.join(later, ["location_id", "month"])
        .where("later > year")
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.median(change / (F.col("later") - F.col("year"))).alias("slope"),
            F.sum(F.signum(change)).cast("bigint").alias("s"),
        )
    )
    # Equal values within a month take away from the variance of s.
    ties = values.groupBy("location_id", "month", "value").agg(F.count(F.lit(1)).alias("t"))
    months = ties.groupBy("location_id", "month").agg(F.sum("t").alias("n"), F.sum(_ways("t")).alias("tied"))
    spread = months.groupBy("location_id").agg(
        F.sum("n").alias("n_values"), (F.sum(_ways("n") - F.col("tied")) / 18).alias("variance")
    )
    z = (F.abs("s") - 1) / F.sqrt("variance")
    p_value = F.when(F.col("s") == 0, 1.0).otherwise(two_sided_p(z)).alias("p_value")
    return pairs.join(spread, "location_id").select("location_id", "n_values", "n_pairs", "slope", "s", p_value)
