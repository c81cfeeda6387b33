"""Joins of dated events to what was valid when they happened.

An event and the versions of its place meet per place and calendar month: a version is dealt out to
every month in which it was valid, once each. A busy place therefore spreads over as many tasks
as it has months, adaptive execution splits a month that is still too large, and an
event is compared with the few versions of its month only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month(moment: Column) -> Column:
    # Only a bucket: both sides use the same zone, so any session zone gives the same matches.
    return F.year(moment) * 12 + F.month(moment)


def join_valid(events: DataFrame, versions: DataFrame, key: str, at: str, columns: list[str]) -> DataFrame:
    """Every row of ``events`` with ``columns`` of the version of ``key`` that was valid at ``at``.

    ``versions`` has valid_from (inclusive) and valid_to (exclusive, NULL while still valid) and
    no two versions of a key overlap. Events without a valid version keep NULLs; a
    version that ends when it begins is never valid.
    """
    latest = events.agg(F.max(at)).first()[0]
    until = F.coalesce("valid_to", F.lit(latest).cast("timestamp"))
    dealt = versions.where(F.col("valid_from") <= until).select(
        F.col(key).alias("_key"),
        "valid_from",
        "valid_to",
        F.struct(*columns).alias("_version"),
        F.explode(F.sequence(_month(F.col("valid_from")), _month(until))).alias("_month"),
    )
    matches = (
        (F.col(key) == F.col("_key"))
        & (_month(F.col(at)) == F.col("_month"))
        & (F.col("valid_from") <= F.col(at))
        & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    )
    joined = events.join(dealt, matches, "left")
    return joined.select(*[events[c] for c in events.columns], *[F.col(f"_version.{c}").alias(c) for c in columns])
