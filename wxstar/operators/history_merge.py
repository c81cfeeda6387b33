"""The daily history over both landing paths, and what changed in it between two moments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar import schemas

VALUES = [*schemas.MEASURES, "daylight_duration", "sunrise", "sunset"]


def change_feed(clean: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Days whose values in the newest-wins history differ between two moments.

    The history at a moment is made of the rows landed by then. Both histories come from one
    aggregation: each takes part only in the rows it may see. A day is 'inserted' when it was
    absent at ``since``, else 'revised'; the values are those at ``until``.
    """
    rank = F.struct("fetched_at", "fetch_seq", -F.col("arrival_seq"))
    values = F.struct(*VALUES)
    days = (
        clean.where(F.col("landed_at") <= F.lit(until))
        .groupBy("location_id", "date")
        .agg(
            F.max_by(values, F.when(F.col("landed_at") <= F.lit(since), rank)).alias("_before"),
            F.max_by(values, rank).alias("_now"),
        )
    )
    change = F.when(F.col("_before").isNull(), "inserted").when(
        ~F.col("_before").eqNullSafe(F.col("_now")), "revised"
    )
    return (
        days.withColumn("change", change)
        .where("change is not null")
        .select("location_id", "date", "change", "_now.*")
    )


def merge_landings(flat: DataFrame, days: DataFrame) -> DataFrame:
    """One reading per place and day from flat rows and response days: the latest fetch wins.

    ``flat`` are clean daily rows, ``days`` exploded responses with their ``fetched_at``. Of
    equally late readings a flat row wins, then the larger fetch or payload number, then the
    row that came first in it. No value is filled in from another reading.
    """

    def ranked(rows: DataFrame, source: str, number: str, place: str) -> DataFrame:
        return rows.select(
            "location_id",
            "date",
            F.struct(
                "fetched_at",
                F.lit(source == "flat").alias("flat"),
                F.col(number).alias("number"),
                (-F.col(place).cast("bigint")).alias("place"),
            ).alias("_rank"),
            F.struct(F.lit(source).alias("source"), "fetched_at", *VALUES).alias("_row"),
        )

    both = ranked(flat, "flat", "fetch_seq", "arrival_seq").unionByName(
        ranked(days, "payload", "payload_seq", "position")
    )
    is_flat = F.col("_row.source") == "flat"
    return (
        both.groupBy("location_id", "date")
        .agg(
            F.max_by("_row", "_rank").alias("_row"),
            (F.max(is_flat.cast("int")) + F.max((~is_flat).cast("int"))).alias("n_sources"),
        )
        .select("location_id", "date", "_row.source", "n_sources", "_row.fetched_at", *[f"_row.{c}" for c in VALUES])
    )
