"""The newest-wins daily history: one row per place and day.

Among all clean readings of a place-day the row with the latest ``fetched_at``
wins, then the larger ``fetch_seq``, then the smaller ``arrival_seq``. The
choice is a ``max_by`` aggregate, which is commutative and associative: it
runs partially on the map side, gives the same answer for any split of the
input into batches or any landing order, and merging the same rows twice
changes nothing. The group of one place-day is bounded by the number of
fetches covering that day, so even a place holding a large share of all rows
spreads over as many groups as it has days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar import schemas

HISTORY_COLUMNS = [
    "location_id",
    "date",
    "fetch_seq",
    "fetched_at",
    *schemas.MEASURES,
    "daylight_duration",
    "sunrise",
    "sunset",
]
# The ordering of the newest-wins choice.
_RANK = ["fetched_at", "fetch_seq", "_neg_arrival"]


def newest_wins(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (location_id, date): the newest reading.

    ``clean`` needs ``arrival_seq``; rows that lack it (already chosen history
    rows) may carry it as NULL only if every competitor differs in fetched_at
    or fetch_seq.
    """
    columns = columns or HISTORY_COLUMNS
    payload = [c for c in columns if c not in ("location_id", "date")]
    ranked = clean.withColumn("_neg_arrival", -F.col("arrival_seq"))
    rank = F.struct(*[F.col(c) for c in _RANK])
    chosen = ranked.groupBy("location_id", "date").agg(
        F.max_by(F.struct(*payload), rank).alias("_row")
    )
    return chosen.select("location_id", "date", *[F.col(f"_row.{c}").alias(c) for c in payload])


def newest_wins_with_arrival(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """As :func:`newest_wins`, keeping ``arrival_seq`` so results can be merged again."""
    columns = columns or HISTORY_COLUMNS
    return newest_wins(clean, [*columns, "arrival_seq"])


def as_of(clean: DataFrame, moment: dt.datetime) -> DataFrame:
    """The history as it stood at ``moment``: only rows landed by then take part."""
    landed = clean.where(F.col("landed_at") <= F.lit(moment))
    return newest_wins(
        landed,
        ["location_id", "date", "fetch_seq", "fetched_at", "temperature_2m_max", "rain_sum"],
    )
