"""The persistent newest-wins history: one row per place and day.

The table is partitioned by year and month of the day. An upsert merges new
clean rows into the months they touch with the same commutative newest-wins
choice the batch computation uses, and replaces only those months. When the
merge would change nothing (a rerun over the same input, a replayed
micro-batch, or a late fetch older than what is stored) nothing is written.
Because the choice is order-free and idempotent, a batch interrupted while its
months were being replaced is repaired by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wxstar import schemas
from wxstar.operators import history as hist
from wxstar.session import materialize
from wxstar.sinks import partitioned

STORED_COLUMNS = [*hist.HISTORY_COLUMNS, "arrival_seq"]
_TYPES = {f.name: f for f in [*schemas.DAILY_RAW.fields[:5], *schemas.PAYLOAD_DAYS.fields]}
HISTORY = T.StructType([_TYPES[c] for c in hist.HISTORY_COLUMNS])
_IDENTITY = ["location_id", "date", "arrival_seq"]


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored history rows (with ``arrival_seq``, year and month), or None before the first upsert."""
    return partitioned.read(spark, path)


def upsert(updates: DataFrame, path: str) -> bool:
    """Merges clean rows into the history at ``path``; returns whether anything changed."""
    spark = updates.sparkSession
    incoming = partitioned.with_month(hist.newest_wins_with_arrival(updates), "date")
    incoming = materialize(incoming, "incoming")
    months = partitioned.touched_months(incoming)
    if not months:
        return False
    current = read_current(spark, path)
    if current is None:
        partitioned.replace_months(
            incoming, path, months, ["location_id", "date"], cut_lineage=False
        )
        return True
    stored = current.where(partitioned.in_months(months)).select(*STORED_COLUMNS)
    merged = partitioned.with_month(
        hist.newest_wins_with_arrival(stored.unionByName(incoming.select(*STORED_COLUMNS))),
        "date",
    )
    # The months change only if some winner is not a stored row.
    new_winner = merged.select(*_IDENTITY).join(stored.select(*_IDENTITY), _IDENTITY, "left_anti")
    if new_winner.limit(1).count() == 0:
        return False
    partitioned.replace_months(merged, path, months, ["location_id", "date"])
    return True


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """The history columns of the stored rows; none before the first upsert."""
    rows = read_current(spark, path)
    return spark.createDataFrame([], HISTORY) if rows is None else rows.select(*hist.HISTORY_COLUMNS)


def months_of(df: DataFrame) -> list[tuple[int, int]]:
    return partitioned.touched_months(partitioned.with_month(df, "date"))


def rows_in_months(spark: SparkSession, path: str, months: list[tuple[int, int]]) -> DataFrame:
    """Stored rows of the given months only (their folders alone are listed and read)."""
    return read_current(spark, path).where(partitioned.in_months(months)).drop("year", "month")

