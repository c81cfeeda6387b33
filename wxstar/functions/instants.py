"""Zone-independent arithmetic on UTC instants (TIMESTAMP columns).

``to_date`` and ``date_format`` on a TIMESTAMP use the session zone; these
helpers work on epoch microseconds instead, so the UTC day of an instant is
the same whatever zone the session runs in.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def utc_midnight_after(day: Column) -> Column:
    """The instant that ends ``day`` in UTC (midnight of the next day), as a TIMESTAMP."""
    return F.timestamp_seconds((F.unix_date(day) + F.lit(1)) * F.lit(86_400))
