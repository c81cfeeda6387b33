"""Calendar attributes of a day and the daylight conversion.

Month and weekday names use ``date_format``, whose names are the full English
ones whatever the JVM locale; ``monthname``/``dayname`` would give `Jun`/`Wed`.
The week is the ISO 8601 week (2024-12-30 is week 1) next to the calendar
year, so ``(year, week_number)`` does not identify a week.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(date: Column) -> Column:
    return date.cast("timestamp_ntz")


def calendar_columns(date: Column) -> dict[str, Column]:
    return {
        "time": midnight(date),
        "year": F.year(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "day_of_week": F.date_format(date, "EEEE"),
        "week_number": F.weekofyear(date),
    }


def iso_weekday(date: Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return F.weekday(date) + 1


def daylight_hours(seconds: Column) -> Column:
    """Seconds to hours with two decimals, halves to even, as (s / 3600 * 100) rounded / 100.

    ``round(x, 2)`` and ``bround(x, 2)`` round the decimal value and differ on
    inputs such as 43650 s (12.12 here) and 36270 s (10.07 here).
    """
    return F.rint(seconds / F.lit(3600.0) * F.lit(100.0)) / F.lit(100.0)


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))
