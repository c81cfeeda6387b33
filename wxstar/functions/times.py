"""Parsing of the zone-less ISO text the forecast API sends.

Values are wall-clock readings: they are parsed straight into
``TIMESTAMP_NTZ`` so no session zone or daylight-saving shift ever applies.
A strict shape check runs first because Spark's cast accepts many looser
forms (``2024-1-5``, ``2024``); the cast then rejects impossible days and
clocks (``2023-02-29``, ``T24:00``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# `YYYY-MM-DD`, optionally followed by `THH:MM`.
DAY_OR_MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2})?\z"
# `YYYY-MM-DDTHH:MM` only (sunrise and sunset).
MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"

OK = "ok"
NOT_DAILY = "not_daily"
BAD_TIMESTAMP = "bad_timestamp"


def parse_wall_clock(text: Column, shape: str = DAY_OR_MINUTE) -> Column:
    """ISO text to TIMESTAMP_NTZ; NULL when the text is NULL, misshapen or impossible."""
    return F.when(text.rlike(shape), text.try_cast("timestamp_ntz"))


def is_midnight(ts: Column) -> Column:
    return (F.hour(ts) == 0) & (F.minute(ts) == 0) & (F.second(ts) == 0)


def time_status(ts: Column) -> Column:
    """'ok' for a midnight, 'not_daily' for another clock, 'bad_timestamp' for NULL."""
    return (
        F.when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(is_midnight(ts), F.lit(OK))
        .otherwise(F.lit(NOT_DAILY))
    )
