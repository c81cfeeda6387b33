"""DuckDB SQL stating the final result of the streaming jobs over a whole landing.

A streaming job processed to the end of its input must equal the batch result
over the same rows, whatever the micro-batch boundaries; these statements are
those batch results. See :mod:`wxstar.jobs.daily_sql` for how the tests use them.
"""

from wxstar.jobs.daily_sql import CLEAN_CTES, HISTORY_CTES
from wxstar.jobs.payloads_sql import PAYLOAD_STREAM_INGEST, STREAM_FETCH_OUTCOMES_HOURLY

DAILY_STREAM_APPEND = f"""
WITH {CLEAN_CTES}
SELECT arrival_seq, fetch_seq, location_id, date, fetched_at FROM clean"""

STREAM_HISTORY_UPSERT = f"""
WITH {HISTORY_CTES}
SELECT location_id, date, fetch_seq, fetched_at, temperature_2m_max, temperature_2m_min,
  rain_sum, weather_code
FROM history"""

STREAM_WEEKLY_RAINFALL = f"""
WITH {HISTORY_CTES}
SELECT location_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n_days,
  CAST(sum(CAST(rain_sum AS DECIMAL(38, 6))) AS DOUBLE) AS total_rain
FROM history GROUP BY 1, 2"""

__all__ = [
    "DAILY_STREAM_APPEND",
    "PAYLOAD_STREAM_INGEST",
    "STREAM_FETCH_OUTCOMES_HOURLY",
    "STREAM_HISTORY_UPSERT",
    "STREAM_WEEKLY_RAINFALL",
]
