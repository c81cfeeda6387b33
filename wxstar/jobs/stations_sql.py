"""DuckDB SQL stating what the jobs over station observations return."""

from wxstar.jobs.daily_sql import CLEAN_CTES, DIM_LOCATION_VERSIONS

STATION_REPORTS_LABELLED = f"""
WITH versions AS ({DIM_LOCATION_VERSIONS})
SELECT r.report_seq, r.location_id, r.observed_on, r.reported_at,
  v.version, v.name_key, v.latitude, v.longitude, v.timezone
FROM station_reports r LEFT JOIN versions v
  ON v.location_id = r.location_id AND v.valid_from <= r.reported_at
  AND (v.valid_to IS NULL OR r.reported_at < v.valid_to)"""

STREAM_FORECAST_ERRORS = f"""
WITH {CLEAN_CTES},
forecasts AS (
  SELECT *, CAST(date - CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lead
  FROM clean WHERE temperature_2m_max IS NOT NULL
)
SELECT f.arrival_seq, r.report_seq, f.location_id, f.date, f.lead,
  f.temperature_2m_max - r.temperature_max AS error
FROM forecasts f JOIN station_reports r ON r.location_id = f.location_id AND r.observed_on = f.date
  AND r.reported_at BETWEEN f.landed_at - INTERVAL 60 DAY AND f.landed_at + INTERVAL 60 DAY
WHERE f.lead BETWEEN 0 AND 6 AND NOT isnan(r.temperature_max)"""

STREAM_OUTAGE_ALARMS = """
WITH signs AS (
  SELECT location_id, reported_at, lead(reported_at) OVER (PARTITION BY location_id ORDER BY reported_at) AS next,
    max(reported_at) OVER () AS latest
  FROM station_reports
)
SELECT location_id, reported_at AS last_report_at, reported_at + INTERVAL 72 HOUR AS alarm_at, next AS resumed_at
FROM signs WHERE coalesce(next, latest) - reported_at > INTERVAL 72 HOUR"""
