"""DuckDB SQL stating what the jobs over landed API responses return.

See :mod:`wxstar.jobs.daily_sql` for how the tests use these statements.
"""

from wxstar import schemas
from wxstar.jobs.daily_sql import RAINFALL_BY_MONTH_OVER_STAR, STAR_COUNTS, star_ctes

_NAMES = ["time", *schemas.DAILY_VARIABLES]
_NAME_LIST = "[" + ", ".join(f"'{n}'" for n in _NAMES) + "]"
_DAY_OR_MINUTE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2})?'"
_PARSE = (
    f"CASE WHEN regexp_full_match(t, {_DAY_OR_MINUTE}) THEN "
    "coalesce(try_strptime(t, '%Y-%m-%dT%H:%M'), try_strptime(t, '%Y-%m-%d')) END"
)
_LENGTHS_EQUAL = " AND ".join(
    f"json_array_length(body, '$.daily.{n}') = json_array_length(body, '$.daily.time')"
    for n in schemas.DAILY_VARIABLES
)

# classified: every payload with its first failing check (NULL = accepted).
CLASSIFIED_CTES = f"""
times AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                  AND json_type(body, '$.daily') = 'OBJECT'
                 THEN json_extract_string(body, '$.daily.time[*]') END AS time_list
  FROM payloads
),
classified AS (
  SELECT * EXCLUDE (time_list),
    CASE
      WHEN status_code IS NULL THEN
        CASE WHEN split_part(error, ':', 1) = 'ConnectionError' THEN 'connection_error'
             WHEN ends_with(split_part(error, ':', 1), 'Timeout') THEN 'timeout'
             ELSE 'fetch_error' END
      WHEN status_code <> 200 THEN 'http_status'
      WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
        THEN 'malformed_json'
      WHEN NOT json_exists(body, '$.daily') THEN 'missing_daily'
      WHEN json_type(body, '$.daily') <> 'OBJECT'
        OR NOT list_has_all(json_keys(body, '$.daily'), {_NAME_LIST}) THEN 'missing_columns'
      WHEN NOT ({_LENGTHS_EQUAL}) THEN 'ragged_arrays'
      WHEN list_bool_or(list_transform(time_list, lambda t: ({_PARSE}) IS NULL)) THEN 'bad_timestamp'
      WHEN list_bool_or(list_transform(time_list,
             lambda t: ({_PARSE}) <> date_trunc('day', {_PARSE}))) THEN 'not_daily'
    END AS reject_reason
  FROM times
)"""


def _element(name: str) -> str:
    return f"json_extract_string(body, '$.daily.{name}[' || (pos - 1) || ']')"


def _measure(name: str) -> str:
    value = f"TRY_CAST({_element(name)} AS DOUBLE)"
    if name in schemas.INT_MEASURES:
        return f"CAST({value} AS INTEGER) AS {name}"
    return f"{value} AS {name}"


_MINUTE_PARSE = (
    "CASE WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({e}, '%Y-%m-%dT%H:%M') END"
)

# days: one row per accepted payload and array position.
DAYS_CTES = f"""{CLASSIFIED_CTES},
positions AS (
  SELECT *, unnest(generate_series(1, CAST(json_array_length(body, '$.daily.time') AS BIGINT)))
    AS pos
  FROM classified WHERE reject_reason IS NULL
),
days AS (
  SELECT payload_seq, CAST(pos - 1 AS INTEGER) AS position, location_id, location_name,
    latitude, longitude, timezone,
    CAST(try_strptime(left({_element('time')}, 10), '%Y-%m-%d') AS DATE) AS date,
    {", ".join(_measure(n) for n in schemas.MEASURES)},
    {_MINUTE_PARSE.format(e=_element('sunrise'))} AS sunrise,
    {_MINUTE_PARSE.format(e=_element('sunset'))} AS sunset,
    {_measure('daylight_duration')}
  FROM positions
)"""

CLASSIFY_PAYLOADS = f"WITH {CLASSIFIED_CTES} SELECT payload_seq, reject_reason FROM classified"

EXPLODE_PAYLOAD_DAYS = f"WITH {DAYS_CTES} SELECT * FROM days"

PAYLOAD_REQUIRED_COLUMNS = """
SELECT payload_seq,
  list_filter(['time', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum',
               'wind_speed_10m_max'],
              lambda n: NOT list_contains(json_keys(body, '$.daily'), n)) AS missing
FROM payloads
WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.daily') = 'OBJECT'"""

STAR_FROM_PAYLOADS_CTES = f"{DAYS_CTES},{star_ctes('days', '(payload_seq, position)')}"

STAR_BATCH_FROM_PAYLOADS = f"WITH {STAR_FROM_PAYLOADS_CTES} {STAR_COUNTS}"

RAINFALL_BY_MONTH_PAYLOADS = f"WITH {STAR_FROM_PAYLOADS_CTES} {RAINFALL_BY_MONTH_OVER_STAR}"

PAYLOAD_REJECT_SUMMARY = f"""
WITH {CLASSIFIED_CTES}
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day,
  coalesce(reject_reason, 'accepted') AS outcome,
  count(*) AS n_payloads, count(DISTINCT location_id) AS n_locations
FROM classified GROUP BY 1, 2"""

PAYLOAD_RELANDED_COPIES = """
WITH grouped AS (
  SELECT payload_seq, landed_at,
    min(payload_seq) OVER w AS first_payload_seq,
    arg_min(landed_at, payload_seq) OVER w AS first_landed
  FROM payloads
  WINDOW w AS (PARTITION BY location_id, fetched_at, status_code, body, error)
)
SELECT payload_seq, first_payload_seq,
  CAST(trunc((epoch_us(landed_at) - epoch_us(first_landed)) / 1000000.0) AS BIGINT)
    AS delay_seconds
FROM grouped WHERE payload_seq <> first_payload_seq"""

PAYLOAD_WINDOW_COVERAGE = f"""
WITH {DAYS_CTES},
per_payload AS (
  SELECT payload_seq, min(date) AS first_date, max(date) AS last_date,
    CAST(count(*) AS INTEGER) AS n_days, count(DISTINCT date) AS n_distinct
  FROM days GROUP BY payload_seq
)
SELECT d.payload_seq, d.first_date, d.last_date, d.n_days, p.past_days + 7 AS expected_days,
  coalesce(d.n_days = p.past_days + 7 AND d.n_distinct = p.past_days + 7
    AND d.last_date = CAST(timezone('UTC', p.fetched_at) AS DATE) + 6
    AND d.last_date - d.first_date + 1 = p.past_days + 7, false) AS complete
FROM per_payload d JOIN payloads p USING (payload_seq)"""

PAYLOAD_GRID_OFFSET = f"""
WITH {CLASSIFIED_CTES},
points AS (
  SELECT payload_seq, location_id, latitude AS lat1, longitude AS lon1,
    TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) AS lat2,
    TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) AS lon2
  FROM classified WHERE reject_reason IS NULL
),
km AS (
  SELECT payload_seq, location_id,
    2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
      pow(sin(radians(lat2 - lat1) / 2), 2)
      + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))))
      AS offset_km
  FROM points
  WHERE lat1 IS NOT NULL AND lon1 IS NOT NULL AND lat2 IS NOT NULL AND lon2 IS NOT NULL
)
SELECT payload_seq, location_id, offset_km, offset_km > 25 AS wrong_place FROM km"""

STAR_REFRESH_INCREMENTAL = f"""
WITH {CLASSIFIED_CTES},
ranked AS (
  SELECT location_id, payload_seq, fetched_at,
    CAST(json_array_length(body, '$.daily.time') AS INTEGER) AS n_days,
    row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, payload_seq DESC)
      AS rn
  FROM classified WHERE reject_reason IS NULL
)
SELECT location_id, payload_seq, fetched_at, n_days FROM ranked WHERE rn = 1"""

PAYLOAD_STREAM_INGEST = f"""
WITH {CLASSIFIED_CTES}
SELECT payload_seq, location_id, landed_at, reject_reason FROM classified"""

STREAM_FETCH_OUTCOMES_HOURLY = f"""
WITH {CLASSIFIED_CTES}
SELECT date_trunc('hour', landed_at) AS window_start,
  coalesce(reject_reason, 'accepted') AS outcome, count(*) AS n_payloads
FROM classified GROUP BY 1, 2"""
