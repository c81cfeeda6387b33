"""DuckDB SQL stating what the jobs over flat landed daily rows return.

Each constant is a complete statement over the landed tables registered as
views under their names (``daily_raw``, ``payloads``, ``locations``). The
tests run them next to the Spark jobs and compare the results, so the SQL is
an independent, declarative statement of each result rather than a second
copy of the DataFrame code. The shared ``WITH`` fragments below build the
clean rows, the newest-wins history and the star.
"""

from wxstar import schemas
from wxstar.functions.conditions import CONDITION_TEXT

_DAY_OR_MINUTE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2})?'"
_MINUTE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}'"


def _parse_day_or_minute(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, {_DAY_OR_MINUTE}) THEN "
        f"coalesce(try_strptime({text}, '%Y-%m-%dT%H:%M'), try_strptime({text}, '%Y-%m-%d')) END"
    )


def _parse_minute(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, {_MINUTE}) THEN "
        f"try_strptime({text}, '%Y-%m-%dT%H:%M') END"
    )


def _status(ts: str) -> str:
    return (
        f"CASE WHEN {ts} IS NULL THEN 'bad_timestamp' "
        f"WHEN {ts} = date_trunc('day', {ts}) THEN 'ok' ELSE 'not_daily' END"
    )


# Description of weather_code, 'Unknown' for unlisted codes and NULL.
CONDITION_CASE = (
    "CASE weather_code "
    + " ".join(f"WHEN {code} THEN '{text}'" for code, text in CONDITION_TEXT.items())
    + " ELSE 'Unknown' END"
)

# Daylight seconds to hours: (s / 3600 * 100) rounded half to even, then / 100.
DAYLIGHT_HOURS = "round_even(daylight_duration / 3600.0 * 100.0, 0) / 100.0"

# NFC, trimmed, inner white-space runs made one space, lower case.
NAME_KEY = (
    "lower(regexp_replace(regexp_replace(nfc_normalize(location_name), "
    "'^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"
)

_NO_NAN = ", ".join(
    f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in schemas.DOUBLE_MEASURES
)
_CLEAN_COLUMNS = (
    "fetch_seq, location_id, fetched_at, location_name, latitude, longitude, timezone, date, "
    + ", ".join(schemas.MEASURES)
    + ", sunrise, sunset, daylight_duration"
)

# parsed: every landed row with its parsed times and time_status.
# clean: usable rows, one per group of landing copies, earliest arrival kept.
CLEAN_CTES = f"""
parsed AS (
  SELECT *,
    {_parse_day_or_minute('time')} AS time_ts,
    {_parse_minute('sunrise')} AS sunrise_ts,
    {_parse_minute('sunset')} AS sunset_ts
  FROM daily_raw
),
status AS (
  SELECT *, {_status('time_ts')} AS time_status FROM parsed
),
usable AS (
  SELECT * REPLACE ({_NO_NAN}, sunrise_ts AS sunrise, sunset_ts AS sunset),
    CAST(time_ts AS DATE) AS date
  FROM status WHERE time_status = 'ok'
),
clean AS (
  SELECT min(arrival_seq) AS arrival_seq, arg_min(landed_at, arrival_seq) AS landed_at,
    {_CLEAN_COLUMNS}
  FROM usable
  GROUP BY {_CLEAN_COLUMNS}
)"""

# history: one row per (location_id, date), newest fetch wins.
HISTORY_CTES = f"""{CLEAN_CTES},
history AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location_id, date
      ORDER BY fetched_at DESC, fetch_seq DESC, arrival_seq ASC) AS rn
    FROM clean)
  WHERE rn = 1
)"""


def star_ctes(readings: str, seen: str) -> str:
    """The four star tables over CTE ``readings``, first seen in order ``seen``."""
    label = "location_name, latitude, longitude, timezone"
    reading = (
        f"{label}, date, "
        + ", ".join(schemas.MEASURES)
        + ", daylight_duration, sunrise, sunset"
    )
    return f"""
seen AS (SELECT *, {seen} AS _seen FROM {readings}),
date_firsts AS (SELECT date, min(_seen) AS _first FROM seen GROUP BY date),
dim_date AS (
  SELECT row_number() OVER (ORDER BY _first) AS date_id,
    CAST(date AS TIMESTAMP) AS time,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    strftime(date, '%B') AS month_name, strftime(date, '%A') AS day_of_week,
    CAST(weekofyear(date) AS INTEGER) AS week_number, date
  FROM date_firsts
),
location_firsts AS (SELECT {label}, min(_seen) AS _first FROM seen GROUP BY {label}),
dim_location AS (
  SELECT row_number() OVER (ORDER BY _first) AS location_id, {label} FROM location_firsts
),
condition_firsts AS (SELECT weather_code, min(_seen) AS _first FROM seen GROUP BY weather_code),
dim_weather_condition AS (
  SELECT row_number() OVER (ORDER BY _first) AS condition_id, weather_code,
    {CONDITION_CASE} AS condition_description
  FROM condition_firsts
),
readings_first AS (SELECT {reading}, min(_seen) AS _first FROM seen GROUP BY {reading}),
fact_weather AS (
  SELECT row_number() OVER (ORDER BY r._first) AS fact_id, d.date_id, l.location_id,
    c.condition_id, r.temperature_2m_max, r.temperature_2m_min, r.apparent_temperature_max,
    r.apparent_temperature_min, r.precipitation_sum, r.rain_sum, r.wind_speed_10m_max,
    r.wind_gusts_10m_max, r.wind_direction_10m_dominant, r.uv_index_max,
    round_even(r.daylight_duration / 3600.0 * 100.0, 0) / 100.0 AS daylight_hours,
    r.sunrise, r.sunset
  FROM readings_first r
  JOIN dim_date d ON d.date = r.date
  JOIN dim_location l ON l.location_name IS NOT DISTINCT FROM r.location_name
    AND l.latitude IS NOT DISTINCT FROM r.latitude
    AND l.longitude IS NOT DISTINCT FROM r.longitude
    AND l.timezone IS NOT DISTINCT FROM r.timezone
  JOIN dim_weather_condition c ON c.weather_code IS NOT DISTINCT FROM r.weather_code
)"""


STAR_FROM_DAILY_CTES = f"{CLEAN_CTES},{star_ctes('clean', 'arrival_seq')}"

STAR_COUNTS = """
SELECT 'dim_date' AS table_name, count(*) AS n_rows FROM dim_date
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_weather_condition', count(*) FROM dim_weather_condition
UNION ALL SELECT 'fact_weather', count(*) FROM fact_weather"""

PARSE_DAILY_TIMES = f"""
WITH {CLEAN_CTES}
SELECT arrival_seq, time_ts, sunrise_ts, sunset_ts, time_status FROM status"""

DAILY_QUARANTINE = f"""
WITH {CLEAN_CTES}
SELECT DISTINCT arrival_seq, fetch_seq, location_id, time, time_status AS reason
FROM status WHERE time_status <> 'ok'"""

DAILY_CLEAN = f"""
WITH {CLEAN_CTES}
SELECT arrival_seq, fetch_seq, location_id, fetched_at, landed_at, location_name, latitude,
  longitude, timezone, date, {', '.join(schemas.MEASURES)}, sunrise, sunset, daylight_duration
FROM clean"""

ENRICH_DAILY = f"""
WITH {CLEAN_CTES}
SELECT arrival_seq, CAST(date AS TIMESTAMP) AS time,
  CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  strftime(date, '%B') AS month_name, strftime(date, '%A') AS day_of_week,
  CAST(weekofyear(date) AS INTEGER) AS week_number,
  {DAYLIGHT_HOURS} AS daylight_hours, {CONDITION_CASE} AS condition_description
FROM clean"""

DAYLIGHT_HOURS_REPORT = f"""
WITH {CLEAN_CTES}
SELECT arrival_seq, daylight_duration, {DAYLIGHT_HOURS} AS daylight_hours FROM clean"""

ROW_ACCOUNTING = f"""
WITH {CLEAN_CTES}
SELECT
  (SELECT count(*) FROM daily_raw) AS rows_in,
  (SELECT count(*) FROM status WHERE time_status <> 'ok') AS rows_quarantined,
  (SELECT count(*) FROM usable) - (SELECT count(*) FROM clean) AS duplicates_removed,
  (SELECT count(*) FROM clean) AS rows_out"""

TEMPERATURE_RANGE_REPORT = f"""
WITH {CLEAN_CTES}
SELECT location_id, max(temperature_2m_max) AS max_temp, min(temperature_2m_min) AS min_temp,
  coalesce(max(temperature_2m_max) > 60 OR min(temperature_2m_min) < -50, false) AS out_of_range
FROM clean GROUP BY location_id"""

_PROFILE_PARTS = []
for _m in [*schemas.MEASURES, "daylight_duration"]:
    _nan = "0" if _m in schemas.INT_MEASURES else f"count(*) FILTER (WHERE isnan({_m}))"
    _finite = f"CASE WHEN NOT isnan(CAST({_m} AS DOUBLE)) THEN CAST({_m} AS DOUBLE) END"
    _PROFILE_PARTS.append(
        f"SELECT '{_m}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {_m} IS NULL) AS n_null, {_nan} AS n_nan, "
        f"count(*) FILTER (WHERE {_finite} < 0) AS n_negative, "
        f"min({_finite}) AS n_min, max({_finite}) AS n_max FROM daily_raw"
    )
DATA_QUALITY_PROFILE = "\nUNION ALL ".join(_PROFILE_PARTS)

LOCATION_LABEL_VARIANTS = f"""
WITH {CLEAN_CTES},
labels AS (
  SELECT DISTINCT location_id, location_name, latitude, longitude, timezone FROM clean
)
SELECT c.location_id, l.n_labels, count(DISTINCT c.location_name) AS n_names,
  count(*) AS n_rows
FROM clean c
JOIN (SELECT location_id, count(*) AS n_labels FROM labels GROUP BY location_id) l
  USING (location_id)
GROUP BY c.location_id, l.n_labels"""

DAYLIGHT_CONSISTENCY_CHECK = f"""
WITH {CLEAN_CTES},
checked AS (
  SELECT location_id,
    abs(CAST(epoch(sunset) - epoch(sunrise) AS DOUBLE) - daylight_duration) AS d
  FROM clean
  WHERE sunrise IS NOT NULL AND sunset IS NOT NULL AND daylight_duration IS NOT NULL
)
SELECT location_id, count(*) AS n_checked, count(*) FILTER (WHERE d > 3600) AS n_flagged,
  max(d) AS max_abs_diff
FROM checked GROUP BY location_id"""

DIM_DATE_BUILD = f"WITH {STAR_FROM_DAILY_CTES} SELECT * FROM dim_date"
DIM_LOCATION_BUILD = f"WITH {STAR_FROM_DAILY_CTES} SELECT * FROM dim_location"
DIM_CONDITION_BUILD = f"WITH {STAR_FROM_DAILY_CTES} SELECT * FROM dim_weather_condition"
FACT_WEATHER_BUILD = f"WITH {STAR_FROM_DAILY_CTES} SELECT * FROM fact_weather"
STAR_BATCH_FROM_DAILY = f"WITH {STAR_FROM_DAILY_CTES} {STAR_COUNTS}"
STAR_FACT_COUNT = f"WITH {STAR_FROM_DAILY_CTES} SELECT count(*) AS n FROM fact_weather"

STAR_KEY_AUDIT = f"""
WITH {STAR_FROM_DAILY_CTES},
pk AS (
  SELECT 'dim_date' AS table_name, count(*) - count(DISTINCT date_id) AS violations
  FROM dim_date
  UNION ALL SELECT 'dim_location', count(*) - count(DISTINCT location_id) FROM dim_location
  UNION ALL SELECT 'dim_weather_condition', count(*) - count(DISTINCT condition_id)
  FROM dim_weather_condition
  UNION ALL SELECT 'fact_weather', count(*) - count(DISTINCT fact_id) FROM fact_weather
)
SELECT table_name, 'primary_key' AS rule, violations FROM pk
UNION ALL SELECT 'fact_weather', 'fk_date', count(*) FROM fact_weather f
  WHERE f.date_id IS NULL OR f.date_id NOT IN (SELECT date_id FROM dim_date)
UNION ALL SELECT 'fact_weather', 'fk_location', count(*) FROM fact_weather f
  WHERE f.location_id IS NULL OR f.location_id NOT IN (SELECT location_id FROM dim_location)
UNION ALL SELECT 'fact_weather', 'fk_condition', count(*) FROM fact_weather f
  WHERE f.condition_id IS NULL
    OR f.condition_id NOT IN (SELECT condition_id FROM dim_weather_condition)"""

# Average daily rain_sum per (year, month) over the facts joined to dim_date.
RAINFALL_BY_MONTH_OVER_STAR = """
SELECT d.year, d.month, d.month_name, count(*) AS n_obs, avg(f.rain_sum) AS avg_rain
FROM fact_weather f JOIN dim_date d USING (date_id)
GROUP BY d.year, d.month, d.month_name"""

RAINFALL_BY_MONTH = f"WITH {STAR_FROM_DAILY_CTES} {RAINFALL_BY_MONTH_OVER_STAR}"

TEMPERATURE_BY_WEEKDAY = f"""
WITH {STAR_FROM_DAILY_CTES}
SELECT CAST(isodow(d.date) AS INTEGER) AS weekday_number, d.day_of_week, count(*) AS n_obs,
  avg(f.temperature_2m_max) AS avg_temp_max, avg(f.temperature_2m_min) AS avg_temp_min
FROM fact_weather f JOIN dim_date d USING (date_id)
GROUP BY 1, 2"""

ROWS_TO_PAYLOAD_ARRAYS = f"""
WITH {CLEAN_CTES}
SELECT fetch_seq, min(location_id) AS location_id, CAST(count(*) AS INTEGER) AS n_days,
  list(date ORDER BY date, arrival_seq) AS dates,
  list(temperature_2m_max ORDER BY date, arrival_seq) AS temperature_2m_max,
  list(temperature_2m_min ORDER BY date, arrival_seq) AS temperature_2m_min,
  list(precipitation_sum ORDER BY date, arrival_seq) AS precipitation_sum,
  list(rain_sum ORDER BY date, arrival_seq) AS rain_sum,
  list(weather_code ORDER BY date, arrival_seq) AS weather_code
FROM clean GROUP BY fetch_seq"""

_LABEL = "name_key, latitude, longitude, timezone"
_PLACE_ORDER = "PARTITION BY location_id ORDER BY fetched_at, fetch_seq, arrival_seq"

DIM_LOCATION_VERSIONS = f"""
WITH {CLEAN_CTES},
keyed AS (SELECT *, {NAME_KEY} AS name_key FROM clean),
labelled AS (SELECT *, row({_LABEL}) AS label FROM keyed),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR label IS DISTINCT FROM lag(label) OVER w
    THEN 1 ELSE 0 END AS begins
  FROM labelled WINDOW w AS ({_PLACE_ORDER})
),
numbered AS (
  SELECT *, CAST(sum(begins) OVER ({_PLACE_ORDER} ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version
  FROM marked
),
versions AS (
  SELECT location_id, version, {_LABEL}, min(fetched_at) AS valid_from, count(*) AS n_rows
  FROM numbered GROUP BY location_id, version, {_LABEL}
)
SELECT location_id, version, {_LABEL}, valid_from,
  lead(valid_from) OVER (PARTITION BY location_id ORDER BY version) AS valid_to, n_rows
FROM versions"""

_READING = (
    "location_name, latitude, longitude, timezone, date, "
    + ", ".join(schemas.MEASURES)
    + ", daylight_duration, sunrise, sunset"
)


def _first_loaded(name: str, key: str, number: str) -> str:
    """Rows told apart by ``key``, numbered by the load that brought them, then by arrival."""
    return f"""
{name} AS (
  SELECT {key}, row_number() OVER (ORDER BY min((load_year, arrival_seq))) AS {number},
    min(load_year) AS load_year
  FROM loads GROUP BY {key}
)"""


STAR_APPEND_LOAD = f"""
WITH {CLEAN_CTES},
loads AS (
  SELECT *, CAST(year(landed_at AT TIME ZONE 'UTC') AS INTEGER) AS load_year
  FROM usable WHERE landed_at IS NOT NULL
),
{_first_loaded('days', 'date', 'date_id')},
{_first_loaded('labels', 'location_name, latitude, longitude, timezone', 'label_id')},
{_first_loaded('codes', 'weather_code', 'condition_id')},
{_first_loaded('facts', _READING, 'fact_id')}
SELECT f.fact_id, f.load_year, d.date_id, l.label_id AS location_id, c.condition_id,
  f.temperature_2m_max, f.temperature_2m_min, f.rain_sum, {DAYLIGHT_HOURS} AS daylight_hours
FROM facts f
JOIN days d ON d.date = f.date
JOIN codes c ON c.weather_code IS NOT DISTINCT FROM f.weather_code
JOIN labels l ON l.location_name IS NOT DISTINCT FROM f.location_name
  AND l.latitude IS NOT DISTINCT FROM f.latitude
  AND l.longitude IS NOT DISTINCT FROM f.longitude
  AND l.timezone IS NOT DISTINCT FROM f.timezone"""

STAR_REPORTS_PER_LOAD = f"""
WITH {CLEAN_CTES},
landed AS (SELECT *, CAST(year(landed_at AT TIME ZONE 'UTC') AS INTEGER) AS y FROM usable),
loads AS (SELECT DISTINCT CAST(year(landed_at AT TIME ZONE 'UTC') AS INTEGER) AS load_year FROM daily_raw),
known AS (
  SELECT load_year, landed.*, row_number() OVER (
    PARTITION BY load_year, location_id, date ORDER BY fetched_at DESC, fetch_seq DESC, arrival_seq) AS rn
  FROM loads JOIN landed ON y <= load_year
),
lines AS (
  SELECT *, 'month' AS report, year(date) * 100 + month(date) AS period FROM known WHERE rn = 1
  UNION ALL SELECT *, 'weekday', isodow(date) FROM known WHERE rn = 1
)
SELECT load_year, report, CAST(period AS INTEGER) AS period, count(*) AS n_days, avg(rain_sum) AS avg_rain,
  avg(temperature_2m_max) AS avg_temp_max, avg(temperature_2m_min) AS avg_temp_min
FROM lines GROUP BY load_year, report, period"""
