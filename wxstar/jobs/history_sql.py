"""DuckDB SQL stating what the jobs over the newest-wins daily history return.

Built on the shared fragments of :mod:`wxstar.jobs.daily_sql`; see there for
how the tests use these statements.
"""

from wxstar import schemas
from wxstar.functions.statistics import ERF_T, ERF_TERMS
from wxstar.jobs.daily_sql import CLEAN_CTES, CONDITION_CASE, HISTORY_CTES
from wxstar.jobs.payloads_sql import DAYS_CTES

_YM = "CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month"
_HISTORY_COLUMNS = """location_id, date, fetch_seq, fetched_at, temperature_2m_max,
  temperature_2m_min, apparent_temperature_max, apparent_temperature_min, wind_speed_10m_max,
  uv_index_max, rain_sum, weather_code, precipitation_sum, wind_gusts_10m_max,
  wind_direction_10m_dominant, daylight_duration, sunrise, sunset"""

HISTORY_UPSERT_MERGE = f"WITH {HISTORY_CTES} SELECT {_HISTORY_COLUMNS} FROM history"

HISTORY_AS_OF = f"""
WITH {CLEAN_CTES},
landed AS (SELECT * FROM clean WHERE landed_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
chosen AS (
  SELECT *, row_number() OVER (
    PARTITION BY location_id, date
    ORDER BY fetched_at DESC, fetch_seq DESC, arrival_seq ASC) AS rn
  FROM landed
)
SELECT location_id, date, fetch_seq, fetched_at, temperature_2m_max, rain_sum
FROM chosen WHERE rn = 1"""

PARTITIONED_HISTORY_EXPORT = f"""
WITH {HISTORY_CTES}
SELECT {_YM}, count(*) AS n_rows FROM history GROUP BY 1, 2"""

RAINFALL_BY_LOCATION_MONTH_CTES = f"""{HISTORY_CTES},
monthly_rain AS (
  SELECT location_id, {_YM}, count(*) AS n_days,
    count(*) FILTER (WHERE rain_sum > 0) AS rain_days,
    CAST(sum(CAST(rain_sum AS DECIMAL(38, 6))) AS DOUBLE) AS total_rain,
    avg(rain_sum) AS avg_rain
  FROM history GROUP BY 1, 2, 3
)"""

RAINFALL_BY_LOCATION_MONTH = f"WITH {RAINFALL_BY_LOCATION_MONTH_CTES} SELECT * FROM monthly_rain"

MONTHLY_CLIMATE_SUMMARY = f"""
WITH {HISTORY_CTES},
h AS (SELECT *, CASE WHEN precipitation_sum >= 0 THEN precipitation_sum END AS precip
      FROM history)
SELECT location_id, {_YM}, count(*) AS n_days,
  avg(temperature_2m_max) AS avg_temp_max, avg(temperature_2m_min) AS avg_temp_min,
  max(temperature_2m_max) AS max_temp, min(temperature_2m_min) AS min_temp,
  sum(precip) AS total_precipitation, count(*) FILTER (WHERE precip >= 1.0) AS wet_days
FROM h GROUP BY 1, 2, 3"""

CONDITION_FREQUENCY_BY_MONTH = f"""
WITH {HISTORY_CTES},
counts AS (
  SELECT {_YM}, {CONDITION_CASE} AS condition_description, count(*) AS n_days
  FROM history GROUP BY 1, 2, 3
)
SELECT *, n_days / sum(n_days) OVER (PARTITION BY year, month) AS share FROM counts"""

RAINFALL_ROLLUP = f"""
WITH {HISTORY_CTES},
h AS (SELECT {_YM}, CAST(rain_sum AS DECIMAL(38, 6)) AS rain FROM history)
SELECT year, month, 0 AS level, count(*) AS n_days, CAST(sum(rain) AS DOUBLE) AS total_rain
FROM h GROUP BY year, month
UNION ALL
SELECT year, NULL, 1, count(*), CAST(sum(rain) AS DOUBLE) FROM h GROUP BY year
UNION ALL
SELECT NULL, NULL, 2, count(*), CAST(sum(rain) AS DOUBLE) FROM h"""

MONTHLY_RAIN_PIVOT = f"""
WITH {HISTORY_CTES}
SELECT location_id, CAST(year(date) AS INTEGER) AS year,
  {", ".join(
    f"CAST(sum(CAST(rain_sum AS DECIMAL(38, 6))) FILTER (WHERE month(date) = {m}) AS DOUBLE)"
    f" AS m{m:02d}"
    for m in range(1, 13)
  )}
FROM history GROUP BY 1, 2"""

MEASURES_LONG = f"""
WITH {HISTORY_CTES},
h AS (
  SELECT location_id, date, temperature_2m_max, temperature_2m_min, apparent_temperature_max,
    apparent_temperature_min, wind_speed_10m_max, uv_index_max, rain_sum, precipitation_sum,
    wind_gusts_10m_max, daylight_duration
  FROM history
)
SELECT location_id, date, measure, value
FROM (UNPIVOT h ON COLUMNS(* EXCLUDE (location_id, date)) INTO NAME measure VALUE value)"""

WETTEST_LOCATIONS_TOP10 = f"""
WITH {RAINFALL_BY_LOCATION_MONTH_CTES},
ranked AS (
  SELECT year, month,
    CAST(rank() OVER (PARTITION BY year, month ORDER BY total_rain DESC) AS INTEGER) AS rank,
    location_id, total_rain
  FROM monthly_rain WHERE total_rain IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10"""

HOTTEST_DAYS_TOP5 = f"""
WITH {HISTORY_CTES},
ranked AS (
  SELECT location_id, date, temperature_2m_max,
    CAST(rank() OVER (PARTITION BY location_id ORDER BY temperature_2m_max DESC) AS INTEGER)
      AS rank
  FROM history WHERE temperature_2m_max IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5"""


YEARLY_EXTREMES_PER_LOCATION = f"""
WITH {HISTORY_CTES}
SELECT location_id, CAST(year(date) AS INTEGER) AS year,
  max(temperature_2m_max) AS max_temp,
  (list(date ORDER BY temperature_2m_max DESC, date ASC)
     FILTER (WHERE temperature_2m_max IS NOT NULL))[1] AS max_temp_date,
  min(temperature_2m_min) AS min_temp,
  (list(date ORDER BY temperature_2m_min ASC, date ASC)
     FILTER (WHERE temperature_2m_min IS NOT NULL))[1] AS min_temp_date,
  max(wind_gusts_10m_max) AS max_gust,
  (list(date ORDER BY wind_gusts_10m_max DESC, date ASC)
     FILTER (WHERE wind_gusts_10m_max IS NOT NULL))[1] AS max_gust_date
FROM history GROUP BY 1, 2"""

WIND_DIRECTION_ROSE = f"""
WITH {HISTORY_CTES},
h AS (
  SELECT location_id, wind_speed_10m_max,
    CAST(((CAST(floor((wind_direction_10m_dominant + 11.25) / 22.5) AS BIGINT) % 16) + 16) % 16
      AS INTEGER) AS sector
  FROM history WHERE wind_direction_10m_dominant IS NOT NULL
)
SELECT location_id, sector, count(*) AS n_days, avg(wind_speed_10m_max) AS mean_speed
FROM h GROUP BY 1, 2"""

DEGREE_DAYS_MONTHLY = f"""
WITH {HISTORY_CTES},
h AS (
  SELECT location_id, date, (temperature_2m_max + temperature_2m_min) / 2 AS tmean
  FROM history WHERE temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL
)
SELECT location_id, {_YM}, count(*) AS n_days,
  sum(greatest(0.0, 18.0 - tmean)) AS hdd, sum(greatest(0.0, tmean - 18.0)) AS cdd
FROM h GROUP BY 1, 2, 3"""

CONDITION_TEMPERATURE_CUBE = f"""
WITH {HISTORY_CTES},
h AS (
  SELECT CAST(year(date) AS INTEGER) AS year, {CONDITION_CASE} AS condition_description,
    temperature_2m_max
  FROM history
)
SELECT year, condition_description,
  CAST(grouping(year, condition_description) AS INTEGER) AS level,
  count(*) AS n_days, avg(temperature_2m_max) AS avg_tmax
FROM h GROUP BY CUBE (year, condition_description)"""

LOCATION_FACT_COVERAGE = f"""
WITH {HISTORY_CTES},
per_place AS (
  SELECT location_id, count(*) AS n, min(date) AS first_date, max(date) AS last_date
  FROM history GROUP BY location_id
)
SELECT coalesce(l.location_id, p.location_id) AS location_id,
  l.location_id IS NOT NULL AS in_config,
  coalesce(p.n, 0) AS n_days, p.first_date, p.last_date,
  p.n / (p.last_date - p.first_date + 1) AS coverage
FROM locations l FULL OUTER JOIN per_place p ON l.location_id = p.location_id"""

TEMPERATURE_ANOMALY = f"""
WITH {HISTORY_CTES},
v AS (SELECT location_id, date, month(date) AS m, temperature_2m_max AS t
      FROM history WHERE temperature_2m_max IS NOT NULL),
normals AS (
  SELECT location_id, m, avg(t) AS normal, stddev_samp(t) AS sd, count(*) AS k
  FROM v GROUP BY 1, 2
)
SELECT v.location_id, v.date, n.normal, v.t - n.normal AS anomaly,
  CASE WHEN n.k >= 2 AND n.sd <> 0 THEN (v.t - n.normal) / n.sd END AS z
FROM v JOIN normals n USING (location_id, m)"""

ROLLING_7DAY_PRECIPITATION = f"""
WITH {HISTORY_CTES},
h AS (SELECT location_id, date,
        CASE WHEN precipitation_sum >= 0 THEN precipitation_sum END AS p FROM history)
SELECT a.location_id, a.date, sum(b.p) AS precip_7d, CAST(count(*) AS INTEGER) AS n_days_7d
FROM h a JOIN h b
  ON a.location_id = b.location_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.location_id, a.date"""

DAY_OVER_DAY_TEMPERATURE_CHANGE = f"""
WITH {HISTORY_CTES},
h AS (
  SELECT location_id, date, temperature_2m_max AS t,
    lag(date) OVER (PARTITION BY location_id ORDER BY date) AS prev_date,
    lag(temperature_2m_max) OVER (PARTITION BY location_id ORDER BY date) AS prev_t
  FROM history
)
SELECT location_id, date, prev_date,
  CASE WHEN prev_date = date - 1 THEN t - prev_t END AS delta_tmax
FROM h"""


def _runs_of(condition: str) -> str:
    return f"""
days AS (SELECT location_id, date, temperature_2m_max FROM history WHERE {condition}),
tagged AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER)
    AS grp
  FROM days
),
runs AS (
  SELECT location_id, min(date) AS start_date, max(date) AS end_date,
    CAST(count(*) AS INTEGER) AS n_days, max(temperature_2m_max) AS peak_temp
  FROM tagged GROUP BY location_id, grp
)"""


DRY_SPELL_LONGEST = f"""
WITH {HISTORY_CTES}, {_runs_of('rain_sum = 0')},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY n_days DESC, start_date)
    AS rn
  FROM runs
)
SELECT location_id, start_date, end_date, n_days FROM ranked WHERE rn = 1"""

HEAT_WAVE_RUNS = f"""
WITH {HISTORY_CTES}, {_runs_of('temperature_2m_max >= 35.0')}
SELECT location_id, start_date, end_date, n_days, peak_temp FROM runs WHERE n_days >= 3"""

RAIN_EVENT_SESSIONS = f"""
WITH {HISTORY_CTES},
rainy AS (
  SELECT location_id, date, rain_sum,
    date - lag(date) OVER (PARTITION BY location_id ORDER BY date) AS gap
  FROM history WHERE rain_sum > 0
),
numbered AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 2 THEN 1 ELSE 0 END)
    OVER (PARTITION BY location_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS event
  FROM rainy
)
SELECT location_id, min(date) AS start_date, max(date) AS end_date,
  CAST(count(*) AS INTEGER) AS n_rain_days, sum(rain_sum) AS total_rain
FROM numbered GROUP BY location_id, event"""

_GAPS_CTES = f"""{HISTORY_CTES},
pairs AS (
  SELECT location_id, date AS before, temperature_2m_max AS a,
    lead(date) OVER (PARTITION BY location_id ORDER BY date) AS after,
    lead(temperature_2m_max) OVER (PARTITION BY location_id ORDER BY date) AS b
  FROM history
),
gaps AS (
  SELECT location_id, before + 1 AS gap_start, after - 1 AS gap_end,
    CAST(after - before - 1 AS INTEGER) AS n_missing, before, a, b
  FROM pairs WHERE after - before > 1
)"""

MISSING_DAY_GAPS = f"""
WITH {_GAPS_CTES}
SELECT location_id, gap_start, gap_end, n_missing FROM gaps"""

GAP_FILL_INTERPOLATION = f"""
WITH {_GAPS_CTES},
days AS (
  SELECT g.*, CAST(d.d AS DATE) AS date
  FROM gaps g, unnest(generate_series(CAST(g.gap_start AS TIMESTAMP),
                                      CAST(g.gap_end AS TIMESTAMP), INTERVAL 1 DAY)) d(d)
  WHERE g.n_missing <= 3 AND g.a IS NOT NULL AND g.b IS NOT NULL
)
SELECT location_id, date, a + (b - a) * (date - before) / (n_missing + 1) AS temperature_2m_max
FROM days"""

RECORD_HIGH_DAYS = f"""
WITH {HISTORY_CTES},
v AS (
  SELECT location_id, date, temperature_2m_max,
    max(temperature_2m_max) OVER (PARTITION BY location_id ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
  FROM history WHERE temperature_2m_max IS NOT NULL
)
SELECT * FROM v WHERE previous_record IS NULL OR temperature_2m_max > previous_record"""

FORECAST_REVISION_SPREAD = f"""
WITH {CLEAN_CTES}
SELECT location_id, date, count(DISTINCT fetch_seq) AS n_fetches,
  (list(temperature_2m_max ORDER BY fetched_at, fetch_seq, arrival_seq))[1] AS first_tmax,
  (list(temperature_2m_max ORDER BY fetched_at DESC, fetch_seq DESC, arrival_seq))[1]
    AS last_tmax,
  min(temperature_2m_max) AS min_tmax, max(temperature_2m_max) AS max_tmax,
  max(temperature_2m_max) - min(temperature_2m_max) AS spread
FROM clean GROUP BY location_id, date"""

_PAIRS_CTES = f"""{CLEAN_CTES},
leads AS (
  SELECT *, CAST(date - CAST(timezone('UTC', fetched_at) AS DATE) AS INTEGER) AS lead
  FROM clean
),
observed AS (
  SELECT location_id, date,
    (list(temperature_2m_max ORDER BY fetched_at DESC, fetch_seq DESC, arrival_seq))[1] AS obs
  FROM leads WHERE lead <= -1 GROUP BY location_id, date
),
pairs AS (
  SELECT f.location_id, f.date, f.lead, f.temperature_2m_max AS forecast, o.obs
  FROM leads f JOIN observed o USING (location_id, date)
  WHERE f.lead BETWEEN 0 AND 6 AND f.temperature_2m_max IS NOT NULL AND o.obs IS NOT NULL
)"""

FORECAST_SKILL_BY_LEAD = f"""
WITH {_PAIRS_CTES}
SELECT lead, count(*) AS n_pairs, avg(abs(forecast - obs)) AS mae, avg(forecast - obs) AS bias
FROM pairs GROUP BY lead"""

FORECAST_BIAS_CORRECTION = f"""
WITH {_PAIRS_CTES},
bias AS (
  SELECT location_id, lead, avg(forecast - obs) AS b
  FROM pairs WHERE date < DATE '2025-01-01' GROUP BY 1, 2
)
SELECT p.lead, count(*) AS n_test, avg(abs(p.forecast - p.obs)) AS mae_raw,
  avg(abs(p.forecast - b.b - p.obs)) AS mae_corrected
FROM pairs p JOIN bias b USING (location_id, lead)
WHERE p.date >= DATE '2025-01-01'
GROUP BY p.lead"""

LATE_FETCH_REPORT = """
WITH fetches AS (
  SELECT location_id, fetch_seq,
    CAST(trunc((epoch_us(min(landed_at)) - epoch_us(min(fetched_at))) / 1000000.0) AS BIGINT)
      AS delay
  FROM daily_raw GROUP BY location_id, fetch_seq
)
SELECT location_id, count(*) AS n_fetches, count(*) FILTER (WHERE delay > 3600) AS n_late,
  max(delay) AS max_delay_seconds
FROM fetches GROUP BY location_id"""

FROST_DAYS_MONTHLY = f"""
WITH {HISTORY_CTES}
SELECT location_id, {_YM}, count(*) AS n_days,
  count(*) FILTER (WHERE temperature_2m_min < 0) AS frost_days,
  count(*) FILTER (WHERE temperature_2m_max < 0) AS ice_days,
  min(temperature_2m_min) AS min_temp
FROM history WHERE temperature_2m_min IS NOT NULL
GROUP BY 1, 2, 3"""

GROWING_DEGREE_DAYS_YEARLY = f"""
WITH {HISTORY_CTES}
SELECT location_id, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
  CAST(sum(CAST(greatest(0.0, (temperature_2m_max + temperature_2m_min) / 2 - 10.0)
               AS DECIMAL(38, 6))) AS DOUBLE) AS gdd
FROM history WHERE temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL
GROUP BY 1, 2"""

UV_EXTREME_DAYS = f"""
WITH {HISTORY_CTES}
SELECT location_id, {_YM}, count(*) AS n_days,
  count(*) FILTER (WHERE uv_index_max >= 8.0) AS extreme_days, max(uv_index_max) AS max_uv
FROM history WHERE uv_index_max IS NOT NULL
GROUP BY 1, 2, 3"""

FORECAST_VERIFICATION = f"""
WITH {CLEAN_CTES},
observed AS (
  SELECT location_id, observed_on AS date,
    CASE WHEN NOT isnan(temperature_max) THEN temperature_max END AS t,
    CASE WHEN NOT isnan(precipitation) AND precipitation >= 0 THEN precipitation END AS p
  FROM station_reports WHERE observed_on IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY location_id, observed_on ORDER BY reported_at DESC, report_seq DESC) = 1
),
pairs AS (
  SELECT date_diff('day', CAST(c.fetched_at AT TIME ZONE 'UTC' AS DATE), c.date) AS lead,
    c.temperature_2m_max - o.t AS e,
    CASE WHEN c.precipitation_sum >= 0 THEN c.precipitation_sum >= 1 END AS told, o.p >= 1 AS wet
  FROM clean c JOIN observed o USING (location_id, date)
)
SELECT CAST(lead AS INTEGER) AS lead, count(e) AS n_temp, avg(abs(e)) AS mae, avg(e) AS bias,
  count(*) FILTER (told AND wet) AS hits, count(*) FILTER (NOT told AND wet) AS misses,
  count(*) FILTER (told AND NOT wet) AS false_alarms, count(*) FILTER (NOT told AND NOT wet) AS correct_dry
FROM pairs WHERE lead BETWEEN 0 AND 6 GROUP BY lead
"""

_VALUES = ", ".join([*schemas.MEASURES, "daylight_duration", "sunrise", "sunset"])


def _history_at(moment: str) -> str:
    return f"""(
  SELECT location_id, date, row({_VALUES}) AS packed, {_VALUES} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location_id, date
      ORDER BY fetched_at DESC, fetch_seq DESC, arrival_seq ASC) AS rn
    FROM clean WHERE landed_at <= TIMESTAMPTZ '{moment}')
  WHERE rn = 1)"""


HISTORY_CHANGE_FEED = f"""
WITH {CLEAN_CTES},
before AS {_history_at('2025-01-01 00:00:00+00')},
now AS {_history_at('2026-01-01 00:00:00+00')}
SELECT n.location_id, n.date, CASE WHEN b.date IS NULL THEN 'inserted' ELSE 'revised' END AS change,
  n.* EXCLUDE (location_id, date, packed)
FROM now n LEFT JOIN before b
  ON b.location_id IS NOT DISTINCT FROM n.location_id AND b.date = n.date
WHERE b.date IS NULL OR b.packed IS DISTINCT FROM n.packed"""

HISTORY_FROM_BOTH_LANDINGS = f"""
WITH {CLEAN_CTES},{DAYS_CTES.strip()},
readings AS (
  SELECT location_id, date, 'flat' AS source, fetched_at, fetch_seq AS number, arrival_seq AS place,
    {_VALUES}
  FROM clean
  UNION ALL
  SELECT d.location_id, d.date, 'payload', p.fetched_at, d.payload_seq, d.position,
    {", ".join("d." + c for c in _VALUES.split(", "))}
  FROM days d JOIN (SELECT DISTINCT payload_seq, fetched_at FROM payloads) p USING (payload_seq)
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY location_id, date ORDER BY fetched_at DESC, source, number DESC, place) AS rn,
    max(source) OVER day_ <> min(source) OVER day_ AS mixed
  FROM readings WINDOW day_ AS (PARTITION BY location_id, date)
)
SELECT location_id, date, source, CASE WHEN mixed THEN 2 ELSE 1 END AS n_sources, fetched_at, {_VALUES}
FROM ranked WHERE rn = 1"""

_T = f"(1 / (1 + {ERF_T} * z / sqrt(2)))"
_ERF = " + ".join(f"{term} * pow({_T}, {i})" for i, term in enumerate(ERF_TERMS, 1))
TEMPERATURE_TRENDS = f"""
WITH {HISTORY_CTES},
vals AS (
  SELECT location_id, year(date) AS y, month(date) AS m,
    round(CAST(sum(CAST(temperature_2m_max AS DECIMAL(38, 15))) AS DOUBLE) / count(*), 6) AS v
  FROM history WHERE temperature_2m_max IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT a.location_id, count(*) AS n_pairs, median((b.v - a.v) / (b.y - a.y)) AS slope,
    CAST(sum(sign(b.v - a.v)) AS BIGINT) AS s
  FROM vals a JOIN vals b ON a.location_id = b.location_id AND a.m = b.m AND a.y < b.y GROUP BY 1
),
ties AS (SELECT location_id, m, v, count(*) AS t FROM vals GROUP BY ALL),
months AS (
  SELECT location_id, m, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM ties GROUP BY ALL
),
spread AS (
  SELECT location_id, CAST(sum(n) AS BIGINT) AS n_values, sum(n * (n - 1) * (2 * n + 5) - tied) / 18 AS variance
  FROM months GROUP BY 1
),
scored AS (SELECT *, (abs(s) - 1) / sqrt(variance) AS z FROM pairs JOIN spread USING (location_id))
SELECT location_id, n_values, n_pairs, slope, s,
  CASE WHEN s = 0 THEN 1.0 ELSE ({_ERF}) * exp(-z * z / 2) END AS p_value
FROM scored"""
