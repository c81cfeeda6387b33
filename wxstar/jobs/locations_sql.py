"""DuckDB SQL stating what the jobs over the configured places return.

The neighbour statements compare every pair of places, which is what makes
them a plain statement of the result; the Spark jobs avoid that with a grid
join. See :mod:`wxstar.jobs.daily_sql` for how the tests use these statements.
"""

from wxstar.jobs.daily_sql import CLEAN_CTES, NAME_KEY
from wxstar.jobs.payloads_sql import DAYS_CTES

_VALID = """latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude)
  AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"""


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        "2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, "
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
    )


LOCATION_VALIDATION = """
SELECT location_id, location_name,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates'
       WHEN isnan(latitude) OR latitude NOT BETWEEN -90 AND 90 THEN 'latitude_out_of_range'
       WHEN isnan(longitude) OR longitude NOT BETWEEN -180 AND 180
         THEN 'longitude_out_of_range'
  END AS problem
FROM locations
WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
  OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180"""

FETCH_REQUESTS = f"""
SELECT location_id, latitude, longitude, coalesce(past_days, 7) AS past_days,
  7 AS forecast_days,
  'temperature_2m_max,temperature_2m_min,apparent_temperature_max,apparent_temperature_min,'
  || 'wind_speed_10m_max,uv_index_max,rain_sum,weather_code,precipitation_sum,'
  || 'wind_gusts_10m_max,wind_direction_10m_dominant,sunrise,sunset,daylight_duration'
    AS daily_variables
FROM locations WHERE {_VALID}"""

LOCATION_NAME_NORMALIZE = f"""
WITH named AS (SELECT location_id, location_name, {NAME_KEY} AS name_key FROM locations)
SELECT location_id, location_name, name_key,
  count(*) OVER (PARTITION BY name_key) AS n_same_key
FROM named"""

DUPLICATE_PLACE_NAMES = f"""
WITH named AS (
  SELECT location_id, {NAME_KEY} AS name_key, latitude, longitude, {_VALID} AS valid
  FROM locations
),
groups AS (
  SELECT name_key, count(*) AS n_locations, list_sort(list(location_id)) AS location_ids
  FROM named GROUP BY name_key HAVING count(*) >= 2
),
widest AS (
  SELECT a.name_key, max({_km('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')})
    AS max_distance_km
  FROM named a JOIN named b
    ON a.name_key = b.name_key AND a.location_id < b.location_id AND a.valid AND b.valid
  GROUP BY a.name_key
)
SELECT g.name_key, g.n_locations, g.location_ids, w.max_distance_km
FROM groups g LEFT JOIN widest w USING (name_key)"""

_POINTS = f"points AS (SELECT location_id, latitude, longitude FROM locations WHERE {_VALID})"

NEAREST_LOCATION = f"""
WITH {_POINTS},
pairs AS (
  SELECT a.location_id, b.location_id AS other_id,
    {_km('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
  FROM points a JOIN points b ON a.location_id <> b.location_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY distance_km, other_id) AS rn
  FROM pairs
)
SELECT location_id, other_id AS nearest_location_id, distance_km FROM ranked WHERE rn = 1"""

LOCATION_PROXIMITY_COMPONENTS = f"""
WITH RECURSIVE {_POINTS},
links AS (
  SELECT a.location_id AS src, b.location_id AS dst
  FROM points a JOIN points b
    ON {_km('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 50.0
),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
component AS (SELECT src AS location_id, min(dst) AS component_id FROM reach GROUP BY src)
SELECT location_id, component_id,
  count(*) OVER (PARTITION BY component_id) AS component_size
FROM component"""

BACKFILL_REQUESTS = f"""
WITH {CLEAN_CTES},{DAYS_CTES.strip()},
have AS (SELECT location_id, date FROM usable UNION SELECT location_id, date FROM days),
latest AS (
  SELECT CAST(max(f) AT TIME ZONE 'UTC' AS DATE) AS until
  FROM (SELECT fetched_at AS f FROM payloads UNION ALL SELECT fetched_at FROM daily_raw)
),
needed AS (
  SELECT location_id, latitude, longitude,
    CAST(unnest(generate_series(CAST(created_at AT TIME ZONE 'UTC' AS DATE), until, INTERVAL 1 DAY)) AS DATE) AS date
  FROM locations, latest WHERE {_VALID}
),
lacking AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS run
  FROM needed ANTI JOIN have USING (location_id, date)
)
SELECT location_id, latitude, longitude, min(date) AS start_date, max(date) AS end_date,
  CAST(count(*) AS INTEGER) AS n_days
FROM lacking GROUP BY location_id, latitude, longitude, run"""
