"""Declared schemas of the landed inputs and of the star tables.

Nothing is inferred: every reader passes one of these schemas, so a change in
the landed files surfaces as an error instead of a silently different table.
"""

from pyspark.sql import types as T

# The fourteen daily variables a forecast request asks for, in request order.
DAILY_VARIABLES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "wind_speed_10m_max",
    "uv_index_max",
    "rain_sum",
    "weather_code",
    "precipitation_sum",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
    "sunrise",
    "sunset",
    "daylight_duration",
]

# Measures carried as doubles (daylight_duration included).
DOUBLE_MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "wind_speed_10m_max",
    "uv_index_max",
    "rain_sum",
    "precipitation_sum",
    "wind_gusts_10m_max",
    "daylight_duration",
]
INT_MEASURES = ["weather_code", "wind_direction_10m_dominant"]

# The twelve measures in the column order of a clean daily row.
MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "wind_speed_10m_max",
    "uv_index_max",
    "rain_sum",
    "weather_code",
    "precipitation_sum",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
]
CLEAN_MEASURES = MEASURES  # followed by sunrise, sunset, daylight_duration

LOCATION_LABEL = ["location_name", "latitude", "longitude", "timezone"]

# Names a response must carry under `daily` before it can be loaded.
REQUIRED_FOR_LOAD = ["time"] + DAILY_VARIABLES
# Names whose absence is reported by the required-columns check, in order.
REQUIRED_CORE = [
    "time",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "wind_speed_10m_max",
]


def _measure_fields():
    out = []
    for name in MEASURES:
        kind = T.IntegerType() if name in INT_MEASURES else T.DoubleType()
        out.append(T.StructField(name, kind))
    return out


DAILY_RAW = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("time", T.StringType()),
        *_measure_fields(),
        T.StructField("sunrise", T.StringType()),
        T.StructField("sunset", T.StringType()),
        T.StructField("daylight_duration", T.DoubleType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("payload_seq", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("past_days", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("past_days", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

STATION_REPORTS = T.StructType(
    [
        T.StructField("report_seq", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("observed_on", T.DateType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("temperature_max", T.DoubleType()),
        T.StructField("temperature_min", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
    ]
)

THERMOMETER_PAIRS = T.StructType(
    [
        T.StructField("pair_seq", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("measured_on", T.DateType()),
        T.StructField("main_max", T.DoubleType()),
        T.StructField("backup_max", T.DoubleType()),
    ]
)

ARCHIVED_RESPONSES = T.StructType(
    [
        T.StructField("archive_seq", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Day rows of accepted responses (and of the typed staging datasets).
PAYLOAD_DAYS = T.StructType(
    [
        T.StructField("payload_seq", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("date", T.DateType()),
        *_measure_fields(),
        T.StructField("sunrise", T.TimestampNTZType()),
        T.StructField("sunset", T.TimestampNTZType()),
        T.StructField("daylight_duration", T.DoubleType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("date", T.DateType()),
    ]
)
DIM_LOCATION = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]
)
DIM_CONDITION = T.StructType(
    [
        T.StructField("condition_id", T.LongType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("condition_description", T.StringType()),
    ]
)
FACT_MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "precipitation_sum",
    "rain_sum",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
    "uv_index_max",
]
FACT_WEATHER = T.StructType(
    [
        T.StructField("fact_id", T.LongType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("condition_id", T.LongType()),
        *[
            T.StructField(
                n,
                T.IntegerType() if n in INT_MEASURES else T.DoubleType(),
            )
            for n in FACT_MEASURES
        ],
        T.StructField("daylight_hours", T.DoubleType()),
        T.StructField("sunrise", T.TimestampNTZType()),
        T.StructField("sunset", T.TimestampNTZType()),
    ]
)

STAR_TABLES = ["dim_date", "dim_location", "dim_weather_condition", "fact_weather"]
STAR_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "dim_weather_condition": DIM_CONDITION,
    "fact_weather": FACT_WEATHER,
}
