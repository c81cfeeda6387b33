"""Cleaning of flat landed daily rows.

A landed row becomes a day reading when its `time` is a real midnight; other
rows are quarantined with their reason. Landing copies (a fetch that landed
twice, or an exact copy of a row) collapse onto the earliest arrival. All of
it is narrow projection plus one aggregation shuffle keyed by the reading, so
a place holding a large share of the rows still spreads over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar import schemas
from wxstar.functions import calendar, conditions, times

# Columns of a clean day row, in order.
CLEAN_COLUMNS = [
    "arrival_seq",
    "fetch_seq",
    "location_id",
    "fetched_at",
    "landed_at",
    *schemas.LOCATION_LABEL,
    "date",
    *schemas.MEASURES,
    "sunrise",
    "sunset",
    "daylight_duration",
]
# Everything except arrival_seq and landed_at identifies a landing copy.
COPY_KEY = [c for c in CLEAN_COLUMNS if c not in ("arrival_seq", "landed_at")]


def with_parsed_times(raw: DataFrame) -> DataFrame:
    """Adds time_ts, sunrise_ts, sunset_ts (TIMESTAMP_NTZ) and time_status."""
    time_ts = times.parse_wall_clock(F.col("time"), times.DAY_OR_MINUTE)
    return raw.withColumns(
        {
            "time_ts": time_ts,
            "sunrise_ts": times.parse_wall_clock(F.col("sunrise"), times.MINUTE),
            "sunset_ts": times.parse_wall_clock(F.col("sunset"), times.MINUTE),
        }
    ).withColumn("time_status", times.time_status(F.col("time_ts")))


def parse_daily_times(raw: DataFrame) -> DataFrame:
    """One row per landed row: arrival_seq, parsed times and whether the day is usable."""
    return with_parsed_times(raw).select(
        "arrival_seq", "time_ts", "sunrise_ts", "sunset_ts", "time_status"
    )


def daily_quarantine(raw: DataFrame) -> DataFrame:
    """Landed rows that cannot become a day reading, once per arrival_seq, with the reason."""
    return quarantine_rows(with_parsed_times(raw))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """The quarantine of rows that already carry their parsed times and time_status."""
    return (
        parsed.where(F.col("time_status") != times.OK)
        .select(
            "arrival_seq",
            "fetch_seq",
            "location_id",
            "time",
            F.col("time_status").alias("reason"),
        )
        .dropDuplicates(["arrival_seq"])
    )


def usable_rows(raw: DataFrame) -> DataFrame:
    """Rows with a midnight `time`, typed: NaN measures NULL, `date`, parsed sunrise/sunset."""
    parsed = with_parsed_times(raw).where(F.col("time_status") == times.OK)
    typed = {m: calendar.nan_to_null(F.col(m)) for m in schemas.DOUBLE_MEASURES}
    typed.update(
        {
            "date": F.to_date(F.col("time_ts")),
            "sunrise": F.col("sunrise_ts"),
            "sunset": F.col("sunset_ts"),
        }
    )
    return parsed.withColumns(typed).select(*CLEAN_COLUMNS)


def daily_clean(raw: DataFrame) -> DataFrame:
    """Usable day rows with landing copies removed, keeping the earliest arrival.

    Rows equal in every column but arrival_seq, landed_at and the raw time text
    (NULL equal to NULL, as grouping treats it) are one group. The aggregate is
    partial on the map side, so copies inside a partition merge before the
    shuffle.
    """
    return (
        usable_rows(raw)
        .groupBy(*COPY_KEY)
        .agg(
            F.min("arrival_seq").alias("arrival_seq"),
            F.min_by("landed_at", "arrival_seq").alias("landed_at"),
        )
        .select(*CLEAN_COLUMNS)
    )


def row_accounting(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """rows_in, rows_quarantined, duplicates_removed, rows_out in one job.

    The landed rows and the clean rows are tagged and unioned, then summed in
    one global aggregate, so the whole count is a single action.
    """
    landed = with_parsed_times(raw).select(
        F.lit(1).alias("_in"),
        (F.col("time_status") != times.OK).cast("int").alias("_q"),
        F.lit(0).alias("_out"),
    )
    kept = clean.select(F.lit(0).alias("_in"), F.lit(0).alias("_q"), F.lit(1).alias("_out"))
    totals = landed.unionByName(kept).agg(
        F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum("_q"), F.lit(0)).cast("bigint").alias("rows_quarantined"),
        F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("rows_out"),
    )
    return totals.select(
        "rows_in",
        "rows_quarantined",
        (F.col("rows_in") - F.col("rows_quarantined") - F.col("rows_out")).alias(
            "duplicates_removed"
        ),
        "rows_out",
    )


def enrich(clean: DataFrame) -> DataFrame:
    """Adds time, year, month, month_name, day_of_week, week_number,
    daylight_hours and condition_description to day rows."""
    cols = calendar.calendar_columns(F.col("date"))
    cols["daylight_hours"] = calendar.daylight_hours(F.col("daylight_duration"))
    cols["condition_description"] = conditions.describe_condition(F.col("weather_code"))
    return clean.withColumns(cols)


def enrich_daily(clean: DataFrame) -> DataFrame:
    """Calendar attributes, daylight hours and condition text per clean row."""
    return enrich(clean).select(
        "arrival_seq",
        "time",
        "year",
        "month",
        "month_name",
        "day_of_week",
        "week_number",
        "daylight_hours",
        "condition_description",
    )


def daylight_hours_report(clean: DataFrame) -> DataFrame:
    return clean.select(
        "arrival_seq",
        "daylight_duration",
        calendar.daylight_hours(F.col("daylight_duration")).alias("daylight_hours"),
    )


# Columns packed into per-fetch arrays, in output order.
PACKED_COLUMNS = [
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "rain_sum",
    "weather_code",
]


def _field(name: str):
    """A one-argument lambda taking field ``name`` of an array element."""
    return lambda element: element[name]


def rows_to_payload_arrays(clean: DataFrame) -> DataFrame:
    """One record per fetch with date-ordered parallel arrays, the response's own shape.

    A fetch covers a bounded window of days, so each group holds at most that
    many rows. Rows are collected as structs and sorted by (date, arrival_seq),
    which keeps element i of every array on the same row and a NULL value as
    a NULL element.
    """
    row = F.struct("date", "arrival_seq", *PACKED_COLUMNS)
    packed = clean.groupBy("fetch_seq").agg(
        F.min("location_id").alias("location_id"),
        F.array_sort(F.collect_list(row)).alias("_rows"),
    )
    return packed.select(
        "fetch_seq",
        "location_id",
        F.size("_rows").alias("n_days"),
        F.transform("_rows", lambda r: r["date"]).alias("dates"),
        *[F.transform("_rows", _field(c)).alias(c) for c in PACKED_COLUMNS],
    )
