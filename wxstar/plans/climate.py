"""Climate reports over the newest-wins history.

The history holds one row per place and day, so every group below is bounded
by the calendar: a place that dominates the landed rows still has at most one
row per day here. Aggregations are partial on the map side; windows partition
by place (or by month for cross-place rankings) and never by nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstar.functions import conditions
from wxstar.functions.sums import exact_sum

BASE_TEMP_C = 18.0
HEAVY_HITTER_SHARE = 0.10


def _ym(history: DataFrame) -> DataFrame:
    return history.withColumns({"year": F.year("date"), "month": F.month("date")})


def _no_sentinel(c: str) -> F.Column:
    """Negative precipitation is a missing-value sentinel."""
    return F.when(F.col(c) >= 0, F.col(c))


def rainfall_by_location_month(history: DataFrame) -> DataFrame:
    return (
        _ym(history)
        .groupBy("location_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count_if(F.col("rain_sum") > 0).alias("rain_days"),
            exact_sum("rain_sum").alias("total_rain"),
            F.avg("rain_sum").alias("avg_rain"),
        )
    )


def monthly_climate_summary(history: DataFrame) -> DataFrame:
    precip = _no_sentinel("precipitation_sum")
    return (
        _ym(history)
        .groupBy("location_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("temperature_2m_max").alias("avg_temp_max"),
            F.avg("temperature_2m_min").alias("avg_temp_min"),
            F.max("temperature_2m_max").alias("max_temp"),
            F.min("temperature_2m_min").alias("min_temp"),
            F.sum(precip).alias("total_precipitation"),
            F.count_if(precip >= 1.0).alias("wet_days"),
        )
    )


def condition_frequency_by_month(history: DataFrame) -> DataFrame:
    counts = (
        _ym(history)
        .withColumn("condition_description", conditions.describe_condition(F.col("weather_code")))
        .groupBy("year", "month", "condition_description")
        .agg(F.count(F.lit(1)).alias("n_days"))
    )
    month = Window.partitionBy("year", "month")
    return counts.withColumn("share", F.col("n_days") / F.sum("n_days").over(month))


def rainfall_rollup(history: DataFrame) -> DataFrame:
    rolled = (
        _ym(history)
        .rollup("year", "month")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("n_days"),
            exact_sum("rain_sum").alias("total_rain"),
        )
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select("year", "month", level.alias("level"), "n_days", "total_rain")


def monthly_rain_pivot(history: DataFrame) -> DataFrame:
    pivoted = (
        _ym(history)
        .groupBy("location_id", "year")
        .pivot("month", list(range(1, 13)))
        .agg(exact_sum("rain_sum"))
    )
    return pivoted.select(
        "location_id", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)]
    )


LONG_MEASURES = [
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


def measures_long(history: DataFrame) -> DataFrame:
    return (
        history.unpivot(["location_id", "date"], LONG_MEASURES, "measure", "value")
        .where(F.col("value").isNotNull())
    )


def wettest_locations_top(monthly: DataFrame, k: int = 10) -> DataFrame:
    ranked = monthly.where(F.col("total_rain").isNotNull()).withColumn(
        "rank",
        F.rank().over(Window.partitionBy("year", "month").orderBy(F.col("total_rain").desc())),
    )
    return ranked.where(F.col("rank") <= k).select(
        "year", "month", "rank", "location_id", "total_rain"
    )


def hottest_days_top(history: DataFrame, k: int = 5) -> DataFrame:
    ranked = history.where(F.col("temperature_2m_max").isNotNull()).withColumn(
        "rank",
        F.rank().over(
            Window.partitionBy("location_id").orderBy(F.col("temperature_2m_max").desc())
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "location_id", "date", "temperature_2m_max", "rank"
    )


def _extreme(value: str, largest: bool):
    """(value, date) of the largest/smallest non-NULL value, earliest date on ties."""
    day = F.unix_date("date")
    if largest:
        key = F.struct(F.col(value).alias("v"), (-day).alias("d"))
        pick = F.max(F.when(F.col(value).isNotNull(), key))
    else:
        key = F.struct(F.col(value).alias("v"), day.alias("d"))
        pick = F.min(F.when(F.col(value).isNotNull(), key))
    return pick


def yearly_extremes(history: DataFrame) -> DataFrame:
    agg = (
        history.withColumn("year", F.year("date"))
        .groupBy("location_id", "year")
        .agg(
            _extreme("temperature_2m_max", True).alias("_hot"),
            _extreme("temperature_2m_min", False).alias("_cold"),
            _extreme("wind_gusts_10m_max", True).alias("_gust"),
        )
    )
    return agg.select(
        "location_id",
        "year",
        F.col("_hot.v").alias("max_temp"),
        F.date_from_unix_date(-F.col("_hot.d")).alias("max_temp_date"),
        F.col("_cold.v").alias("min_temp"),
        F.date_from_unix_date(F.col("_cold.d")).alias("min_temp_date"),
        F.col("_gust.v").alias("max_gust"),
        F.date_from_unix_date(-F.col("_gust.d")).alias("max_gust_date"),
    )


def wind_direction_rose(history: DataFrame) -> DataFrame:
    d = F.col("wind_direction_10m_dominant")
    sector = F.pmod(F.floor((d + F.lit(11.25)) / F.lit(22.5)), F.lit(16)).cast("int")
    return (
        history.where(d.isNotNull())
        .groupBy("location_id", sector.alias("sector"))
        .agg(F.count(F.lit(1)).alias("n_days"), F.avg("wind_speed_10m_max").alias("mean_speed"))
    )


def degree_days_monthly(history: DataFrame, base: float = BASE_TEMP_C) -> DataFrame:
    both = history.where(
        F.col("temperature_2m_max").isNotNull() & F.col("temperature_2m_min").isNotNull()
    )
    tmean = (F.col("temperature_2m_max") + F.col("temperature_2m_min")) / 2
    return (
        _ym(both)
        .groupBy("location_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum(F.greatest(F.lit(0.0), F.lit(base) - tmean)).alias("hdd"),
            F.sum(F.greatest(F.lit(0.0), tmean - F.lit(base))).alias("cdd"),
        )
    )


def condition_temperature_cube(history: DataFrame) -> DataFrame:
    cubed = (
        history.withColumns(
            {
                "year": F.year("date"),
                "condition_description": conditions.describe_condition(F.col("weather_code")),
            }
        )
        .cube("year", "condition_description")
        .agg(
            F.grouping_id().alias("level"),
            F.count(F.lit(1)).alias("n_days"),
            F.avg("temperature_2m_max").alias("avg_tmax"),
        )
    )
    return cubed.select(
        "year", "condition_description", F.col("level").cast("int"), "n_days", "avg_tmax"
    )


def location_fact_coverage(locations: DataFrame, history: DataFrame) -> DataFrame:
    per_place = history.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    configured = locations.select("location_id", F.lit(True).alias("_cfg")).distinct()
    joined = configured.join(per_place, "location_id", "full_outer")
    n_days = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    span = F.datediff(F.col("last_date"), F.col("first_date")) + 1
    return joined.select(
        "location_id",
        F.coalesce(F.col("_cfg"), F.lit(False)).alias("in_config"),
        n_days.alias("n_days"),
        "first_date",
        "last_date",
        F.when(F.col("_n") > 0, F.col("_n") / span).alias("coverage"),
    )


def approx_distinct_days(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct days per place (sketches merge map-side)."""
    return clean.groupBy("location_id").agg(
        F.approx_count_distinct("date", rsd).cast("double").alias("n_dates_est")
    )


def approx_temperature_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("temperature_2m_max", [0.1, 0.5, 0.9], accuracy)
    return (
        _ym(history.where(F.col("temperature_2m_max").isNotNull()))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "year",
            "month",
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def code_heavy_hitters(history: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Codes making up at least ``share`` of a place's coded days.

    The code domain is small, so per (place, code) counts are exact and cheap:
    they combine map-side into at most one row per place and code before the
    shuffle, which is what a heavy-hitter sketch would save.
    """
    coded = history.where(F.col("weather_code").isNotNull())
    counts = coded.groupBy("location_id", "weather_code").agg(F.count(F.lit(1)).alias("_c"))
    place = Window.partitionBy("location_id")
    with_total = counts.withColumn("_n", F.sum("_c").over(place))
    return with_total.where(F.col("_c") >= F.lit(share) * F.col("_n")).select(
        "location_id", "weather_code", F.col("_c").cast("double").alias("count_est")
    )


def temperature_anomaly(history: DataFrame) -> DataFrame:
    valued = history.where(F.col("temperature_2m_max").isNotNull()).withColumn(
        "_m", F.month("date")
    )
    normals = valued.groupBy("location_id", "_m").agg(
        F.avg("temperature_2m_max").alias("normal"),
        F.stddev_samp("temperature_2m_max").alias("_sd"),
        F.count(F.lit(1)).alias("_k"),
    )
    joined = valued.join(normals, ["location_id", "_m"])
    anomaly = F.col("temperature_2m_max") - F.col("normal")
    z = F.when((F.col("_k") >= 2) & (F.col("_sd") != 0), anomaly / F.col("_sd"))
    return joined.select("location_id", "date", "normal", anomaly.alias("anomaly"), z.alias("z"))


FROST_C = 0.0
GROWING_BASE_C = 10.0


def frost_days_monthly(history: DataFrame) -> DataFrame:
    """Per place and month: days with a minimum reading, frost days (min < 0 °C),
    ice days (max < 0 °C) and the lowest minimum."""
    valued = history.where(F.col("temperature_2m_min").isNotNull())
    return (
        _ym(valued)
        .groupBy("location_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count_if(F.col("temperature_2m_min") < FROST_C).alias("frost_days"),
            F.count_if(F.col("temperature_2m_max") < FROST_C).alias("ice_days"),
            F.min("temperature_2m_min").alias("min_temp"),
        )
    )


def growing_degree_days_yearly(history: DataFrame, base: float = GROWING_BASE_C) -> DataFrame:
    """Per place and year: growing degree days, the sum of max(0, daily mean - base)."""
    both = history.where(
        F.col("temperature_2m_max").isNotNull() & F.col("temperature_2m_min").isNotNull()
    )
    tmean = (F.col("temperature_2m_max") + F.col("temperature_2m_min")) / 2
    return (
        both.withColumn("year", F.year("date"))
        .groupBy("location_id", "year")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            exact_sum(F.greatest(F.lit(0.0), tmean - F.lit(base))).alias("gdd"),
        )
    )


UV_EXTREME = 8.0


def uv_extreme_days(history: DataFrame, threshold: float = UV_EXTREME) -> DataFrame:
    """Per place and month: days with a UV reading, days at or above ``threshold`` and the peak."""
    valued = history.where(F.col("uv_index_max").isNotNull())
    return (
        _ym(valued)
        .groupBy("location_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count_if(F.col("uv_index_max") >= threshold).alias("extreme_days"),
            F.max("uv_index_max").alias("max_uv"),
        )
    )
