"""Models trained on the newest-wins history with Spark ML.

Both models are fitted by distributed estimators: the logistic regression by
iterative gradient aggregation and the linear regression by the normal
equations, whose sufficient statistics (a small feature-by-feature matrix)
are summed across partitions. Feature engineering stays in built-in column
expressions, so no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstar.session import materialize

# Share of the calendar (latest days) held out for scoring.
HOLD_OUT_SHARE = 0.2

RAIN_FEATURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "uv_index_max",
    "daylight_duration",
    "wind_sin",
    "wind_cos",
    "season_sin",
    "season_cos",
]


def _season(date: Column) -> dict[str, Column]:
    angle = F.lit(2 * math.pi) * (F.dayofyear(date) - F.lit(1)) / F.lit(365.25)
    return {"season_sin": F.sin(angle), "season_cos": F.cos(angle)}


def rain_examples(history: DataFrame) -> DataFrame:
    """Labelled days: rain_sum > 0 against the day's other readings and its season.

    Precipitation and the weather code are left out: both describe the rain itself.
    """
    wind = F.radians(F.col("wind_direction_10m_dominant"))
    cols = {"wind_sin": F.sin(wind), "wind_cos": F.cos(wind), **_season(F.col("date"))}
    examples = history.withColumns(cols).withColumn(
        "label", (F.col("rain_sum") > 0).cast("double")
    )
    complete = " AND ".join(f"{c} IS NOT NULL" for c in [*RAIN_FEATURES, "label"])
    return examples.where(complete).select("location_id", "date", "label", *RAIN_FEATURES)


def split_by_date(examples: DataFrame, share: float = HOLD_OUT_SHARE) -> tuple[DataFrame, DataFrame]:
    """(train, held_out): the latest ``share`` of days is held out, so no future leaks in."""
    day = F.unix_date("date").cast("double")
    cut = examples.select(day.alias("_d")).approxQuantile("_d", [1.0 - share], 0.001)[0]
    return examples.where(day < F.lit(cut)), examples.where(day >= F.lit(cut))


def rain_classifier(history: DataFrame) -> DataFrame:
    """Scores held-out days: location_id, date, rain_observed, rain_probability, rain_predicted."""
    examples = materialize(rain_examples(history), "rain_examples")
    if examples.isEmpty():
        columns = "location_id bigint, date date, rain_observed boolean, rain_probability double, rain_predicted boolean"
        return examples.sparkSession.createDataFrame([], columns)
    train, held_out = split_by_date(examples)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=RAIN_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
            LogisticRegression(maxIter=100, regParam=0.001, labelCol="label"),
        ]
    )
    probability = rain_probability(pipeline.fit(train))
    return held_out.select(
        "location_id",
        "date",
        (F.col("label") > 0).alias("rain_observed"),
        probability.alias("rain_probability"),
        (probability > 0.5).alias("rain_predicted"),
    )


def rain_probability(model: PipelineModel) -> Column:
    """The fitted model as a column expression over RAIN_FEATURES: no model object runs per row."""
    _, scaler, logistic = model.stages
    weighted = zip(RAIN_FEATURES, logistic.coefficients, scaler.mean, scaler.std, strict=True)
    margin = F.lit(float(logistic.intercept))
    for name, weight, mean, deviation in weighted:
        if deviation:  # a constant feature says nothing
            margin += F.lit(float(weight / deviation)) * (F.col(name) - F.lit(float(mean)))
    return 1 / (1 + F.exp(-margin))


NORMAL_FEATURES = ["latitude", "abs_latitude", "season_sin", "season_cos", "lat_sin", "lat_cos"]


def normal_examples(history: DataFrame, places: DataFrame) -> DataFrame:
    """Daily maxima with the place's configured latitude and the day's season."""
    joined = history.where(F.col("temperature_2m_max").isNotNull()).join(
        places.select("location_id", "latitude"), "location_id"
    )
    season = _season(F.col("date"))
    return joined.withColumns(
        {
            "abs_latitude": F.abs("latitude"),
            **season,
            "lat_sin": F.col("latitude") * season["season_sin"],
            "lat_cos": F.col("latitude") * season["season_cos"],
        }
    ).select("location_id", "date", "temperature_2m_max", *NORMAL_FEATURES)


def fit_normals(examples: DataFrame):
    """Least-squares fit of temperature_2m_max on latitude and season (normal equations)."""
    assembled = VectorAssembler(inputCols=NORMAL_FEATURES, outputCol="features").transform(
        examples
    )
    regression = LinearRegression(
        featuresCol="features", labelCol="temperature_2m_max", solver="normal", regParam=0.0
    )
    return regression.fit(assembled), assembled


def normal_residuals(history: DataFrame, places: DataFrame) -> DataFrame:
    """Per place: days, mean residual and residual RMS of the fitted normal."""
    examples = materialize(normal_examples(history, places), "normal_examples")
    if examples.isEmpty():
        columns = "location_id bigint, n_days bigint, mean_residual double, rmse double"
        return examples.sparkSession.createDataFrame([], columns)
    model, assembled = fit_normals(examples)
    residual = F.col("temperature_2m_max") - F.col("prediction")
    return (
        model.transform(assembled)
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg(residual).alias("mean_residual"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
    )
