"""A landing table that grows by whole runs.

Every run adds its responses in a folder of its own, numbered on from the largest number
so far, so earlier responses keep their place and two runs never share a number. A run that
is already there is left alone: a scheduler may repeat it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.operators import keys
from wxstar.session import materialize, none_if_missing


def land_run(
    responses: DataFrame, path: str, run: str | int, order: list[str], number: str = "payload_seq"
) -> DataFrame:
    """Adds ``responses`` to the table at ``path`` as ``run``; returns that run's rows.

    ``order`` is a unique key that fixes the numbers inside the run. The responses are
    written once before they are numbered, so no request is made twice.
    """
    spark = responses.sparkSession
    try:
        landed = spark.read.parquet(path)
    except AnalysisException as error:
        landed = none_if_missing(error)
    here = F.col("run").cast("string") == str(run)
    if landed is None or landed.where(here).isEmpty():
        last = landed.agg(F.max(number)).first()[0] if landed is not None else None
        numbered = keys.number_rows(materialize(responses, "responses"), order, number)
        numbered = numbered.withColumn(number, F.col(number) + F.lit(last or 0))
        numbered.write.mode("overwrite").parquet(f"{path}/run={run}")
    return spark.read.parquet(path).where(here)
