"""The star as tables of the session catalog, for SQL users and BI tools.

Catalog tables are replaced one by one (``saveAsTable`` with overwrite), so a
reader between two replacements can see tables of two loads whose keys do not
match; the Parquet snapshot (:mod:`wxstar.sinks.snapshot`) is the form that
publishes all four together. Use this form where the catalog is the contract
with readers and loads run while nobody reads.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wxstar import schemas
from wxstar.plans.star import Star


def write_star_tables(star: Star, database: str) -> None:
    """Creates (if needed) ``database`` and replaces its four star tables."""
    spark = star.fact_weather.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, df in star.tables().items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{name}`")


def star_tables_exist(spark: SparkSession, database: str) -> dict[str, bool]:
    return {name: spark.catalog.tableExists(f"{database}.{name}") for name in schemas.STAR_TABLES}


def read_star_tables(spark: SparkSession, database: str) -> Star:
    tables = {name: spark.table(f"`{database}`.`{name}`") for name in schemas.STAR_TABLES}
    return Star(
        tables["dim_date"],
        tables["dim_location"],
        tables["dim_weather_condition"],
        tables["fact_weather"],
    )
