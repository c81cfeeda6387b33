"""Jobs over the configured places (``locations``)."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar import schemas, session
from wxstar.functions import instants, text
from wxstar.operators import backfill, spatial
from wxstar.operators import clean as clean_ops
from wxstar.sinks import landing
from wxstar.sources import fetch
from wxstar.sources import payloads as gate
from wxstar.sources.tables import read_daily_raw, read_locations, read_payloads, table_path

# The forecast service is configuration: ``spark.wxstar.forecastUrl``. Without it the
# job calls a reserved, never-resolving host and lands one transport error per place,
# which keeps the job runnable (and its output classifiable) where no service exists.
FORECAST_URL_KEY = "spark.wxstar.forecastUrl"
OFFLINE_SERVICE_URL = "https://forecast.example.invalid/v1/forecast"


def _locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_locations(spark, table_path(folder, "locations"))


def location_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Configured places that cannot be fetched, with the first coordinate problem found."""
    return fetch.location_problems(_locations(spark, folder))


def fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One forecast request per fetchable place: its coordinates, window and variables."""
    return fetch.build_requests(_locations(spark, folder))


def backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Date ranges that each fetchable place still lacks, from its creation to the latest fetch."""
    raw = read_daily_raw(spark, table_path(folder, "daily_raw"))
    payloads = read_payloads(spark, table_path(folder, "payloads"))
    fetched = raw.select("fetched_at").unionByName(payloads.select("fetched_at"))
    until = fetched.agg(F.max(instants.utc_date(F.col("fetched_at")))).first()[0]
    days = gate.explode_days(gate.classify(payloads)).select("location_id", "date")
    covered = clean_ops.usable_rows(raw).select("location_id", "date").unionByName(days)
    places = fetch.fetchable(_locations(spark, folder)).select(
        "location_id", "latitude", "longitude", instants.utc_date(F.col("created_at")).alias("first_day")
    )
    return backfill.missing_ranges(places, covered, until)


def fetch_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches every place and adds the responses to the landing table; returns this run's rows."""
    url = spark.conf.get(FORECAST_URL_KEY, OFFLINE_SERVICE_URL)
    responses = fetch.fetch(_locations(spark, folder), url)
    path = session.work_path(spark, "fetched_payloads", folder)
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    landed = landing.land_run(responses, path, run, ["location_id"])
    return landed.select(*[f.name for f in schemas.PAYLOADS.fields])


def _named(spark: SparkSession, folder: str) -> DataFrame:
    return _locations(spark, folder).withColumn("name_key", text.name_key(F.col("location_name")))


def location_name_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured name with its canonical key (NFC, trimmed, one space, case-folded)."""
    named = _named(spark, folder)
    counts = named.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_same_key"))
    return named.join(counts, "name_key").select(
        "location_id", "location_name", "name_key", "n_same_key"
    )


def duplicate_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Name keys held by several places, with the widest distance between them."""
    locations = _locations(spark, folder)
    return spatial.name_groups(_named(spark, folder), fetch.fetchable(locations))


def nearest_location(spark: SparkSession, folder: str) -> DataFrame:
    """For every fetchable place, its nearest other place and the distance."""
    points = fetch.fetchable(_locations(spark, folder)).select(
        "location_id", "latitude", "longitude"
    )
    return spatial.nearest_places(points)


def location_proximity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Places grouped into clusters linked by chains of distances up to 50 km."""
    points = fetch.fetchable(_locations(spark, folder)).select(
        "location_id", "latitude", "longitude"
    )
    return spatial.proximity_components(points)
