"""Forecast requests and the fetcher that lands responses as payload rows.

Requests are built from the configured places, each with its own coordinates.
Fetching runs on the executors inside ``mapInPandas``: every partition of the
requests calls the transport once per row and yields one payloads row per
request, with the status and body, or the transport error text. The number of
request partitions caps the concurrency against the service. Responses are
meant to be landed (written) before anything reads them, so a retried task
never makes a later stage see a different answer.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar import schemas
from wxstar.functions import geo

DEFAULT_PAST_DAYS = 7
FORECAST_DAYS = 7
TIMEOUT_SECONDS = 10.0

# A transport takes a URL and returns (status_code, body); it raises on transport failure.
Transport = Callable[[str], tuple[int, str]]


def location_problems(locations: DataFrame) -> DataFrame:
    """Places that cannot be fetched, with the first problem found."""
    lat, lon = F.col("latitude"), F.col("longitude")
    problem = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing_coordinates"))
        .when(F.isnan(lat) | ~lat.between(-90.0, 90.0), F.lit("latitude_out_of_range"))
        .when(F.isnan(lon) | ~lon.between(-180.0, 180.0), F.lit("longitude_out_of_range"))
    )
    return (
        locations.select("location_id", "location_name", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def fetchable(locations: DataFrame) -> DataFrame:
    return locations.where(geo.valid_coordinates(F.col("latitude"), F.col("longitude")))


def build_requests(locations: DataFrame) -> DataFrame:
    """One request per fetchable place: its coordinates, window and variable list."""
    return fetchable(locations).select(
        "location_id",
        "latitude",
        "longitude",
        F.coalesce(F.col("past_days"), F.lit(DEFAULT_PAST_DAYS)).alias("past_days"),
        F.lit(FORECAST_DAYS).alias("forecast_days"),
        F.lit(",".join(schemas.DAILY_VARIABLES)).alias("daily_variables"),
    )


def request_url(base_url: str, row) -> str:
    query = urllib.parse.urlencode(
        {
            "latitude": row["latitude"],
            "longitude": row["longitude"],
            "daily": row["daily_variables"],
            "past_days": int(row["past_days"]),
            "forecast_days": int(row["forecast_days"]),
            "timezone": row["timezone"] if isinstance(row.get("timezone"), str) else "auto",
        }
    )
    return f"{base_url}?{query}"


def http_transport(timeout: float = TIMEOUT_SECONDS) -> Transport:
    def get(url: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return get


def transport_error(exc: Exception) -> str:
    """The landed text of a failure, under the names that the response gate tells apart."""
    cause = exc.reason if isinstance(exc, urllib.error.URLError) else exc
    if isinstance(cause, TimeoutError):
        kind = "Timeout"
    elif isinstance(exc, OSError):  # refused, reset or unresolved; URLError is one as well
        kind = "ConnectionError"
    else:
        kind = type(exc).__name__
    return f"{kind}: {exc}"


def _fetch_batches(base_url: str, transport: Transport) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                fetched = dt.datetime.now(dt.timezone.utc)
                status, body, error = None, None, None
                try:
                    status, body = transport(request_url(base_url, row))
                except Exception as exc:  # any transport failure is landed, not raised
                    error = transport_error(exc)
                out.append(
                    {
                        "location_id": row["location_id"],
                        "location_name": row["location_name"],
                        "latitude": row["latitude"],
                        "longitude": row["longitude"],
                        "timezone": row["timezone"],
                        "past_days": row["past_days"],
                        "fetched_at": fetched,
                        "landed_at": dt.datetime.now(dt.timezone.utc),
                        "status_code": status,
                        "body": body,
                        "error": error,
                    }
                )
            yield pd.DataFrame(out, columns=FETCHED_COLUMNS)

    return run


FETCHED_COLUMNS = [f.name for f in schemas.PAYLOADS.fields if f.name != "payload_seq"]


def fetch(
    locations: DataFrame,
    base_url: str,
    transport: Transport | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Calls the forecast service for every fetchable place; one response row per request.

    The landing table numbers the responses (see `wxstar.sinks.landing`).
    """
    requests = build_requests(locations).join(
        locations.select("location_id", "location_name", "timezone"), "location_id"
    )
    # Requests are few and each waits on the network: spread them so that the
    # partition count, not the input layout, sets the concurrency.
    spark = locations.sparkSession
    requests = requests.repartition(
        partitions or spark.sparkContext.defaultParallelism, "location_id"
    )
    schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}"
        for f in schemas.PAYLOADS.fields
        if f.name != "payload_seq"
    )
    return requests.mapInPandas(_fetch_batches(base_url, transport or http_transport()), schema)
