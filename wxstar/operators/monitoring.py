"""Monitoring of the landing path: fetch outcomes, copies, windows and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstar.functions import geo, instants

ACCEPTED = "accepted"
LATE_AFTER_SECONDS = 3600
WRONG_PLACE_KM = 25.0


def outcome(reason_col: str = "reject_reason"):
    return F.coalesce(F.col(reason_col), F.lit(ACCEPTED))


def reject_summary(classified: DataFrame) -> DataFrame:
    """Payloads and distinct places per UTC fetch day and outcome."""
    return (
        classified.withColumns(
            {"fetch_day": instants.utc_date(F.col("fetched_at")), "outcome": outcome()}
        )
        .groupBy("fetch_day", "outcome")
        .agg(
            F.count(F.lit(1)).alias("n_payloads"),
            F.count_distinct("location_id").alias("n_locations"),
        )
    )


COPY_KEY = ["location_id", "fetched_at", "status_code", "body", "error"]


def relanded_copies(payloads: DataFrame) -> DataFrame:
    """Payloads that repeat an earlier landing of the same fetch.

    A cheap fingerprint (a SHA-256 of the body) first finds the candidate
    groups, so only the few re-landed bodies travel through the exact,
    byte-for-byte grouping on the full body.
    """
    fingerprint = ["location_id", "fetched_at", "status_code", "error", "_body_hash"]
    hashed = payloads.withColumn("_body_hash", F.sha2(F.col("body"), 256))
    repeated = (
        hashed.groupBy(*fingerprint)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    cond = None
    for c in fingerprint:
        term = hashed[c].eqNullSafe(repeated[c])
        cond = term if cond is None else cond & term
    candidates = hashed.join(repeated, cond, "left_semi")
    # Window partitions treat NULL keys as equal, as the copy rule requires.
    group = Window.partitionBy(*COPY_KEY)
    firsts = candidates.withColumns(
        {
            "first_payload_seq": F.min("payload_seq").over(group),
            "_first_landed": F.min_by("landed_at", "payload_seq").over(group),
        }
    )
    return firsts.where(F.col("payload_seq") != F.col("first_payload_seq")).select(
        "payload_seq",
        "first_payload_seq",
        instants.whole_seconds_between(F.col("_first_landed"), F.col("landed_at")).alias(
            "delay_seconds"
        ),
    )


def window_coverage(days: DataFrame, payloads: DataFrame) -> DataFrame:
    """Whether each accepted response covers its requested day window exactly."""
    per_payload = days.groupBy("payload_seq").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.count_distinct("date").alias("_distinct"),
    )
    asked = payloads.select(
        "payload_seq",
        (F.col("past_days") + 7).alias("expected_days"),
        instants.utc_date(F.col("fetched_at")).alias("_fetch_day"),
    )
    joined = per_payload.join(asked, "payload_seq")
    complete = (
        (F.col("n_days") == F.col("expected_days"))
        & (F.col("_distinct") == F.col("expected_days"))
        & (F.col("last_date") == F.date_add(F.col("_fetch_day"), 6))
        & (F.datediff(F.col("last_date"), F.col("first_date")) + 1 == F.col("expected_days"))
    )
    return joined.select(
        "payload_seq",
        "first_date",
        "last_date",
        "n_days",
        "expected_days",
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def grid_offset(located: DataFrame) -> DataFrame:
    """Distance between requested and returned coordinates of accepted responses."""
    usable = located.where(
        F.col("reject_reason").isNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("grid_latitude").isNotNull()
        & F.col("grid_longitude").isNotNull()
    )
    km = geo.haversine_km(
        F.col("latitude"), F.col("longitude"), F.col("grid_latitude"), F.col("grid_longitude")
    )
    return usable.select("payload_seq", "location_id", km.alias("offset_km")).withColumn(
        "wrong_place", F.col("offset_km") > WRONG_PLACE_KM
    )


def landing_delay_percentiles(payloads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile landing delay (seconds) per place.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a place holding a third of all payloads costs no more memory.
    """
    delay = instants.seconds_between(F.col("fetched_at"), F.col("landed_at"))
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return (
        payloads.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("n_payloads"), q.alias("_q"))
        .select(
            "location_id",
            "n_payloads",
            F.col("_q")[0].alias("p50_delay"),
            F.col("_q")[1].alias("p95_delay"),
        )
    )


def late_fetches(raw: DataFrame) -> DataFrame:
    """Per place: fetches, fetches landing over an hour late, and the worst delay."""
    fetches = raw.groupBy("location_id", "fetch_seq").agg(
        instants.whole_seconds_between(F.min("fetched_at"), F.min("landed_at")).alias("_delay")
    )
    return fetches.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("_delay") > LATE_AFTER_SECONDS).alias("n_late"),
        F.max("_delay").alias("max_delay_seconds"),
    )
