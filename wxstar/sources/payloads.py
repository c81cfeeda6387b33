"""The response gate and decoder for landed forecast-API responses.

Each body is parsed once into Spark's VARIANT (``try_parse_json``: NULL for
anything that is not JSON), then read with typed paths. Numbers are read as
doubles and whole codes cast to int afterwards, because a JSON reader rejects
``61.0`` in an integer array. Every check is a column expression, so the gate
is one narrow pass over the payloads with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstar import schemas
from wxstar.functions import times

# Reject reasons, in the order the checks run.
CONNECTION_ERROR = "connection_error"
TIMEOUT = "timeout"
FETCH_ERROR = "fetch_error"
HTTP_STATUS = "http_status"
MALFORMED_JSON = "malformed_json"
MISSING_DAILY = "missing_daily"
MISSING_COLUMNS = "missing_columns"
RAGGED_ARRAYS = "ragged_arrays"
BAD_TIMESTAMP = "bad_timestamp"
NOT_DAILY = "not_daily"


def _doc(body: Column) -> Column:
    return F.try_parse_json(body)


def _daily_path(name: str) -> str:
    return f"$.daily.{name}"


def decode(payloads: DataFrame) -> DataFrame:
    """Adds ``_doc`` (the parsed body), ``_top`` and ``_daily`` (objects as maps).

    The body is parsed by a one-row ``explode``: a generated column is never
    inlined back into the expressions that read it, so each body is parsed
    exactly once, although the gate reads the parsed value in many branches of
    one ``CASE`` (where common-subexpression elimination does not reach).
    """
    parsed = payloads.select("*", F.explode(F.array(_doc(F.col("body")))).alias("_doc"))
    doc = F.col("_doc")
    return parsed.withColumns(
        {
            "_top": F.try_variant_get(doc, "$", "map<string,variant>"),
            "_daily": F.try_variant_get(doc, "$.daily", "map<string,variant>"),
        }
    )


def _variable_array(name: str) -> Column:
    return F.try_variant_get(F.col("_doc"), _daily_path(name), "array<variant>")


def _transport_reason(error: Column) -> Column:
    kind = F.substring_index(error, ":", 1)
    return (
        F.when(kind == "ConnectionError", F.lit(CONNECTION_ERROR))
        .when(kind.endswith(F.lit("Timeout")), F.lit(TIMEOUT))
        .otherwise(F.lit(FETCH_ERROR))
    )


def reject_reason(decoded: DataFrame) -> Column:
    """The first failing check of a decoded payload, or NULL when it can be loaded."""
    arrays = [_variable_array(n) for n in schemas.REQUIRED_FOR_LOAD]
    present = F.lit(True)
    for a in arrays:
        present = present & a.isNotNull()
    n = F.size(arrays[0])
    ragged = F.lit(False)
    for a in arrays[1:]:
        ragged = ragged | (F.size(a) != n)
    day_text = F.try_variant_get(F.col("_doc"), _daily_path("time"), "array<string>")
    bad_day = F.exists(day_text, lambda t: times.parse_wall_clock(t).isNull())
    sub_daily = F.exists(day_text, lambda t: ~times.is_midnight(times.parse_wall_clock(t)))
    return (
        F.when(F.col("status_code").isNull(), _transport_reason(F.col("error")))
        .when(F.col("status_code") != 200, F.lit(HTTP_STATUS))
        .when(F.col("_top").isNull(), F.lit(MALFORMED_JSON))
        .when(~F.map_contains_key(F.col("_top"), "daily"), F.lit(MISSING_DAILY))
        .when(F.col("_daily").isNull() | ~present, F.lit(MISSING_COLUMNS))
        .when(ragged, F.lit(RAGGED_ARRAYS))
        .when(day_text.isNull() | bad_day, F.lit(BAD_TIMESTAMP))
        .when(sub_daily, F.lit(NOT_DAILY))
    )


def classify(payloads: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` (NULL = accepted) and keeps the decoded body columns."""
    decoded = decode(payloads)
    return decoded.withColumn("reject_reason", reject_reason(decoded))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    return classify(payloads).select("payload_seq", "reject_reason")


def explode_days(classified: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Day rows of accepted payloads: element i of every array becomes row i.

    The arrays are zipped by position and exploded with their index, so a
    JSON null gives NULL in its own row and never shifts later elements.
    Location labels come from the payload row, not the body's grid point. ``carried`` names
    further payload columns to keep.
    """
    accepted = classified.where(F.col("reject_reason").isNull())
    names = ["time", *schemas.DAILY_VARIABLES]
    zipped = F.arrays_zip(*[_variable_array(n).alias(n) for n in names])
    rows = accepted.select(
        "payload_seq",
        "location_id",
        *schemas.LOCATION_LABEL,
        *carried,
        F.posexplode(zipped).alias("position", "d"),
    )

    def element(name: str, kind: str) -> Column:
        # Element-wise, so one odd value gives one NULL instead of a NULL array.
        return F.try_variant_get(F.col(f"d.{name}"), "$", kind)

    cols = {
        "date": F.to_date(times.parse_wall_clock(element("time", "string"))),
        "sunrise": times.parse_wall_clock(element("sunrise", "string"), times.MINUTE),
        "sunset": times.parse_wall_clock(element("sunset", "string"), times.MINUTE),
    }
    for name in schemas.DAILY_VARIABLES:
        if name in schemas.INT_MEASURES:
            cols[name] = element(name, "double").try_cast("int")
        elif name not in ("sunrise", "sunset"):
            cols[name] = F.nanvl(element(name, "double"), F.lit(None).cast("double"))
    out = rows.withColumns(cols).withColumn("position", F.col("position").cast("int"))
    return out.select(*[f.name for f in schemas.PAYLOAD_DAYS.fields], *carried)


def required_columns(payloads: DataFrame, required: list[str] | None = None) -> DataFrame:
    """For bodies holding an object under ``daily``: required names absent from it, in order.

    Only key presence counts; values, lengths and nulls do not.
    """
    required = required or schemas.REQUIRED_CORE
    decoded = decode(payloads).where(F.col("_daily").isNotNull())
    names = F.array(*[F.lit(n) for n in required])
    missing = F.filter(names, lambda n: ~F.map_contains_key(F.col("_daily"), n))
    return decoded.select("payload_seq", missing.alias("missing"))


def grid_point(classified: DataFrame) -> DataFrame:
    """Adds the body's returned coordinates ``grid_latitude``/``grid_longitude``."""
    doc = F.col("_doc")
    return classified.withColumns(
        {
            "grid_latitude": F.try_variant_get(doc, "$.latitude", "double"),
            "grid_longitude": F.try_variant_get(doc, "$.longitude", "double"),
        }
    )
