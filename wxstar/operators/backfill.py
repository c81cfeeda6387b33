"""Days that configured places still lack, as date ranges to request.

The days a place has come from fetches whose windows overlap. They are reduced to distinct days first;
what remains per place is bounded by the calendar, whatever number of fetches covered it. The
gaps between successive days, from the day before the needed span to the day after it, are
exactly the ranges to ask for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_ranges(places: DataFrame, covered: DataFrame, until: dt.date | None) -> DataFrame:
    """Maximal runs of days from each place's ``first_day`` to ``until`` that ``covered`` lacks.

    ``places`` has one row per place: location_id, first_day and any columns to carry along.
    ``covered`` (location_id, date) may hold a day many times, and days or places that nobody needs.
    """
    last = F.lit(until).cast("date")
    carried = [c for c in places.columns if c not in ("location_id", "first_day")]
    needed = places.where(F.col("first_day") <= last)
    edges = needed.select("location_id", F.explode(F.array(F.date_sub("first_day", 1), F.date_add(last, 1))).alias("date"))
    inside = (
        covered.select("location_id", "date").distinct()
        .join(needed.select("location_id", "first_day"), "location_id")
        .where(F.col("date").between(F.col("first_day"), last))
    )
    after = F.lead("date").over(Window.partitionBy("location_id").orderBy("date"))
    gaps = inside.select("location_id", "date").unionByName(edges).select(
        "location_id", F.date_add("date", 1).alias("start_date"), F.date_sub(after, 1).alias("end_date")
    )
    return gaps.where("start_date <= end_date").join(needed, "location_id").select(
        "location_id", *carried, "start_date", "end_date",
        (F.date_diff("end_date", "start_date") + 1).alias("n_days"),
    )
