"""Days from which a series of differences runs at another level.

Each place's series is cut so that the squared deviations from the segments' means, plus a fixed price
per segment, are smallest. The best cut of the first t values extends the best cut of fewer values;
a start that already costs more than the best cut up to t can never win later and is dropped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_PRICE = 2.0
# Costs closer than this count as equal; sums of a series of readings are exact to far less.
_SAME = 1e-9


def cut(values: np.ndarray, price: float = SEGMENT_PRICE) -> list[int]:
    """Starts of the segments of the cheapest cut; among equally cheap ones, one with the fewest."""
    x = values - values.mean() if len(values) else values
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    best, count, back = np.zeros(len(x) + 1), np.zeros(len(x) + 1, int), np.zeros(len(x) + 1, int)
    starts = np.zeros(0, int)
    for end in range(1, len(x) + 1):
        starts = np.append(starts, end - 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = best[starts] + np.maximum(spread, 0)
        cheap = starts[costs <= costs.min() + _SAME]
        back[end] = cheap[np.argmin(count[cheap])]
        best[end], count[end] = costs.min() + price, count[back[end]] + 1
        starts = starts[costs <= best[end] + _SAME]
    found, end = [], len(x)
    while end:
        end = int(back[end])
        found.append(end)
    return found[::-1]


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date", ignore_index=True)
    starts = cut(series["value"].to_numpy(float))
    number = np.searchsorted(starts, np.arange(len(series)), "right")
    out = series.groupby(number).agg(
        location_id=("location_id", "first"), first_date=("date", "first"), last_date=("date", "last"),
        n_days=("value", "size"), level=("value", "mean"),
    )
    out.insert(1, "segment", out.index)
    return out.assign(shift=out["level"].diff())


def level_shifts(pairs: DataFrame) -> DataFrame:
    """Segments of each place's daily difference between its main and its backup thermometer.

    ``pairs`` has location_id, measured_on, main_max and backup_max; rows lacking one of them take no part and
    several readings of a day are averaged. Days merge before a place's series is put together, so
    this holds one number per calendar day, whatever the number of readings.
    """
    difference = F.col("main_max") - F.col("backup_max")
    days = (
        pairs.where(F.col("measured_on").isNotNull() & difference.isNotNull() & ~F.isnan(difference))
        .groupBy("location_id", F.col("measured_on").alias("date"))
        .agg(F.avg(difference).alias("value"))
    )
    columns = "location_id bigint, segment int, first_date date, last_date date, n_days bigint, level double, shift double"
    return days.groupBy("location_id").applyInPandas(_segments, columns)
