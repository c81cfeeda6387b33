"""Climate types: k-means over per-place long-run temperature and precipitation.

The per-place features come from one aggregation of the history; there is one
row per place, so the table grows with the number of places, not with the
landed rows. Each round of Lloyd's algorithm is a single projection (distance
to each of the k centres, which travel as literals, so no join is needed) and
one grouped mean per cluster; only the k centres and a count of changed
assignments reach the driver. The loop stops when no assignment changes or
after a fixed number of rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstar.session import materialize


CLUSTERS = 6
MAX_ROUNDS = 100
FEATURES = ["mean_tmax", "mean_tmin", "mean_precip"]


def place_features(history: DataFrame) -> DataFrame:
    """location_id and the three features, standardised across places (population sd)."""
    precip = F.when(F.col("precipitation_sum") >= 0, F.col("precipitation_sum"))
    raw = (
        history.groupBy("location_id")
        .agg(
            F.avg("temperature_2m_max").alias("mean_tmax"),
            F.avg("temperature_2m_min").alias("mean_tmin"),
            F.avg(precip).alias("mean_precip"),
        )
        .where(" AND ".join(f"{c} IS NOT NULL" for c in FEATURES))
    )
    raw = materialize(raw, "place_features")
    stats = raw.agg(
        *[F.avg(c).alias(f"{c}__mean") for c in FEATURES],
        *[F.stddev_pop(c).alias(f"{c}__sd") for c in FEATURES],
    ).first()
    # A feature equal at every place carries no information: scale it by 1, not 0.
    spreads = {c: stats[f"{c}__sd"] or 1.0 for c in FEATURES}
    return raw.select(
        "location_id",
        *[
            ((F.col(c) - F.lit(stats[f"{c}__mean"])) / F.lit(spreads[c])).alias(c)
            for c in FEATURES
        ],
    )


def _nearest(centres: list[tuple[float, ...]]) -> Column:
    """Index of the nearest centre (squared Euclidean); ties go to the lower index."""
    dists = [
        sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(FEATURES, centre)), F.lit(0.0))
        for centre in centres
    ]
    best, best_d = F.lit(0), dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best


def kmeans(features: DataFrame, k: int = CLUSTERS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """location_id, cluster (0..k-1, in start-centre order).

    Start centres are the k places with the smallest location_id; an empty
    cluster keeps its centre.
    """
    start = features.orderBy("location_id").limit(k).collect()
    if not start:
        return features.select("location_id", F.lit(0).alias("cluster"))
    centres = [tuple(float(r[c]) for c in FEATURES) for r in start]
    previous: list[tuple[float, ...]] | None = None
    for _ in range(max_rounds):
        cluster = _nearest(centres)
        changed = cluster != _nearest(previous) if previous is not None else F.lit(True)
        rows = (
            features.groupBy(cluster.alias("cluster"))
            .agg(*[F.avg(c).alias(c) for c in FEATURES], F.count_if(changed).alias("_changed"))
            .collect()
        )
        if previous is not None and sum(r["_changed"] for r in rows) == 0:
            break
        moved = {r["cluster"]: r for r in rows}
        previous = centres
        centres = [
            tuple(float(moved[i][c]) for c in FEATURES) if i in moved else centres[i]
            for i in range(len(centres))
        ]
    return features.select("location_id", _nearest(previous or centres).cast("int").alias("cluster"))
