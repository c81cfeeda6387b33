"""Neighbour search between configured places without comparing all pairs.

Each place becomes a unit vector on the sphere and falls into a cell of a 3-D
grid whose edge equals the chord of a search radius. Every place within that
radius of a point lies in the 27 cells around it, so an equi-join on cell keys
finds all candidates and nothing else. Nearest-neighbour search runs in
rounds of growing radius, each place starting below the spacing of the places
around it; a place is settled as soon as its best candidate
lies within the round's radius, which proves no closer place exists outside
the searched cells. Places at identical coordinates are collapsed first, so a
pile of duplicates becomes one grid point instead of a quadratic cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstar.functions import geo
from wxstar.operators.components import connected_components
from wxstar.session import materialize

# Half the circumference rounded up: a search of this radius reaches every place.
WHOLE_SPHERE_KM = 20100.0
# Search radii are 0.5 km times a power of four; level 8 already reaches every place.
BASE_RADIUS_KM = 0.5
MAX_LEVEL = 8
# Places are counted in cells of this size to judge how dense their surroundings are.
COARSE_CELL_KM = 400.0
EARTH_AREA_KM2 = 510_072_000.0


def _level_radius(level: Column) -> Column:
    """Search radius of a level: 0.5 km times 4 to the level, at most the whole sphere."""
    return F.least(F.lit(BASE_RADIUS_KM) * F.pow(F.lit(4.0), level), F.lit(WHOLE_SPHERE_KM))


def _level_chord(level: Column) -> Column:
    """Chord of a level's radius on the unit sphere, padded like :func:`_chord`."""
    angle = F.least(_level_radius(level) / F.lit(geo.EARTH_RADIUS_KM), F.lit(math.pi))
    return F.lit(2.0) * F.sin(angle / F.lit(2.0)) * F.lit(1.0001) + F.lit(1e-12)


def _start_levels(located: DataFrame) -> DataFrame:
    """Adds ``_level``: a first search radius below the spacing of places around each place.

    Places are counted in coarse cells; the spacing of a cell's places sets the
    first radius, so a dense city starts with small cells (few candidates per
    place) while a remote place starts wide (few rounds). A place alone in its
    coarse cell starts from the larger of the cell size and the mean spacing of
    all places.
    """
    whole = math.sqrt(EARTH_AREA_KM2 / max(located.count(), 1))
    coarse = _cells(located, _chord(COARSE_CELL_KM))
    counts = coarse.groupBy("_cx", "_cy", "_cz").agg(F.count(F.lit(1)).alias("_n"))
    spacing = F.when(
        F.col("_n") > 1, F.lit(COARSE_CELL_KM) / F.sqrt(F.col("_n").cast("double"))
    ).otherwise(F.lit(max(COARSE_CELL_KM, whole)))
    level = F.floor(F.log(4.0, F.greatest(spacing / F.lit(4.0 * BASE_RADIUS_KM), F.lit(1.0))))
    return (
        coarse.join(counts, ["_cx", "_cy", "_cz"])
        .withColumn("_level", F.least(level, F.lit(MAX_LEVEL)).cast("int"))
        .drop("_cx", "_cy", "_cz", "_n")
    )


LINK_KM = 50.0
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _chord(km: float) -> float:
    """Chord length on the unit sphere for a great-circle distance, padded slightly."""
    angle = min(km / geo.EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0) * 1.0001 + 1e-12


def _unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    phi, lmb = F.radians(lat), F.radians(lon)
    return {
        "_x": F.cos(phi) * F.cos(lmb),
        "_y": F.cos(phi) * F.sin(lmb),
        "_z": F.sin(phi),
    }


def _cells(points: DataFrame, size: float) -> DataFrame:
    s = F.lit(size)
    return points.withColumns(
        {
            "_cx": F.floor(F.col("_x") / s),
            "_cy": F.floor(F.col("_y") / s),
            "_cz": F.floor(F.col("_z") / s),
        }
    )


def _neighbour_cells(points: DataFrame) -> DataFrame:
    offsets = F.array(
        *[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS]
    )
    return (
        points.withColumn("_o", F.explode(offsets))
        .withColumns(
            {
                "_cx": F.col("_cx") + F.col("_o.a"),
                "_cy": F.col("_cy") + F.col("_o.b"),
                "_cz": F.col("_cz") + F.col("_o.c"),
            }
        )
        .drop("_o")
    )


def _candidates(probes: DataFrame, targets: DataFrame, size: float) -> DataFrame:
    """Pairs (probe, target) whose cells touch, with their great-circle distance."""
    p = _neighbour_cells(_cells(probes, size)).select(
        F.col("location_id").alias("id"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        "_cx",
        "_cy",
        "_cz",
    )
    t = _cells(targets, size).select(
        F.col("location_id").alias("other_id"),
        F.col("latitude").alias("olat"),
        F.col("longitude").alias("olon"),
        "_cx",
        "_cy",
        "_cz",
    )
    pairs = p.join(t, ["_cx", "_cy", "_cz"]).where(F.col("id") != F.col("other_id"))
    return pairs.withColumn(
        "distance_km",
        geo.haversine_km(F.col("lat"), F.col("lon"), F.col("olat"), F.col("olon")),
    )


def _leveled_candidates(probes: DataFrame, targets: DataFrame, levels: list[int]) -> DataFrame:
    """Pairs (probe, target) whose cells touch on the grid of the probe's own level."""
    size = _level_chord(F.col("_level"))
    probe_cells = probes.withColumns(
        {
            "_cx": F.floor(F.col("_x") / size),
            "_cy": F.floor(F.col("_y") / size),
            "_cz": F.floor(F.col("_z") / size),
        }
    )
    p = _neighbour_cells(probe_cells).select(
        F.col("location_id").alias("id"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        "_level",
        "_cx",
        "_cy",
        "_cz",
    )
    # Targets are placed on the grid of every level that some probe searches (at most nine).
    leveled = targets.withColumn("_level", F.explode(F.array(*[F.lit(v) for v in levels])))
    t = leveled.select(
        F.col("location_id").alias("other_id"),
        F.col("latitude").alias("olat"),
        F.col("longitude").alias("olon"),
        "_level",
        F.floor(F.col("_x") / size).alias("_cx"),
        F.floor(F.col("_y") / size).alias("_cy"),
        F.floor(F.col("_z") / size).alias("_cz"),
    )
    pairs = p.join(t, ["_level", "_cx", "_cy", "_cz"]).where(F.col("id") != F.col("other_id"))
    return pairs.withColumn(
        "distance_km",
        geo.haversine_km(F.col("lat"), F.col("lon"), F.col("olat"), F.col("olon")),
    )


def collapse_duplicates(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(representatives, members): one point per distinct coordinate pair.

    ``members`` maps every place to ``rep_id`` (the smallest id at its
    coordinates) and ``second_id`` (the next smallest, NULL when alone).
    """
    firsts = points.groupBy("latitude", "longitude").agg(F.min("location_id").alias("rep_id"))
    tagged = points.join(firsts, ["latitude", "longitude"])
    seconds = (
        tagged.where(F.col("location_id") != F.col("rep_id"))
        .groupBy("latitude", "longitude")
        .agg(F.min("location_id").alias("second_id"))
    )
    members = tagged.join(seconds, ["latitude", "longitude"], "left")
    reps = firsts.select(F.col("rep_id").alias("location_id"), "latitude", "longitude")
    return reps, members


def nearest_places(points: DataFrame) -> DataFrame:
    """location_id, nearest_location_id, distance_km for places with at least one other."""
    reps, members = collapse_duplicates(points)
    targets = reps.withColumns(_unit_vector(F.col("latitude"), F.col("longitude")))
    targets = materialize(targets, "targets")
    pending = _start_levels(targets)
    settled = []
    while True:
        levels = sorted(r["_level"] for r in pending.select("_level").distinct().collect())
        if not levels:
            break
        cands = _leveled_candidates(pending, targets, levels)
        best = materialize(
            cands.groupBy("id", "_level")
            .agg(F.min(F.struct("distance_km", "other_id")).alias("_b"))
            .select(
                F.col("id").alias("location_id"),
                F.col("_b.other_id").alias("nearest_location_id"),
                F.col("_b.distance_km").alias("distance_km"),
                "_level",
            ),
            "nearest",
        )
        done = best.where(F.col("distance_km") <= _level_radius(F.col("_level"))).drop("_level")
        settled.append(done)
        if levels == [MAX_LEVEL]:
            break  # the whole sphere was searched: places still pending have no other place
        pending = (
            pending.join(done.select("location_id"), "location_id", "left_anti")
            .where(F.col("_level") < MAX_LEVEL)
            .withColumn("_level", F.col("_level") + 1)
        )
    rep_nearest = members.sparkSession.createDataFrame(
        [], "location_id bigint, nearest_location_id bigint, distance_km double"
    )
    for s in settled:
        rep_nearest = rep_nearest.unionByName(s)
    # A place sharing its coordinates has a neighbour at distance 0: the smallest other id there.
    stacked = members.select(
        "location_id",
        F.when(F.col("location_id") == F.col("rep_id"), F.col("second_id"))
        .otherwise(F.col("rep_id"))
        .alias("_dup"),
        "rep_id",
    )
    joined = stacked.join(
        rep_nearest.withColumnRenamed("location_id", "rep_id"), "rep_id", "left"
    )
    return joined.select(
        "location_id",
        F.coalesce(F.col("_dup"), F.col("nearest_location_id")).alias("nearest_location_id"),
        F.when(F.col("_dup").isNotNull(), F.lit(0.0))
        .otherwise(F.col("distance_km"))
        .alias("distance_km"),
    ).where(F.col("nearest_location_id").isNotNull())


# Offsets from a cell to the cells that may hold a linked place, each unordered pair once:
# with a cell diagonal just under the link chord, linked places are at most two cells apart
# on each axis, and keeping only offsets that are positive in lexicographic order visits
# every pair of cells from one side.
_REACH = [
    (dx, dy, dz)
    for dx in range(-2, 3)
    for dy in range(-2, 3)
    for dz in range(-2, 3)
    if (dx, dy, dz) > (0, 0, 0)
]


def _cell_key(x: str, y: str, z: str) -> Column:
    return F.struct(F.col(x).alias("x"), F.col(y).alias("y"), F.col(z).alias("z"))


def _cell_links(located: DataFrame, link_km: float, side: float) -> DataFrame:
    """Pairs of distinct cells holding two places at most ``link_km`` apart."""
    cells = _cells(located, side)
    offsets = F.array(
        *[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _REACH]
    )
    probes = cells.select(
        F.col("_cx").alias("sx"),
        F.col("_cy").alias("sy"),
        F.col("_cz").alias("sz"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.explode(offsets).alias("_o"),
    ).select(
        "sx",
        "sy",
        "sz",
        "lat",
        "lon",
        (F.col("sx") + F.col("_o.a")).alias("_cx"),
        (F.col("sy") + F.col("_o.b")).alias("_cy"),
        (F.col("sz") + F.col("_o.c")).alias("_cz"),
    )
    targets = cells.select(
        "_cx", "_cy", "_cz", F.col("latitude").alias("olat"), F.col("longitude").alias("olon")
    )
    near = probes.join(targets, ["_cx", "_cy", "_cz"]).where(
        geo.haversine_km(F.col("lat"), F.col("lon"), F.col("olat"), F.col("olon")) <= link_km
    )
    return near.select(
        _cell_key("sx", "sy", "sz").alias("src"), _cell_key("_cx", "_cy", "_cz").alias("dst")
    ).distinct()


def proximity_components(points: DataFrame, link_km: float = LINK_KM) -> DataFrame:
    """Connected components of places linked by chains of distances <= ``link_km``.

    Places fall into cells of a 3-D grid whose diagonal is just under the link
    chord, so all places of one cell are linked to each other without being
    compared. Only places in different nearby cells are compared, and a link
    joins their two cells. Each cell goes by its smallest place id, and the graph
    of cells is settled in rounds that grow with the logarithm of its longest chain.
    Places at identical coordinates are collapsed first.
    """
    reps, members = collapse_duplicates(points)
    located = reps.withColumns(_unit_vector(F.col("latitude"), F.col("longitude")))
    angle = link_km / geo.EARTH_RADIUS_KM
    side = 2.0 * math.sin(angle / 2.0) / math.sqrt(3.0) * (1.0 - 1e-6)
    placed_reps = materialize(
        _cells(located, side).select(
            "location_id", _cell_key("_cx", "_cy", "_cz").alias("cell")
        ),
        "cells",
    )
    links = materialize(_cell_links(located, link_km, side), "cell_links")
    firsts = placed_reps.groupBy("cell").agg(F.min("location_id").alias("first"))
    ends = links.join(firsts.select(F.col("cell").alias("src"), F.col("first").alias("a")), "src")
    ends = ends.join(firsts.select(F.col("cell").alias("dst"), F.col("first").alias("b")), "dst")
    joined = connected_components(ends.select("a", "b"))
    labels = firsts.join(joined, firsts["first"] == joined["node"], "left").select(
        "cell", F.coalesce("component", "first").alias("label")
    )
    rep_labels = placed_reps.join(labels, "cell").select(
        F.col("location_id").alias("rep_id"), "label"
    )
    placed = members.join(rep_labels, "rep_id")
    sizes = placed.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return placed.join(sizes, "label").select(
        "location_id", F.col("label").alias("component_id"), "component_size"
    )


def name_groups(named: DataFrame, valid: DataFrame) -> DataFrame:
    """Name keys held by two or more places, with the widest distance between them.

    Distances are taken between distinct coordinates of the group only, after
    collapsing places that share coordinates.
    """
    groups = named.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.array_sort(F.collect_list("location_id")).alias("location_ids"),
    ).where(F.col("n_locations") >= 2)
    coords = (
        named.select("location_id", "name_key")
        .join(valid.select("location_id", "latitude", "longitude"), "location_id")
        .join(groups.select("name_key"), "name_key", "left_semi")
        .select("name_key", "latitude", "longitude")
        .distinct()
    )
    a = coords.select("name_key", F.col("latitude").alias("la"), F.col("longitude").alias("lo"))
    b = coords.select("name_key", F.col("latitude").alias("lb"), F.col("longitude").alias("lp"))
    pairs = a.join(b, "name_key").where(
        (F.col("la") < F.col("lb")) | ((F.col("la") == F.col("lb")) & (F.col("lo") < F.col("lp")))
    )
    widest = pairs.groupBy("name_key").agg(
        F.max(geo.haversine_km(F.col("la"), F.col("lo"), F.col("lb"), F.col("lp"))).alias(
            "max_distance_km"
        )
    )
    n_valid = coords.groupBy("name_key").agg(F.count(F.lit(1)).alias("_k"))
    out = groups.join(widest, "name_key", "left").join(n_valid, "name_key", "left")
    # Two valid places at the same coordinates are 0 km apart.
    shared = (
        named.select("location_id", "name_key")
        .join(valid.select("location_id"), "location_id")
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("_v"))
    )
    out = out.join(shared, "name_key", "left")
    widest_km = F.when(F.col("_v") >= 2, F.coalesce(F.col("max_distance_km"), F.lit(0.0)))
    return out.select("name_key", "n_locations", "location_ids", widest_km.alias("max_distance_km"))
