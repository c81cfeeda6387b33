"""Neighbour search and proximity components against brute force on dense points.

The points are made up for the test: tight clusters (many places a few
hundred metres apart), chains with links just under and just over 50 km,
places at identical coordinates, and places near the poles and the date line.
"""

from __future__ import annotations

import math
import random

from tests.compare import assert_same_rows
from wxstar.functions.geo import EARTH_RADIUS_KM
from wxstar.operators import spatial


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dlmb = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlmb / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def _points():
    rng = random.Random(7)
    pts = []
    for lat, lon in [(48.85, 2.35), (-33.9, 151.2), (89.9, 10.0), (0.0, 179.99)]:
        for _ in range(40):
            pts.append((lat + rng.uniform(-0.05, 0.05), lon + rng.uniform(-0.05, 0.05)))
    # A chain along a meridian, links of about 44 km, then a gap of about 56 km.
    for i in range(6):
        pts.append((10.0 + i * 0.4, 20.0))
    pts.append((10.0 + 5 * 0.4 + 0.5, 20.0))
    pts += [(30.0, 30.0), (30.0, 30.0), (30.0, 30.0)]
    return [(i + 1, lat, lon) for i, (lat, lon) in enumerate(pts)]


def _components(pts, link_km=50.0):
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(pts):
        for b in pts[i + 1 :]:
            if _km(a[1:], b[1:]) <= link_km:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in pts:
        groups.setdefault(find(p[0]), []).append(p[0])
    return [(m, min(g), len(g)) for g in groups.values() for m in g]


def test_components_match_union_find(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "location_id bigint, latitude double, longitude double")
    got = spatial.proximity_components(df)
    assert_same_rows(got.collect(), _components(pts), got.columns)


def test_nearest_matches_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "location_id bigint, latitude double, longitude double")
    expected = []
    for a in pts:
        best = min((_km(a[1:], b[1:]), b[0]) for b in pts if b[0] != a[0])
        expected.append((a[0], best[1], best[0]))
    got = spatial.nearest_places(df)
    rows = sorted(got.collect())
    assert [r[0] for r in rows] == [e[0] for e in sorted(expected)]
    for r, e in zip(rows, sorted(expected)):
        assert abs(r[2] - e[2]) < 1e-6
        if r[1] != e[1]:
            # Only an exact tie in distance may pick another place; ties go to the smaller id.
            other = next(p for p in pts if p[0] == r[1])
            assert abs(_km(next(p for p in pts if p[0] == r[0])[1:], other[1:]) - e[2]) < 1e-9


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    """2,000 made-up places in a row, each linked to the next only."""
    from wxstar.operators import components

    rounds = []
    write = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, label: rounds.append(label) or write(df, label))
    edges = spark.range(1, 2000).selectExpr("(id * 7919) % 100003 AS a", "((id + 1) * 7919) % 100003 AS b")
    found = components.connected_components(edges).collect()
    assert len(found) == 2000 and len({r.component for r in found}) == 1
    assert found[0].component == min(r.node for r in found)
    assert len(rounds) <= 16
