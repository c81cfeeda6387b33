"""Hard negatives against all scores computed one by one."""

import math
import random

import pytest
from pyspark.sql import functions as F

from wxstar.llm import negatives as N

SCHEMA = "vec_id bigint, embedding array<float>, label int, score int, rank int"


def expected(rows, every, positives=5, negatives=3, low=50, high=95):
    valid = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, v, label in valid:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, u)), j, k) for j, u, k in valid if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and -low * p <= -100 * s[0] <= -high * p][:negatives]
            out += [(i, j, r, n, -p, -s) for r, (s, n, _) in enumerate(fit, 1)]
    return sorted(out)


def made(seed, n=400, dims=6):
    """Made-up vectors around a few centres, many of them equal."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(5)]
    rows = []
    for i in range(n):
        label = rng.randrange(5)
        spread = rng.choice([0, 0, 0.1, 0.6])
        rows.append((i, [float(int(64 * rng.gauss(x, spread))) / 64 for x in centres[label]], rng.choice([label, 1]), 0, 0))
    return rows


@pytest.mark.parametrize("block,every", [(2000, 7), (9, 10)])
def test_equals_all_scores(spark, monkeypatch, block, every):
    monkeypatch.setattr(N, "ANCHORS", block)
    monkeypatch.setattr(N, "ROWS", 50)
    rows = made(block)
    got = N.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % every == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, every) != []


def test_bounds_spare_scores_without_changing_them():
    import numpy as np

    rng = np.random.default_rng(1)
    centres = rng.normal(0, 300, (8, 4)).round()
    vectors = centres[rng.integers(0, 8, 200)] + rng.integers(-3, 4, (200, 4))
    tree = N.spanning_tree(np.arange(40), np.zeros(40), vectors[:40])
    low = np.full(40, 50_000.0)
    scores = N._scores(tree, vectors, np.ones((40, 200), bool), low, low * 2)
    exact = vectors[:40] @ vectors.T
    inside = (exact >= 50_000) & (exact <= 100_000)
    assert (scores[inside] == exact[inside]).all() and np.isnan(scores).mean() > 0.4


def test_odd_rows_and_empty_tables(spark):
    nan = float("nan")
    rows = made(3, 60) + [
        (None, [1.0] * 6, 1, 0, 0), (100, None, 1, 0, 0), (101, [1.0] * 6, None, 0, 0), (102, [nan] * 6, 1, 0, 0),
        (103, [1.0, None], 2, 0, 0), (110, [float("inf")] * 6, 1, 0, 0), (120, [1.0, 2.0], 2, 0, 0), (130, [], 2, 0, 0),
        (141, [1.0] * 9, 3, 0, 0), (141, [1.0] * 9, 3, 0, 0),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, N.hard_negatives(docs, F.col("vec_id") % 10 == 0).collect())) == expected(rows, 10)
    assert N.hard_negatives(docs.limit(0), F.col("vec_id") % 10 == 0).count() == 0
