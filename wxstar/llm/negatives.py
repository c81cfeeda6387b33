"""Hard negatives: rows of another label that score almost as high for an anchor as its positives.

Anchors are joined into a minimum spanning tree. A candidate's score at an anchor differs from
its score at the tree parent by at most the length of the edge times the candidate's norm, so
bounds travel down the tree, and only candidates whose bounds meet the window in which an anchor
still looks for rows are scored exactly. The window narrows while better rows turn up.

Anchors are taken in blocks of bounded size. Every block goes to the tasks twice, first to find
positives in all rows and then, with their scores, negatives. A task hands on no more than the best rows
of each anchor, so nothing grows with the rows of one label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxstar.session import materialize

ANCHORS = 2000
"""Anchors of a block, about."""
ROWS = 1024
"""Candidates that a task scores at a time."""


@dataclass
class Tree:
    """Anchors with the tree over them: the parent of each, the edge's length, and anchors by depth."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    levels: list[np.ndarray]


@dataclass
class Search:
    """What to look for: the best ``many`` rows with a score from low to high, per anchor and window."""

    same_label: bool
    many: int
    low: np.ndarray
    high: np.ndarray


def _matrix(column: pa.Array, scale: float, width: int | None = None) -> np.ndarray:
    """Scaled vectors rounded down; shorter ones are filled up with zeros, longer ones cut to ``width``."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    if len(sizes) and (sizes == width).all():
        return values.reshape(len(sizes), width)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), width))
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    n, squares = len(vectors), (vectors**2).sum(1)
    parent, depth, gap = np.full(n, -1), np.zeros(n, int), np.full(n, np.inf)
    outside, here = np.ones(n, bool), 0
    for _ in range(n - 1):
        outside[here] = False
        distance = np.maximum(squares + squares[here] - 2 * (vectors @ vectors[here]), 0)
        closer = outside & (distance < gap)
        gap[closer], parent[closer] = distance[closer], here
        here = int(np.argmin(np.where(outside, gap, np.inf)))
        depth[here] = depth[parent[here]] + 1
    levels = [np.flatnonzero(depth == d) for d in range(depth.max(initial=0) + 1)]
    return Tree(ids, labels, vectors, parent, np.sqrt(np.where(parent < 0, 0, gap)), levels)


def _scores(tree: Tree, vectors: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Scores of the rows at every anchor where ``wanted`` and possibly within low..high, else NaN."""
    norms = np.sqrt((vectors**2).sum(1))
    least = np.repeat((vectors @ tree.vectors[0])[None], len(tree.ids), 0)
    most, scores = least.copy(), np.full(least.shape, np.nan)
    for depth, level in enumerate(tree.levels):
        if depth:
            # One more than the bound makes up for rounding.
            reach = tree.edge[level][:, None] * norms * (1 + 1e-12) + 1
            least[level] = least[tree.parent[level]] - reach
            most[level] = most[tree.parent[level]] + reach
        near = wanted[level] & (most[level] >= low[level, None]) & (least[level] <= high[level, None])
        anchors, rows = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if len(rows):
            at = np.ix_(level[anchors], rows)
            exact, near = tree.vectors[level[anchors]] @ vectors[rows].T, near[np.ix_(anchors, rows)]
            scores[at] = np.where(near, exact, np.nan)
            least[at], most[at] = np.where(near, exact, least[at]), np.where(near, exact, most[at])
    return scores


def _first(slot: np.ndarray, score: np.ndarray, row: np.ndarray, many: int) -> tuple[np.ndarray, ...]:
    """The first ``many`` of each slot by descending score, then ascending row id."""
    order = np.lexsort((row, -score, slot))
    slot = slot[order]
    keep = np.arange(len(slot)) - np.searchsorted(slot, slot) < many
    return slot[keep], score[order][keep], row[order][keep]


def _best(rows: DataFrame, tree: Tree, search: Search, scale: float) -> DataFrame:
    """slot (anchor * windows + window), rank, row_id and score of the rows that ``search`` is after."""
    windows, many = search.low.shape[1], search.many

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64)
        low = search.low.copy()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                ids, labels, column = batch.slice(start, ROWS).columns
                ids = ids.to_numpy()
                vectors = _matrix(column, scale, tree.vectors.shape[1])
                wanted = (labels.to_numpy() == tree.labels[:, None]) == search.same_label
                wanted &= ids != tree.ids[:, None]
                scores = _scores(tree, vectors, wanted, low.min(1), search.high.max(1))
                parts = [found]
                for w in range(windows):
                    inside = (scores >= low[:, w, None]) & (scores <= search.high[:, w, None])
                    anchors = np.flatnonzero(inside.any(1))
                    here = np.where(inside[anchors], scores[anchors], -np.inf)
                    if len(ids) > many:
                        here[here < np.partition(here, -many, 1)[:, -many, None]] = -np.inf
                    a, r = np.nonzero(here > -np.inf)
                    parts.append((anchors[a] * windows + w, here[a, r], ids[r]))
                found = _first(*map(np.concatenate, zip(*parts)), many)
                full = np.flatnonzero(np.bincount(found[0], minlength=low.size) == many)
                low.ravel()[full] = found[1][np.searchsorted(found[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[0]), pa.array(found[1].astype(np.int64)), pa.array(found[2])], ["slot", "score", "row_id"]
        )

    best = rows.mapInArrow(run, "slot bigint, score bigint, row_id bigint")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "row_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many)


def _mined(rows: DataFrame, tree: Tree, positives: int, negatives: int, percent: tuple[int, int], scale: float) -> DataFrame:
    """The hard negatives of one block of anchors."""
    n = len(tree.ids)
    anywhere = np.full((n, 1), np.inf)
    found = _best(rows, tree, Search(True, positives, -anywhere, anywhere), scale).toArrow()
    slot, rank, score, row = (found[c].to_numpy() for c in ("slot", "rank", "score", "row_id"))
    low, high = np.full((n, positives), np.inf), np.full((n, positives), -np.inf)
    low[slot, rank - 1], high[slot, rank - 1] = -(-percent[0] * score // 100), percent[1] * score // 100
    pairs = pa.table({
        "slot": slot * positives + rank - 1, "anchor_id": tree.ids[slot], "positive_id": row, "positive_score": score,
    })
    best = _best(rows, tree, Search(False, negatives, low, high), scale)
    return best.join(F.broadcast(rows.sparkSession.createDataFrame(pairs)), "slot").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
    percent: tuple[int, int] = (50, 95), scale: float = 256.0,
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels within a range of its score.

    ``vectors`` has vec_id, embedding and label; ``anchor`` says which rows are anchors. The score of two
    rows is the inner product of their vectors, each component being floor(scale * x); higher ones come
    first, ties by smaller vec_id. An anchor's positives are the first ``positives`` other rows of
    its label. Their negatives are the first ``negatives`` rows of other labels that score
    between the two percentages of the positive's score, both included.

    Rows with a null id, label, vector or component, or one that is not finite, take no part.
    Missing components of a shorter vector count as 0. A repeated row stands for itself, so it can fill
    two ranks; an anchor that is repeated counts once. Scores are exact below 2^53. Other
    columns are ignored; without anchors there are no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    valid = vectors.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    columns = [F.col("vec_id").cast("bigint"), F.xxhash64("label").alias("label"), "embedding"]
    rows = valid.select(*columns)
    single = valid.where(anchor).select(*columns).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a"))
    anchors = materialize(single.select("vec_id", "a.label", "a.embedding"), "anchors")
    blocks = -(-anchors.count() // ANCHORS)
    found = []
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if part.num_rows:
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            tree = spanning_tree(ids, labels, _matrix(part["embedding"].chunk(0), scale))
            found.append(materialize(_mined(rows, tree, positives, negatives, percent, scale), "hard-negatives"))
    schema = (
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    )
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
