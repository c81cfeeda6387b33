"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Several independent trees branch the documents
by selected minwise tokens: a node holds the documents that chose the same tokens on
the way to it. Small nodes are compared exhaustively on minwise sketches; larger ones
branch again, twice per level so that similar documents do not lose each other. What
the trees bring together is then linked on the full sets.

With twelve trees, two documents of similarity 0.75 share no first-level node with
probability 0.25^12, and pass the sketch comparison (half of 60 minima equal) with
probability above 0.99999. Identical sets are joined first by a 128-bit digest, so a
group of copies is one document in the trees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm import text as T
from wxstar.llm.linking import linked_components
from wxstar.operators.components import connected_components
from wxstar.session import materialize

SHINGLE_WORDS = 5
PERCENT = 75
TREES = 12
LEVELS = ((0,), (1, 2), (3, 4))
FUNCTIONS = TREES * sum(map(len, LEVELS))
SMALL_NODE = 32

_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 32, (2, FUNCTIONS), np.uint32)
_PER_TREE = FUNCTIONS // TREES


def word_sets(chunk: T.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each row of a chunk."""
    return T.shingles(T.words(chunk), SHINGLE_WORDS)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles, component_id, kept.

    component_id is the smallest doc_id reachable over links of similarity 0.75 or more.
    A null or empty text has no shingles and is alone. A null doc_id is never linked and is
    kept. Repeated rows are one document; other columns are ignored.
    """
    sketches = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _sketch, "doc_id bigint, n_shingles bigint, low bigint, high bigint, sketch binary"
    )
    sketches = materialize(sketches, "sketches")
    same = ["n_shingles", "low", "high"]
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    first = usable.groupBy(same).agg(F.min("doc_id").alias("id"))
    classes = materialize(first, "classes")
    nodes = usable.join(classes, same).where("id = doc_id").select("id", "sketch").distinct()
    groups = _candidates(materialize(nodes, "nodes"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string"))
    # The candidates grow with the input: texts meet them in a shuffle at every size.
    members = texts.join(groups.hint("merge"), "id").select("group", "id", "text").distinct()
    found = linked_components(members, PERCENT, word_sets)
    labels = classes.join(found, classes.id == found.node, "left").select(
        *same, F.coalesce("component", "id").alias("component_id")
    )
    ids = sketches.join(labels, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return ids.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of every group, all columns kept.

    Rows that repeat the doc_id of a group's first document stay with it.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in T.chunks(batches):
        offsets, values = word_sets(chunk)
        sums = np.zeros((2, len(values) + 1), np.uint64)
        np.cumsum(values, out=sums[0, 1:])
        np.cumsum(T.mix(values ^ np.uint64(0xA5A5A5A5)), out=sums[1, 1:])
        digest = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).view(np.int64)
        short = (values >> np.uint64(32)).astype(np.uint32)
        minima = np.empty((len(offsets) - 1, FUNCTIONS), np.uint32)
        for k in range(FUNCTIONS):
            hashed = (short ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint32(1))
            minima[:, k] = T.row_minima(offsets, hashed ^ (hashed >> np.uint32(15)))
        yield pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), pa.array(np.diff(offsets)), *map(pa.array, digest), T.binary(minima)],
            ["doc_id", "n_shingles", "low", "high", "sketch"],
        )


def _candidates(nodes: DataFrame) -> DataFrame:
    """Sketches (id, sketch) to (id, group): a group holds all that may be linked."""
    frontier, edges = nodes.withColumn("path", F.lit(None).cast("bigint")), []
    for level, functions in enumerate(LEVELS):
        paths = materialize(
            frontier.mapInArrow(_branch(functions, level), "path bigint, id bigint"), "paths"
        )
        size = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("first"))
        shared = paths.join(size.where("n > 1"), "path")
        held = shared.join(nodes, "id").select("path", "id", "sketch", "n")
        held = materialize(held, "shared-nodes") if level + 1 < len(LEVELS) else held
        small = held.where(F.col("n") <= SMALL_NODE).select("path", "id", "sketch")
        edges.append(small.repartition("path").sortWithinPartitions("path").mapInArrow(
            _compare, "a bigint, b bigint"
        ))
        frontier = held.where(F.col("n") > SMALL_NODE).select("path", "id", "sketch")
    # Nodes that stay large on the last level are close copies: one group, settled on full sets.
    edges.append(shared.where(F.col("n") > SMALL_NODE).select(F.col("id").alias("a"), F.col("first").alias("b")))
    return connected_components(reduce(DataFrame.unionByName, edges)).select(F.col("node").alias("id"), F.col("component").alias("group"))


def _branch(functions: tuple[int, ...], level: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketch = _sketches(batch).astype(np.uint64)
            path = batch.column(batch.schema.get_field_index("path")).fill_null(0)
            path = path.to_numpy(zero_copy_only=False).view(np.uint64)
            out, ids = [], batch.column(batch.schema.get_field_index("id"))
            # The first level starts every tree; later ones go on in the tree of their path.
            trees = range(TREES) if level == 0 else [None]
            for tree in trees:
                own = (path & np.uint64(15)).astype(int) if tree is None else np.full(len(path), tree)
                for f in functions:
                    token = sketch[np.arange(len(path)), own * _PER_TREE + f]
                    step = T.mix(path ^ T.mix(token * np.uint64(64) + np.uint64(f + 1)))
                    out.append((step & ~np.uint64(15)) | own.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(out).view(np.int64)), pa.concat_arrays([ids] * len(out))],
                ["path", "id"],
            )

    return run


def _sketches(batch: pa.RecordBatch) -> np.ndarray:
    data, _ = T.column_bytes(batch.column(batch.schema.get_field_index("sketch")))
    return np.frombuffer(data.tobytes(), np.uint32).reshape(-1, FUNCTIONS)


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares all documents of each node; gives each one the first of its local class."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        batch = table.combine_chunks().to_batches()[0] if table.num_rows else batch
        path = batch.column(0).to_numpy(zero_copy_only=False)
        end = int(np.searchsorted(path, path[-1])) if len(path) else 0
        held = batch.slice(end)
        if end:
            yield _near(batch.slice(0, end))
    if held is not None and held.num_rows:
        yield _near(held)


def _near(batch: pa.RecordBatch) -> pa.RecordBatch:
    path, sketch = batch.column(0).to_numpy(zero_copy_only=False), _sketches(batch)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, SMALL_NODE):
        i = np.flatnonzero(path[:-step] == path[step:])
        if not len(i):
            break
        i = i[2 * (sketch[i] == sketch[i + step]).sum(1) >= FUNCTIONS]
        left.append(i)
        right.append(i + step)
    i, j = np.concatenate(left), np.concatenate(right)
    label, before = np.arange(len(path)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(path)))
    ids = batch.column(1)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(label[moved]))], ["a", "b"])
