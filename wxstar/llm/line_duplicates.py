"""Fuzzy duplicate lines: one line stays of every group of nearly equal lines.

Lines are sets of character shingles, short enough that a changed character leaves a line of
50 characters similar to what it was. MinHash signatures in nineteen bands of six rows bring
together lines of similarity 0.8 with probability 0.997, and of 0.85 with 0.9999. Lines that
share a band are a candidate group; inside each group exact Jaccard similarities decide, and
the lines that they connect are one component. Groups are not joined before that, as chance
meetings would chain unrelated lines together. The line that comes first by (doc_id, position)
stays.

Band keys travel as packed arrays, one row per chunk of text and bucket, so the shuffle
moves few rows; a line that repeats inside a chunk is sent once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm import text as T
from wxstar.llm.linking import linked_components
from wxstar.llm.packed import column_values, packed, runs
from wxstar.session import materialize

SHINGLE_CHARACTERS = 5
PERCENT = 80
BANDS, ROWS = 19, 6

_SLOTS = BANDS * ROWS
_DONORS = np.random.Generator(np.random.PCG64(11)).integers(0, _SLOTS, (64, _SLOTS))
_PACKED = "bucket int, keys binary, lines binary, docs binary, positions binary, places binary"


def character_shingles(chunk: T.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The character shingles of each row of a chunk, repeats included."""
    return T.characters(chunk, SHINGLE_CHARACTERS)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with repeated lines taken out of ``text``, and n_removed_lines.

    Lines are cut at line feeds; those of white space only stay. A document may become empty but
    never goes. Null texts and rows without a doc_id stay as they are; rows that repeat a
    doc_id lose the same lines. All other columns are kept as they are.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(_signed(buckets), _PACKED).repartition(buckets, "bucket")
    found = packed.sortWithinPartitions("bucket").mapInArrow(
        _meet, "line bigint, group bigint, doc_id bigint, position int"
    )
    found = materialize(found, "line-meetings")
    groups = found.where("group is not null").select(F.col("line").alias("id"), "group").distinct()
    lines = texts.mapInArrow(_lines, "id bigint, doc_id bigint, position int, text string")
    held = materialize(lines.join(groups.select("id").distinct(), "id"), "banded-lines")
    members = held.groupBy("id").agg(F.min("text").alias("text")).join(groups, "id")
    classes = linked_components(members.select("group", "id", "text"), PERCENT, character_shingles)
    places = found.where("group is null").select("line", "doc_id", "position").unionByName(
        held.select(F.col("id").alias("line"), "doc_id", "position")
    )
    places = places.distinct().join(classes, F.col("line") == F.col("node"), "left").select(
        F.coalesce("component", "line").alias("component"), "doc_id", "position"
    )
    places = materialize(places, "line-places")
    first = places.groupBy("component").agg(F.min(F.struct("doc_id", "position")).alias("first"))
    extra = places.join(first, "component").where(F.struct("doc_id", "position") != F.col("first"))
    removed = extra.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("position").alias("removed"))
    parts = F.filter(
        F.split("text", "\n", -1), lambda _, i: ~F.array_contains(F.col("removed"), i.cast("int"))
    )
    kept = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(parts, "\n"))
    count = F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("bigint")
    joined = docs.join(removed, docs["doc_id"] == removed["of_doc"], "left")
    columns = [kept.alias("text") if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*columns, count.alias("n_removed_lines"))


def _worded_lines(chunk: T.Chunk) -> tuple[T.Words, np.ndarray, np.ndarray]:
    """Lines that hold a word, their hashes, and their positions in their texts."""
    lines = T.words(chunk, T.LINE_END)
    filled = np.concatenate([[0], np.cumsum(~T.WHITE_SPACE[lines.data])])
    worded = filled[lines.ends] > filled[lines.starts]
    hashes = lines.hashes()[worded].view(np.int64)
    lines = T.Words(lines.data, lines.starts[worded], lines.ends[worded], lines.row[worded], lines.n_rows)
    breaks = np.flatnonzero(chunk.data == 10)
    before = np.searchsorted(breaks, chunk.offsets[lines.row])
    return lines, hashes, (np.searchsorted(breaks, lines.starts) - before).astype(np.int32)


def _signed(buckets: int) -> Callable:
    """Band keys of the distinct lines, and the places of all lines, dealt to buckets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in T.chunks(batches):
            lines, hashes, position = _worded_lines(chunk)
            if not len(hashes):
                continue
            ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)[lines.row]
            known, first = np.unique(hashes, return_index=True)
            data, offsets = T.gathered(lines, first, lines.data)
            keys = np.concatenate([_band_keys(part) for part in T.parts(data, offsets)], axis=1).ravel()
            # Half of a key is enough inside a bucket: lines that meet are compared anyway.
            halves = (keys >> np.uint64(32)).astype(np.uint32)
            banded = packed(
                keys % np.uint64(buckets), buckets, ["keys", "lines"], halves, np.tile(known, BANDS)
            )
            own = hashes.view(np.uint64) % np.uint64(buckets)
            placed = packed(own, buckets, ["docs", "positions", "places"], ids, position, hashes)
            yield pa.RecordBatch.from_arrays(
                [*banded.columns, *placed.columns[1:]], [*banded.schema.names, *placed.schema.names[1:]]
            )

    return run


def _band_keys(lines: T.Chunk) -> np.ndarray:
    """The keys of every line, one row per band."""
    minima = _signatures(*character_shingles(lines))
    keys = np.zeros((BANDS, len(minima)), np.uint64)
    for k in range(ROWS):
        keys = T.mix(keys + minima[:, k::ROWS].T)
    return keys + np.arange(BANDS, dtype=np.uint64)[:, None]


def _signatures(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: every shingle falls into one slot, which keeps its least hash.

    An empty slot takes the value of another one, in an order that is the same for all lines.
    """
    rows = len(offsets) - 1
    # The upper half of a hash, scaled to the slots: much cheaper than a division.
    slot = (shingles >> np.uint64(32)) * np.uint64(_SLOTS) >> np.uint64(32)
    least = np.full((rows, _SLOTS), np.iinfo(np.uint64).max, np.uint64)
    at = np.repeat(np.arange(rows) * _SLOTS, np.diff(offsets)) + slot.astype(np.int64)
    np.minimum.at(least.reshape(-1), at, shingles)
    filled = least.copy()
    row, column = np.nonzero(least == np.iinfo(np.uint64).max)
    for donor in _DONORS:
        if not len(row):
            break
        given = least[row, donor[column]]
        filled[row, column] = given
        still = given == np.iinfo(np.uint64).max
        row, column = row[still], column[still]
    return filled


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket: groups of lines that share a band key, and the places of lines that repeat exactly."""
    for table in runs(batches, "bucket"):
        yield from _met(table)


def _met(table: pa.Table) -> Iterator[pa.RecordBatch]:
    names = ["line", "group", "doc_id", "position"]
    keys, lines = column_values(table, "keys", np.uint32), column_values(table, "lines", np.int64)
    order = np.lexsort((lines, keys))
    keys, lines = keys[order], lines[order]
    fresh = np.diff(keys.astype(np.int64), prepend=-1) != 0
    once = fresh | (np.diff(lines, prepend=0) != 0)
    fresh, lines = fresh[once], lines[once]
    begin = np.flatnonzero(fresh)
    many = np.diff(np.append(begin, len(lines)))
    # A group is named by its members, so lines that meet in several bands are compared once.
    named = np.add.reduceat(T.mix(lines.view(np.uint64)), begin) if len(begin) else lines.view(np.uint64)
    groups = np.repeat(named.view(np.int64), many)
    met = np.unique(np.stack([lines, groups])[:, np.repeat(many > 1, many)], axis=1)
    empty = pa.nulls(met.shape[1], pa.int64())
    yield pa.RecordBatch.from_arrays([*map(pa.array, met), empty, pa.nulls(len(empty), pa.int32())], names)
    lines, docs, positions = column_values(table, "places", np.int64), column_values(table, "docs", np.int64), column_values(table, "positions", np.int32)
    order = np.argsort(lines, kind="stable")
    ranked = lines[order]
    twin = np.zeros(len(ranked), bool)
    twin[1:] = ranked[1:] == ranked[:-1]
    twin[:-1] |= twin[1:]
    order = order[twin]
    yield pa.RecordBatch.from_arrays(
        [pa.array(lines[order]), pa.nulls(len(order), pa.int64()), pa.array(docs[order]), pa.array(positions[order])], names
    )


def _lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct compared lines of each chunk with their first place."""
    for chunk in T.chunks(batches):
        lines, hashes, position = _worded_lines(chunk)
        known, first = np.unique(hashes, return_index=True)
        data, offsets = T.gathered(lines, first, chunk.data)
        text = pa.Array.from_buffers(
            pa.string(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.tobytes())]
        )
        ids = chunk.column("doc_id").take(pa.array(lines.row[first]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(known), ids, pa.array(position[first]), text], ["id", "doc_id", "position", "text"]
        )
