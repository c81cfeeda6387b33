"""Benchmark passages in documents, found by the q-gram lemma and banded alignment.

Both sides are reduced to lower-case letters and digits, so that punctuation, markup and
line breaks do not count as edits. Every benchmark item is cut into overlapping pieces.
A region of text within ``k`` edits of a piece of ``n`` characters shares at least
n - q + 1 - k*q of its q-grams, all on diagonals no more than k apart; counting
shared q-grams in overlapping diagonal bands leaves few regions, and those are
aligned inside their band.

The benchmark is broadcast in blocks of bounded size, each compared with all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm import text as T

PIECE = 100
GRAM = 10
EDITS = 7  # of a whole piece; shorter items have their share
STRIDE = 25  # pieces start so often that every run of PIECE + STRIDE letters of an item holds one
SHORTEST = 40  # shorter items would match by chance with edits: only exact copies count
BLOCK_BYTES = 8 << 20
_SLOTS = 22  # bits of the first, coarse lookup

_KEPT = ~T.separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_WIDE = 1 << 20


@dataclass
class Pieces:
    """Pieces of benchmark items and an index from q-gram to (piece, offset)."""

    item: np.ndarray
    text: list[np.ndarray]
    coarse: np.ndarray
    grams: np.ndarray
    begin: np.ndarray
    piece: np.ndarray
    offset: np.ndarray


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, start_byte, end_byte, edits), one per document and leaked item.

    The span covers all matching pieces of the item in the document's UTF-8 text; edits are
    the fewest of any piece. Items of fewer than GRAM letters and digits match nothing. Null and empty texts match nothing; repeated rows repeat
    their leaks; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "doc_id bigint, item_id bigint, start_byte bigint, end_byte bigint, edits bigint"

    def search(index) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in T.chunks(batches):
                row, *found = _matches(chunk, index.value)
                columns = [chunk.column("doc_id").take(pa.array(row)), *map(pa.array, found)]
                names = ["doc_id", "item_id", "start_byte", "end_byte", "edits"]
                yield pa.RecordBatch.from_arrays(columns, names)

        return run

    parts = [rows.mapInArrow(search(index), schema) for index in _blocks(benchmark)]
    out = docs.sparkSession.createDataFrame([], schema)
    for part in parts:
        out = out.unionByName(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no piece of the benchmark, with all their columns."""

    def drop(index) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in T.chunks(batches):
                clean = np.ones(chunk.rows.num_rows, bool)
                clean[_matches(chunk, index.value)[0]] = False
                yield chunk.rows.filter(pa.array(clean))

        return run

    for index in _blocks(benchmark):
        docs = docs.mapInArrow(drop(index), docs.schema)
    return docs


def _blocks(benchmark: DataFrame) -> Iterator:
    """Broadcasts the items in blocks of about BLOCK_BYTES text."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES)
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield benchmark.sparkSession.sparkContext.broadcast(_index(part.toArrow()))


def _reduced(chunk: T.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters and digits of a chunk, where each stood, and the row offsets."""
    data = T.LOWER_CASE[chunk.data]
    at = np.flatnonzero(_KEPT[data])
    return data[at], at, np.searchsorted(at, chunk.offsets)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM characters from each position on."""
    n = len(data)
    if n < GRAM:
        return np.zeros(0, np.uint64)
    starts = np.arange(n - GRAM + 1)
    return T.Spans(data).hashes(starts, starts + GRAM)


def _index(items: pa.Table) -> Pieces:
    owner, texts = [], []
    for batch in items.to_batches():
        for chunk in T.chunks([batch]):
            data, _, offsets = _reduced(chunk)
            ids = chunk.column("item_id").to_pylist()
            for item, low, high in zip(ids, offsets[:-1], offsets[1:]):
                if high - low >= GRAM:
                    starts = {*range(low, max(high - PIECE, low) + 1, STRIDE), max(high - PIECE, low)}
                    texts += [data[s : min(s + PIECE, high)] for s in sorted(starts)]
                    owner += [-1 if item is None else item] * len(starts)
    each = [_grams(t) for t in texts]
    grams = np.concatenate(each) if each else np.zeros(0, np.uint64)
    piece = np.repeat(np.arange(len(each)), [len(g) for g in each])
    offset = np.concatenate([np.arange(len(g)) for g in each]) if each else piece
    order = np.argsort(grams, kind="stable")
    known, begin = np.unique(grams[order], return_index=True)
    coarse = np.zeros(1 << _SLOTS, bool)
    coarse[known >> np.uint64(64 - _SLOTS)] = True
    ends = np.append(begin, len(grams))
    return Pieces(np.array(owner, np.int64), texts, coarse, known, ends, piece[order], offset[order])


def _budget(size: np.ndarray) -> np.ndarray:
    return np.where(size < SHORTEST, 0, EDITS * size // PIECE)


def _matches(chunk: T.Chunk, index: Pieces) -> tuple[np.ndarray, ...]:
    """(row, item, first byte, end byte, edits) of each leaked item in each row."""
    none = tuple(np.zeros(0, np.int64) for _ in range(5))
    data, at, offsets = _reduced(chunk)
    h = _grams(data)
    hit = np.flatnonzero(index.coarse[h >> np.uint64(64 - _SLOTS)])
    if not len(hit) or not len(index.grams):
        return none
    gram = np.minimum(np.searchsorted(index.grams, h[hit]), len(index.grams) - 1)
    real = index.grams[gram] == h[hit]
    hit, gram = hit[real], gram[real]
    row = np.searchsorted(offsets, hit, "right") - 1
    inside = hit + GRAM <= offsets[row + 1]
    hit, gram, row = hit[inside], gram[inside], row[inside]
    many = index.begin[gram + 1] - index.begin[gram]
    entry = np.repeat(index.begin[gram] - np.cumsum(many) + many, many) + np.arange(many.sum())
    piece, row = index.piece[entry], np.repeat(row, many)
    # Diagonals are shifted to stay positive; bands of twice the needed width overlap by half.
    diagonal = np.repeat(hit, many) - index.offset[entry] + _WIDE
    size = np.array([len(t) for t in index.text], np.int64)
    need = size - GRAM + 1 - _budget(size) * GRAM
    width = 2 * EDITS + 2
    band = np.concatenate([diagonal // width * 2, (diagonal + width // 2) // width * 2 - 1])
    key = np.stack([np.tile(row, 2), np.tile(piece, 2), band])
    order = np.lexsort(key[::-1])
    key = key[:, order]
    edge = np.flatnonzero((np.diff(key, prepend=-1) != 0).any(0))
    shared = np.diff(np.append(edge, key.shape[1]))
    row, piece, band = key[:, edge][:, shared >= np.maximum(need, 1)[key[1, edge]]]
    if not len(row):
        return none
    low = np.where(band % 2, (band + 1) // 2 * width - width // 2, band // 2 * width) - _WIDE
    edits, start, end = _aligned(data, offsets, row, piece, low, low + width, index)
    good = edits <= _budget(size[piece])
    row, item = row[good], index.item[piece[good]]
    order = np.lexsort((item, row))
    row, item = row[order], item[order]
    if not len(row):
        return none
    edge = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=-2) != 0))
    first = at[np.minimum.reduceat(start[good][order], edge)] - chunk.offsets[row[edge]]
    last = at[np.maximum.reduceat(end[good][order], edge) - 1] + 1 - chunk.offsets[row[edge]]
    return row[edge], item[edge], first, last, np.minimum.reduceat(edits[good][order], edge)


def _aligned(
    data: np.ndarray, offsets: np.ndarray, row: np.ndarray, piece: np.ndarray,
    low: np.ndarray, high: np.ndarray, index: Pieces,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits from each piece to some text between two diagonals, and that text's span.

    All regions are aligned side by side, one character of their pieces per step. Cell c of a
    row stands for the text position (step + low - EDITS + c); the start of the best
    path travels with its cost.
    """
    left = low - EDITS
    cells = int((high - low).max()) + 2 * EDITS + 1
    size = np.array([len(index.text[p]) for p in piece])
    pieces = np.zeros((len(piece), int(size.max())), np.uint8)
    for i, p in enumerate(piece):
        pieces[i, : size[i]] = index.text[p]
    at = left[:, None] + np.arange(cells)
    begin, end = offsets[row][:, None], offsets[row + 1][:, None]
    far = 1 << 20
    # cost[c]: text read up to position at[c]; nothing of the piece is used yet, so any start is free.
    cost = np.where((at >= begin) & (at <= end), 0, far)
    origin = at.copy()
    best = np.full(len(piece), far)
    spans = np.zeros((2, len(piece)), np.int64)
    for step in range(pieces.shape[1]):
        here = at + step  # the character read on the diagonal
        known = (here >= begin) & (here < end)
        other = data[np.clip(here, 0, len(data) - 1)] != pieces[:, step, None]
        across = np.where(known, cost + other, far)
        skipped = np.full_like(cost, far)  # a character of the piece that the text lacks
        skipped[:, :-1] = cost[:, 1:] + 1
        shifted = np.concatenate([origin[:, 1:], origin[:, -1:]], 1)
        origin = np.where(skipped < across, shifted, origin)
        cost = np.minimum(across, skipped)
        # Characters that only the text has: a run to the right costs one each.
        level = cost - np.arange(cells)
        reach = np.minimum.accumulate(level, 1)
        source = np.maximum.accumulate(np.where(level == reach, np.arange(cells), 0), 1)
        cost = reach + np.arange(cells)
        origin = np.take_along_axis(origin, source, 1)
        cost = np.where(at + step + 1 <= end, cost, far)
        done = np.flatnonzero(size == step + 1)
        if len(done):
            c = cost[done].argmin(1)
            best[done] = cost[done, c]
            spans[0, done] = origin[done, c]
            spans[1, done] = at[done, c] + step + 1
    return best, spans[0], np.maximum(spans[1], spans[0] + 1)
