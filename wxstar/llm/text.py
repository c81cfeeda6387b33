"""Words, lines and their hashes over whole Arrow text columns, without per-row Python.

A text column is seen as one UTF-8 byte array with row offsets. Words are maximal
runs of bytes outside a separator table; a word's 64-bit hash is a difference of
running sums, so hashing costs a few vector operations per byte whatever the
number of words. Batches are cut into chunks of bounded size at row borders;
only a single text longer than the bound makes a longer chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
CACHED_BYTES = 1 << 17
_WIDEST = 1 << 12  # values of a row that is sorted together with others

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_RANDOM.integers(1, 1 << 62)) * 2 + 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHARACTER_STEP = np.uint64(int(_RANDOM.integers(1, 1 << 62)) * 2 + 1)
_POWERS: dict[int, np.ndarray] = {}


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over byte values that is true inside the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
LINE_END = separators((0x0A, 0x0A))
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, grown by doubling and kept per process."""
    known = _POWERS.get(base, np.ones(1, dtype=np.uint64))
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    _POWERS[base] = known if len(known) <= 4 * CHUNK_BYTES else known[: 2 * CHUNK_BYTES]
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its row offsets; null counts as empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    empty = b"" if "binary" in str(column.type) else ""
    column = column.fill_null(empty)
    kind = np.dtype(np.int64 if wide else np.int32)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind.itemsize)
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Chunk:
    """Some rows of a batch: the rows themselves, their text bytes and offsets."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def column(self, name: str) -> pa.Array:
        return self.rows.column(self.rows.schema.get_field_index(name))


def chunks(
    batches: Iterable[pa.RecordBatch], text: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[Chunk]:
    """Cuts batches at row borders into chunks of at most ``max_bytes`` (or one row)."""
    for batch in batches:
        data, offsets = column_bytes(batch.column(batch.schema.get_field_index(text)))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            part = offsets[row : end + 1]
            yield Chunk(batch.slice(row, end - row), data[part[0] : part[-1]], part - part[0])
            row = end


def parts(data: np.ndarray, offsets: np.ndarray, max_bytes: int = CACHED_BYTES) -> Iterator[Chunk]:
    """Cuts texts at row borders into parts whose working arrays stay in a processor's cache."""
    row = 0
    while row < len(offsets) - 1:
        end = max(int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1, row + 1)
        yield Chunk(None, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Spans:
    """Hashes of any spans of one byte array, from one pass of running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(_INVERSE, len(data) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Words:
    """Words of a chunk in text order: byte spans, the row each belongs to, the bytes seen."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    n_rows: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.n_rows).astype(np.int64)

    def first(self) -> np.ndarray:
        """Index of the first word of every row, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts())])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return Spans(self.data).hashes(self.starts, self.ends)

    def bytes_of(self, index: int) -> bytes:
        return self.data[self.starts[index] : self.ends[index]].tobytes()


def words(chunk: Chunk, between: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """Maximal runs of bytes outside ``between``, never across rows; A-Z lower-cased on demand."""
    data = LOWER_CASE[chunk.data] if lower else chunk.data
    inside = ~between[data]
    n = len(data)
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    before[chunk.offsets] = False
    starts = np.flatnonzero(inside & ~before[:n])
    after[chunk.offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    row = np.searchsorted(chunk.offsets, starts, "right") - 1
    return Words(data, starts, ends, row, len(chunk.offsets) - 1)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per row, as (row offsets, sorted hashes).

    A row with fewer words has its whole sequence as one shingle; one without words has none.
    """
    h, first = w.hashes(), w.first()
    counts = np.diff(first)
    n = len(h)
    total = np.zeros(n, np.uint64)
    left = first[1:][w.row] - np.arange(n)
    for k in range(min(size, n)):
        reach = n - k
        here = h[k:] * np.uint64(pow(_BASE, 3 * k + 1, 1 << 64))
        total[:reach] += np.where(left[:reach] > k, here, np.uint64(0))
    keep = (left >= size) | ((counts[w.row] < size) & (np.arange(n) == first[:-1][w.row]))
    return distinct(w.row[keep], mix(total[keep]), w.n_rows)


def distinct(row: np.ndarray, values: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values per row, as (row offsets, values); ``row`` must be ascending."""
    ranked = sorted_within(np.bincount(row, minlength=n_rows), values)
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = (ranked[1:] != ranked[:-1]) | (row[1:] != row[:-1])
    return np.concatenate([[0], np.cumsum(np.bincount(row[fresh], minlength=n_rows))]).astype(np.int64), ranked[fresh]


def sorted_within(sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values of each row in ascending order, for rows of the given sizes that follow one another.

    Short rows of about equal length are sorted together, as one matrix filled up with the largest value.
    """
    starts, ranked, width = np.cumsum(sizes) - sizes, values.copy(), 2
    for row in np.flatnonzero(sizes > _WIDEST):
        ranked[starts[row] : starts[row] + sizes[row]].sort()
    while width < 2 * min(sizes.max(initial=0), _WIDEST):
        rows = np.flatnonzero((sizes > width // 2) & (sizes <= width))
        if len(rows):
            inside = np.arange(width) < sizes[rows, None]
            at = (starts[rows, None] + np.arange(width))[inside]
            table = np.full(inside.shape, np.iinfo(values.dtype).max, values.dtype)
            table[inside] = values[at]
            table.sort(1)
            ranked[at] = table[inside]
        width *= 2
    return ranked


def characters(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive characters of each row, as (row offsets, hashes).

    A shorter row that is not empty has one hash, of all its characters.
    """
    codes, offsets = _characters(chunk)
    counts = np.diff(offsets)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    total = codes.copy()
    for k in range(1, min(size, len(codes))):
        total *= _CHARACTER_STEP
        total[:-k] += codes[k:]
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = offsets[short]
    whole = codes[first]
    for k in range(1, size - 1):
        longer = counts[short] > k
        whole[longer] = whole[longer] * _CHARACTER_STEP + codes[first[longer] + k]
    begins = np.ones(len(codes), bool)
    filled = counts > 0
    for k in range(1, size):
        begins[np.maximum(offsets[1:] - k, offsets[:-1])[filled]] = False
    begins[first] = True
    total[first] = whole
    return np.concatenate([[0], np.cumsum(many)]), mix(total[begins])


def _characters(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """A number for every character, A-Z as a-z, and the row offsets counted in characters."""
    data = LOWER_CASE[chunk.data]
    inner = (data & 0xC0) == 0x80
    tails, heads = np.flatnonzero(inner), np.flatnonzero(data >= 0xC0)
    codes = data[~inner].astype(np.uint64)
    at = heads - np.searchsorted(tails, heads)
    for k in range(1, 4):
        longer = heads + k < len(data)
        heads, at = heads[longer], at[longer]
        longer = inner[heads + k]
        heads, at = heads[longer], at[longer]
        codes[at] = codes[at] << np.uint64(8) | data[heads + k]
    return codes, chunk.offsets - np.searchsorted(tails, chunk.offsets)


def gathered(w: Words, chosen: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the chosen words one after another, and their offsets."""
    start, size = w.starts[chosen], (w.ends - w.starts)[chosen]
    offsets = np.concatenate([[0], np.cumsum(size)])
    return data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])], offsets


def hash_of(value: bytes) -> int:
    """The hash that `Words.hashes` gives a word of these bytes."""
    chunk = Chunk(None, np.frombuffer(value, np.uint8), np.array([0, len(value)]))
    return int(words(chunk, np.zeros(256, bool), lower=False).hashes()[0])


def row_sums(row: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """The sum of each row's values, as floating point also where there is none."""
    return np.bincount(row, values, n_rows).astype(float)


def row_minima(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The minimum of each row's values; rows without values get the largest value."""
    out = np.full(len(offsets) - 1, np.iinfo(values.dtype).max, values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.minimum.reduceat(values, offsets[:-1][filled])
    return out


def binary(parts: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional array."""
    parts = np.ascontiguousarray(parts)
    width = parts.dtype.itemsize * parts.shape[1]
    offsets = np.arange(len(parts) + 1, dtype=np.int32) * width
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(parts.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(parts), buffers)


def ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per row from one flat array cut at element offsets."""
    ends = (offsets * values.dtype.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values).tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
