"""Columns of numbers that travel through a shuffle as one binary value per chunk and bucket.

A chunk of text yields millions of small keys. Dealt out as rows they would cost far more than
the work on them; packed by bucket they are a few rows that Spark moves and sorts as usual.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from wxstar.llm.text import column_bytes, ragged


def packed(bucket: np.ndarray, buckets: int, names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with each column's values of that bucket as one binary."""
    bucket = bucket.astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    offsets = np.searchsorted(bucket[order], np.arange(buckets + 1))
    values = [ragged(c[order], offsets) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), *values], ["bucket", *names])


def column_values(table: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    """All values of a packed column, row after row; null rows have none."""
    parts = table.to_batches() if isinstance(table, pa.Table) else [table]
    column = (column_bytes(p.column(p.schema.get_field_index(name)))[0] for p in parts)
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(c.tobytes(), kind) for c in column)])


def runs(batches: Iterable[pa.RecordBatch], name: str) -> Iterator[pa.Table]:
    """Rows of sorted batches, all of one value of ``name`` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(values[1:] != values[:-1]) + 1
        for low, high in zip([0, *edges], [*edges, len(values)]):
            if held and high > low and held[0].column(name)[0].as_py() != values[low]:
                yield pa.Table.from_batches(held)
                held = []
            if high > low:
                held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)
