"""Passages that repeat across documents, by sparse suffix arrays.

A suffix is kept only where the hash of the next 20 words is the least among 31
neighbouring places, so equal passages keep suffixes at equal places: any 50 words in a
row hold one. Suffixes whose first words occur in one document only are dropped. The others
are sorted and compared with their neighbours over 50 words; then the same is done with
each suffix extended by one, two, up to thirty words to the left. A place is thus reported
exactly if it lies in 50 words that some other document has as well.

The first pass moves 20 bytes per kept suffix; only suffixes that met another one get
their surrounding words, from the texts joined to them by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstar.llm import text as T
from wxstar.llm.packed import column_values, packed, runs
from wxstar.session import materialize

PASSAGE = 50
HEAD = 20
SPREAD = PASSAGE - HEAD + 1


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, start_word, end_word): passages of 50 words or more that other documents share.

    Words are lower-cased and cut at white space. Passages that overlap are one. Null and
    short texts and null doc_ids have none; rows that repeat a doc_id are one document
    and do not repeat each other. Documents without such a passage are absent.
    """
    rows = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heads = rows.mapInArrow(_heads(buckets), "bucket int, heads binary, docs binary, places binary")
    met = heads.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _shared_heads, "doc_id bigint, places binary"
    )
    wanted = met.groupBy("doc_id").agg(F.collect_list("places").alias("parts"))
    wanted = materialize(wanted.select("doc_id", F.array_join(F.transform("parts", F.hex), "").alias("places")), "suffixes")
    around = rows.join(wanted, "doc_id").mapInArrow(_surroundings, "head bigint, doc_id bigint, place int, words binary")
    spans = around.repartition(buckets, "head").sortWithinPartitions("head").mapInArrow(
        _repeats, "doc_id bigint, start bigint, stop bigint"
    )
    order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") <= reached, 0).otherwise(1)
    island = F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = spans.withColumn("apart", apart).withColumn("island", island)
    return spans.groupBy("doc_id", "island").agg(
        F.min("start").alias("start_word"), F.max("stop").alias("end_word")
    ).drop("island")


def _running(values: np.ndarray, size: int, best: Callable) -> np.ndarray:
    """The best of each ``size`` values in a row, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def _kept(w: T.Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of a chunk that keep their suffix, and the hash of the words there."""
    h = w.hashes()
    n = len(h)
    if n < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(h * T.powers(0x9E3779B97F4A7C15, n), out=sums[1:])
    last = n - HEAD + 1
    inverse = T.powers(pow(0x9E3779B97F4A7C15, -1, 1 << 64), n)[:last]
    heads = T.mix((sums[HEAD:] - sums[:last]) * inverse)
    least = _running(heads, SPREAD, np.minimum)
    # A window of 50 words that runs into the next text keeps nothing.
    least = np.where(w.row[: len(least)] == w.row[PASSAGE - 1 :], least, 0)
    edge = np.zeros(SPREAD - 1, np.uint64)
    chosen = _running(np.concatenate([edge, least, edge]), SPREAD, np.maximum)
    kept = np.flatnonzero(chosen == heads)
    return kept, heads[kept]


def _heads(buckets: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in T.chunks(batches):
            w = T.words(chunk)
            kept, heads = _kept(w)
            row = w.row[kept]
            ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)[row]
            places = (kept - w.first()[row]).astype(np.int32)
            yield packed(heads % np.uint64(buckets), buckets, ["heads", "docs", "places"], heads, ids, places)

    return run


def _shared_heads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places whose head stands in more than one document, by document."""
    for table in runs(batches, "bucket"):
        heads, docs = column_values(table, "heads", np.uint64), column_values(table, "docs", np.int64)
        places = column_values(table, "places", np.int32)
        shared = _in_two(heads, docs)
        docs, places = docs[shared], places[shared]
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        begin = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, int)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[begin]), T.ragged(places, np.append(begin, len(docs)))], ["doc_id", "places"]
        )


def _in_two(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each key stands with more than one document."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    end = np.append(begin[1:], len(keys))
    out = np.zeros(len(keys), bool)
    out[order] = np.repeat(docs[begin] != docs[end - 1], end - begin) if len(keys) else False
    return out


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each kept suffix: 30 to the left and 50 to the right, two bytes each."""
    width = SPREAD - 1 + PASSAGE
    for chunk in T.chunks(batches):
        w = T.words(chunk)
        first = w.first()
        hexed = chunk.column("places").to_pylist()
        places = [np.frombuffer(bytes.fromhex(x), np.int32) for x in hexed]
        row = np.repeat(np.arange(len(places)), [len(p) for p in places])
        place = np.concatenate(places).astype(np.int64)
        # Rows that repeat a doc_id with another text may be shorter.
        fits = place + HEAD <= w.counts()[row]
        row, place = row[fits], place[fits]
        h = w.hashes()
        at = (first[row] + place)[:, None] + np.arange(1 - SPREAD, PASSAGE)
        inside = (at >= first[row][:, None]) & (at < first[row + 1][:, None])
        short = np.where(inside, (h >> np.uint64(48)).astype(np.uint16)[np.clip(at, 0, len(h) - 1)] | 1, 0)
        head = np.zeros(len(row), np.uint64)
        for k in range(HEAD):
            head = T.mix(head + h[(first[row] + place) + k])
        for low in range(0, max(len(row), 1), 5000):
            part = slice(low, low + 5000)
            ids = chunk.column("doc_id").take(pa.array(row[part]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(head[part].view(np.int64)), ids, pa.array(place[part].astype(np.int32)),
                    T.binary(short[part].astype(np.uint16).reshape(-1, width)),
                ],
                ["head", "doc_id", "place", "words"],
            )


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts suffixes of equal head, from each start to the left, and reports equal neighbours."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for table in runs(batches, "head"):
        held += table.to_batches()
        rows += table.num_rows
        if rows >= 20_000:
            yield _extended(held)
            held, rows = [], 0
    if held:
        yield _extended(held)


def _extended(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts)
    head, docs, place = (table.column(k).to_numpy() for k in ("head", "doc_id", "place"))
    words = column_values(table, "words", np.uint16).reshape(len(head), -1)
    base = 0xD6E8FEB86659FD93
    sums = np.zeros((len(head), words.shape[1] + 1), np.uint64)
    np.cumsum(words * T.powers(base, words.shape[1]), axis=1, out=sums[:, 1:])
    inverse = T.powers(pow(base, -1, 1 << 64), SPREAD)
    start, stop = np.full(len(head), 1 << 40), np.zeros(len(head), np.int64)
    for at in range(SPREAD):
        whole = np.flatnonzero((words[:, at] > 0) & (words[:, at + PASSAGE - 1] > 0))
        suffix = (sums[whole, at + PASSAGE] - sums[whole, at]) * inverse[at]
        same = whole[_in_two(T.mix(suffix ^ T.mix(head[whole].view(np.uint64))), docs[whole])]
        begin = place[same].astype(np.int64) + at - (SPREAD - 1)
        start[same] = np.minimum(start[same], begin)
        stop[same] = np.maximum(stop[same], begin + PASSAGE)
    found = stop > 0
    return pa.RecordBatch.from_arrays([*map(pa.array, (docs[found], start[found], stop[found]))], ["doc_id", "start", "stop"])
