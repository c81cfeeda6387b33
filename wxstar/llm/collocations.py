"""Word sequences that stand together far more often than their parts would by chance.

Frequent phrases are found by Toivonen's method. A sample proposes phrases; one pass over all
texts counts these together with their negative border, the phrases that are no proposal
themselves while both their shorter parts are. A frequent phrase that this pass leaves out
contains one that failed: a phrase of the border that turned out to be frequent. So a second
pass, made only after failures, counts every phrase around them, and nothing frequent is left.
All counts are exact, whatever the sample held.

Proposals reach the tasks as a bit table of fixed size that is indexed by phrase hash. Phrases that
share a bit with a proposal are counted as well, so a full table costs time and never a phrase.
Phrases are told apart by 64-bit hashes until the frequent ones are spelled out. For that, a task picks
occurrences at random, the more rarely the more frequent a phrase is, so each comes up about three
times in the whole corpus. Phrases that never came up are looked for again, more closely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstar.llm import text as T
from wxstar.session import materialize

SAMPLED = 16
"""One document in so many is part of the sample."""
CAUTION = 2
"""The sample proposes phrases from this fraction of the expected count on, so few are missed."""
TABLE_BITS = 26
"""The proposals' table has 2^26 bits: 8 MB."""
LEVEL_BITS = 21
"""The table of how frequent phrases are has 2^21 bytes."""
HELD = 1 << 22
"""Phrases that a task holds before it counts and hands them on."""
BATCH = 1 << 16
"""Phrases that a task hands on at once."""
SPELLED_SLOTS = 1 << 20
"""Phrases that a task remembers as spelled. One that it forgets may be spelled again."""

PIECE_ENDS = T.separators((0x0A, 0x0D))
PIECE_ENDS[list(b".,;:!?")] = True
BETWEEN = PIECE_ENDS | T.separators((0x20, 0x20), (0x09, 0x09))

_PLACES = np.random.Generator(np.random.PCG64(77)).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(64 - TABLE_BITS)


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> _SHIFT
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _table(hashes: DataFrame) -> np.ndarray:
    """The bit table of a ``phrase`` column; at most 2^20 rows reach the driver."""
    slot = F.shiftrightunsigned("phrase", 64 - TABLE_BITS)
    words = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")
    ).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _tables(hashes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables by the upper and by the lower half of the hashes; few other phrases are in both."""
    return _table(hashes), _table(hashes.select(F.shiftleft("phrase", 32).alias("phrase")))


def _levels(counts: DataFrame) -> np.ndarray:
    """By phrase hash, 2 to this power is the lowest count of the phrases there; 0 where none is."""
    slot = F.shiftrightunsigned("phrase", 64 - LEVEL_BITS).cast("int").alias("slot")
    rows = counts.groupBy(slot).agg(F.min(F.greatest(F.floor(F.log2("n")), F.lit(1))).cast("byte").alias("level")).toArrow()
    levels = np.zeros(1 << LEVEL_BITS, np.uint8)
    levels[rows["slot"].to_numpy()] = rows["level"].to_numpy()
    return levels


class _Phrases:
    """Hashes of all phrases of a chunk by their number of words; ``fits`` tells which lie in one piece.

    Hashes of two words and more are odd numbers, the others even ones.
    """

    def __init__(self, chunk: T.Chunk, longest: int):
        self.words = w = T.words(chunk, BETWEEN)
        self.seeds = chunk.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)
        piece = np.cumsum(PIECE_ENDS[w.data])[w.starts] + w.row if len(w.row) else w.row
        h, total, n = w.hashes(), self.seeds[w.row], len(w.row)
        self.hashes, self.fits = [T.mix(total) & ~np.uint64(1)], [np.ones(n, bool)]
        for k in range(1, longest + 1):
            reach = max(n - k + 1, 0)
            total = total[:reach] + h[k - 1 :][:reach] * _PLACES[k]
            self.hashes.append(T.mix(total) | np.uint64(1) if k > 1 else T.mix(total) & ~np.uint64(1))
            self.fits.append(piece[:reach] == piece[k - 1 :][:reach])


def _tallied(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The distinct hashes in ``held`` with their numbers, in small batches; empties ``held``.

    They are sorted in place, so that little more memory is needed than the hashes take.
    """
    hashes = np.concatenate([np.zeros(0, np.uint64), *held])
    held.clear()
    hashes.sort()
    fresh = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=fresh[1:])
    low = 0
    while low < len(hashes):
        high = min(low + BATCH, len(hashes))
        # A phrase that goes on in the next part is counted there as well; the sums are added up later.
        fresh[low] = True
        at = np.flatnonzero(fresh[low:high])
        yield _batch(hashes[low:high][at], np.diff(at, append=high - low))
        low = high


def _batch(hashes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))], ["phrase", "n"])


def _counted(
    docs: DataFrame, longest: int, known: np.ndarray | None = None, failed: np.ndarray | None = None
) -> DataFrame:
    """Exact counts of phrases: all, or those with both shorter parts in ``known``.

    With ``failed``, the phrases around those in it that the count before left out. Otherwise
    words and, as the phrase of no words, all words of a language are counted too.
    """

    def chosen(p: _Phrases) -> Iterator[np.ndarray]:
        if failed is None:
            yield p.hashes[1]
        around = np.zeros(len(p.fits[1]), bool)
        for k in range(2, longest + 1):
            parts, fits = p.hashes[k - 1], p.fits[k]
            if known is not None and len(fits):
                inside = _has(known, parts)
                border = inside[:-1] & inside[1:]
                if failed is not None:
                    around = around | _has(failed, parts)
                    around = around[:-1] | around[1:]
                    border = around & ~border
                fits = fits & border
            yield p.hashes[k][fits]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for chunk in T.chunks(batches):
            p = _Phrases(chunk, longest)
            if failed is None:
                seeds, which = np.unique(p.seeds, return_inverse=True)
                yield _batch(T.mix(seeds) & ~np.uint64(1), np.bincount(which, p.words.counts(), len(seeds)))
            held += chosen(p)
            if sum(map(len, held)) >= HELD:
                yield from _tallied(held)
        yield from _tallied(held)

    return docs.mapInArrow(run, "phrase bigint, n bigint").groupBy("phrase").agg(F.sum("n").alias("n"))


def _frequent(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Hashes and exact counts of all phrases that occur ``least`` times or more."""
    sample = docs.where(F.pmod("key", F.lit(SAMPLED)) == 0)
    proposed = _counted(sample, longest).where(F.col("n") * SAMPLED * CAUTION >= least)
    known = _table(proposed)
    found = materialize(_counted(docs, longest, known).where(F.col("n") >= least), "frequent-phrases")
    failed = _table(found) & ~known
    if failed.any():
        more = _counted(docs, longest, known, failed).where(F.col("n") >= least)
        found = materialize(found.unionByName(more), "frequent-phrases")
    return found


def _unremembered(spelled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the distinct ``hashes`` are not in their slots of ``spelled``; all are put there."""
    slot = (hashes >> np.uint64(1)) % np.uint64(len(spelled))
    fresh = spelled[slot] != hashes
    spelled[slot] = hashes
    return fresh


def _spelled(docs: DataFrame, longest: int, wanted: DataFrame, picks: int) -> DataFrame:
    """Phrases in ``wanted`` (phrase, n), and few others: language, words, hashes of the two parts at each cut.

    Of each phrase 2^picks to twice as many occurrences are taken on average, or all there are.
    """
    levels, (upper, lower) = _levels(wanted), _tables(wanted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = np.zeros(SPELLED_SLOTS, np.uint64)
        for chunk in T.chunks(batches):
            p = _Phrases(chunk, longest)
            data, lang = p.words.data.tobytes(), chunk.column("lang")
            key = chunk.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            place = T.mix(key[p.words.row] + (np.arange(len(p.words.row)) - p.words.first()[p.words.row]).view(np.uint64))
            for k in range(2, longest + 1):
                at = np.flatnonzero(p.fits[k])
                level = levels[p.hashes[k][at] >> np.uint64(64 - LEVEL_BITS)]
                at, level = at[level > 0], level[level > 0]
                chance = np.uint64(1 << 63) >> (np.maximum(level, picks) - picks).astype(np.uint64)
                at = at[T.mix(p.hashes[k][at] ^ place[at]) >> np.uint64(1) < chance]
                picked = p.hashes[k][at]
                at = at[_has(upper, picked) & _has(lower, picked << np.uint64(32))]
                hashes, first = np.unique(p.hashes[k][at], return_index=True)
                fresh = _unremembered(spelled, hashes)
                hashes, at = hashes[fresh], at[first[fresh]]
                words = [
                    b" ".join(data[a:b] for a, b in zip(p.words.starts[i : i + k], p.words.ends[i : i + k])) for i in at
                ]
                ends = np.arange(len(at) + 1, dtype=np.int32) * (k - 1)
                cuts = [
                    np.stack([p.hashes[c][at] for c in range(1, k)], 1),
                    np.stack([p.hashes[k - c][at + c] for c in range(1, k)], 1),
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)), lang.take(pa.array(p.words.row[at])),
                        pa.array(words, pa.binary()).cast(pa.string()),
                        pa.array(p.hashes[0][at].view(np.int64)),
                        *(pa.ListArray.from_arrays(ends, c.ravel().view(np.int64)) for c in cuts),
                    ],
                    ["phrase", "lang", "words", "whole", "left", "right"],
                )

    kinds = "phrase bigint, lang string, words string, whole bigint, left array<bigint>, right array<bigint>"
    rows = docs.mapInArrow(run, kinds)
    return rows.groupBy("phrase").agg(*(F.min(c).alias(c) for c in ("lang", "words", "whole", "left", "right")))


def _phrases(docs: DataFrame, longest: int, counts: DataFrame) -> DataFrame:
    """All phrases of two words and more in ``counts``, spelled out, with their count ``a``."""
    rest, found = counts.where("phrase & 1 = 1"), []
    for picks in (1, 4, 64):
        spelled = _spelled(docs, longest, rest, picks)
        found.append(materialize(spelled.join(rest.withColumnRenamed("n", "a"), "phrase"), "phrases"))
        rest = rest.join(found[-1], "phrase", "left_anti")
        if rest.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has doc_id, text and lang. Texts are lower-cased (A-Z), cut into pieces at
    ``.,;:!?`` and line ends, and those into words at spaces and tabs. A phrase of 2 to
    ``longest`` words that occurs a >= ``least`` times is cut where floor(1000 * a * n / (l * r)) is
    lowest, l and r being the counts of its two parts and n all words of the language; this is its score.
    A phrase that never stands outside one longer phrase is left out.

    A null text counts as empty and a null language as ``und``; repeated rows count each
    time; other columns are ignored; without frequent phrases there are no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select(
        F.xxhash64("doc_id").alias("key"), F.col("text").cast("string"), lang.alias("lang"), F.xxhash64(lang).alias("seed")
    )
    counts = _frequent(docs, longest, least)
    phrases = _phrases(docs, longest, counts)

    def count_of(part: str, name: str) -> DataFrame:
        return counts.select(F.col("phrase").alias(part), F.col("n").alias(name))

    cuts = (
        phrases.select("phrase", "a", "whole", F.posexplode(F.arrays_zip("left", "right")).alias("at", "cut"))
        .select("phrase", "a", "whole", "at", "cut.left", "cut.right")
        .join(count_of("left", "l"), "left").join(count_of("right", "r"), "right").join(count_of("whole", "n"), "whole")
    )
    # Products may pass 64 bits.
    a, n, left, right = (F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r"))
    cuts = cuts.withColumns({"over": a * n * 1000, "under": left * right})
    cut = F.struct(F.expr("over div under").alias("score"), "at", "l", "r", "n")
    best = cuts.groupBy("phrase").agg(F.min(cut).alias("best"))
    # One word more without losing an occurrence: the shorter phrase has no life of its own.
    inside = cuts.select(F.explode(F.array(
        F.when(F.col("l") == F.col("a"), F.col("left")), F.when(F.col("r") == F.col("a"), F.col("right"))
    )).alias("phrase")).where("phrase IS NOT NULL").distinct()
    scored = phrases.join(inside, "phrase", "left_anti").join(best, "phrase").select(
        "lang", F.col("words").alias("phrase"), "a", "best.l", "best.r", "best.n", "best.score",
        F.pmod("phrase", F.lit(64)).alias("part"),
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of every part first, so that no task sorts all phrases of a language.
    for group in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        scored = scored.where(F.col("rank") <= top)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
