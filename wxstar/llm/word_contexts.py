"""What the word before tells about the next one.

The commonest training words are a class each and all other words are one more class. For
every pair of neighbouring classes the gain is how much likelier the second is after the first
than anywhere; a word's probability times the gain of its pair is its probability in context.
The table of pairs has a fixed size, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wxstar.llm.packed import column_values

WORDS = 1000
# A chunk names the words that make up at least this share of it as candidates.
LEAST_SHARE = 1 / 20_000
# A context starts with the general shares of the classes, weighing as much as this many words.
PRIOR = 300


def common(uses: np.ndarray) -> np.ndarray:
    """Which of a chunk's distinct words are candidates, from their numbers of uses."""
    return (uses > 0) & (uses >= LEAST_SHARE * uses.sum())


def commonest(counted: DataFrame) -> np.ndarray:
    """Hashes of the commonest words, sorted, from packed columns (words, uses).

    Every partition sends its own commonest words only.
    """

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, uses = column_values(batch, "words", np.uint64), column_values(batch, "uses", np.int64)
            order = np.lexsort((words, -uses))[:WORDS]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c[order].tobytes()], pa.binary()) for c in (words, uses)], ["words", "uses"]
            )

    held = counted.mapInArrow(best, counted.schema).toArrow()
    words, uses = column_values(held, "words", np.uint64), column_values(held, "uses", np.int64)
    return np.sort(words[np.lexsort((words, -uses))[:WORDS]])


def classes(common_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The class of each word hash: its place among the common words, or their number."""
    if not len(common_words):
        return np.zeros(len(words), np.uint16)
    at = np.minimum(np.searchsorted(common_words, words), len(common_words) - 1)
    return np.where(common_words[at] == words, at, len(common_words)).astype(np.uint16)


def pairs(classes_: np.ndarray, row: np.ndarray, n_common: int) -> np.ndarray:
    """One number for each word's class and the class before; a text starts after an uncommon word."""
    before = np.full(len(classes_), n_common, np.uint64)
    before[1:] = np.where(np.diff(row) == 0, classes_[:-1], n_common)
    return before * np.uint64(n_common + 1) + classes_.astype(np.uint64)


def known(by_pair: np.ndarray) -> int:
    """The number of common words behind a table of gains."""
    return int(round(len(by_pair) ** 0.5)) - 1


def gains(keys: np.ndarray, counts: np.ndarray, n_common: int, mass: int, texts: int) -> np.ndarray:
    """The gain of every pair of classes, by the number that `pairs` gives it.

    ``mass`` is the weight of all words, ends of texts and new words in the general model, and
    ``texts`` that of the ends. After any class, the general probabilities times their gains sum
    to what they sum to without a context.
    """
    size = n_common + 1
    seen = np.bincount(keys.astype(np.int64), counts, size * size).reshape(size, size)
    if not counts.sum():
        return np.ones(size * size, np.float32)
    share = seen.sum(0) / (mass - texts)
    share[-1] = 1 - share[:-1].sum()
    inside = (seen + PRIOR * share) / (seen.sum(1, keepdims=True) + PRIOR)
    return (inside / share).astype(np.float32).ravel()
