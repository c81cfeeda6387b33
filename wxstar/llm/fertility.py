"""Quality rules from tokeniser fertility.

Text that a public vocabulary was built for splits into long pieces; markup debris,
foreign encodings and keyboard noise fall apart into short pieces or single bytes.
Three figures per document carry the verdict: letters per token (over words without a
digit), the share of byte-fallback tokens, and the entropy of its tokens. Each has a band per language;
a document outside any band is rejected. Other languages in scripts beyond Latin, which the
vocabulary may not know, are not held to its byte share.

Every distinct word of a chunk is tokenised once, whole texts are measured, and no
row leaves its task, so the job has no shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm import text as T

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Per language: least and most letters per token, set from labelled documents; prose of an
# everyday kind lies far above the least. A language that is not listed takes the widest band.
BANDS = {"de": (1.95, 9.0), "en": (1.9, 9.0), "es": (1.7, 9.0), "fr": (1.7, 9.0)}
OTHER_BAND = (0.8, 9.0)
MAX_BYTE_SHARE = 0.25
# Scripts beyond Latin that the vocabulary spells in single characters or bytes: a letter of four
# bytes gives a quarter of a letter per token. Token entropy alone tells noise from prose there.
SPELLED_BAND = (0.25, 9.0)
LEAST_ENTROPY_SHARE = 0.25  # of the largest entropy that so many tokens can have

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, n_tokens bigint, letters_per_token double, "
    "byte_share double, token_entropy double"
)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(0xC3, 256)])  # 0xC2 begins signs only
_BEYOND_LATIN = np.arange(256) >= 0xCD  # first bytes of letters from Greek on
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80


def vocabulary(path: str | None = None) -> bytes:
    """A SentencePiece model with byte fallback; by default from the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def quality_report(docs: DataFrame, model: bytes, bands: dict = BANDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): the measures and ``kept``.

    A null or empty text has no words and fails; a null language takes the widest band.
    Repeated rows are judged alike; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), "lang")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, measures in _measured(batches, model, bands):
            columns = [chunk.column("doc_id"), *map(pa.array, measures.values())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *measures])

    return rows.mapInArrow(run, f"doc_id bigint, {MEASURES}")


def passing(docs: DataFrame, model: bytes, bands: dict = BANDS) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns; null and empty texts go."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, measures in _measured(batches, model, bands):
            yield chunk.rows.filter(pa.array(measures["kept"]))

    return docs.mapInArrow(run, docs.schema)


def _measured(
    batches: Iterable[pa.RecordBatch], model: bytes, bands: dict
) -> Iterator[tuple[T.Chunk, dict[str, np.ndarray]]]:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
    for chunk in T.chunks(batches, max_bytes=2 * T.CHUNK_BYTES):
        w = T.words(chunk, lower=False)
        n = w.counts()
        out = {"n_words": n, "word_chars": _inside(chunk, _CHARACTERS & ~T.WHITE_SPACE)}
        out["n_symbols"] = _inside(chunk, _SYMBOLS)
        out["n_dup_lines"] = _repeated_lines(chunk, w)
        hashes = w.hashes()
        out["n_repeat_words"] = repeat = _repeated_words(w, hashes)
        out["base_failed"] = (n < MIN_WORDS) | (100 * repeat > MAX_REPEAT_PERCENT * n)
        tokens, many = _tokens(w, hashes, pieces.encode)
        of_row = np.repeat(w.row, many)
        count = np.bincount(of_row, minlength=w.n_rows)
        some = np.maximum(count, 1)
        plain = ~_with_digit(w)
        tokens_of = np.bincount(of_row[np.repeat(plain, many)], minlength=w.n_rows)
        letters = _letters(w, plain) / np.maximum(tokens_of, 1)
        byte_share = np.bincount(of_row[is_byte[tokens]], minlength=w.n_rows) / some
        entropy = _entropy(tokens, of_row, count)
        lang = chunk.column("lang").cast(pa.string()).to_pylist()
        spelled = 2 * _inside(chunk, _BEYOND_LATIN) > _inside(chunk, _LETTERS)
        spelled &= np.array([x not in bands for x in lang], bool)
        others = [SPELLED_BAND if x else OTHER_BAND for x in spelled]
        low, high = np.array([bands.get(x, other) for x, other in zip(lang, others)]).reshape(-1, 2).T
        fits = (letters >= low) & (letters <= high) & (spelled | (byte_share <= MAX_BYTE_SHARE))
        fits &= entropy >= LEAST_ENTROPY_SHARE * np.log2(some)
        out |= {"kept": fits & ~out["base_failed"], "n_tokens": count, "letters_per_token": letters}
        yield chunk, out | {"byte_share": byte_share, "token_entropy": entropy}


def _inside(chunk: T.Chunk, table: np.ndarray) -> np.ndarray:
    """Bytes of each row that the table names."""
    return np.diff(np.searchsorted(np.flatnonzero(table[chunk.data]), chunk.offsets))


def _with_digit(w: T.Words) -> np.ndarray:
    """Words with a digit: numbers, keys and addresses, which say nothing of the language."""
    at = np.flatnonzero(_DIGITS[w.data])
    return np.searchsorted(at, w.starts) < np.searchsorted(at, w.ends)


def _letters(w: T.Words, chosen: np.ndarray) -> np.ndarray:
    """Letters in the chosen words of each row."""
    at = np.flatnonzero(_LETTERS[w.data])
    many = np.searchsorted(at, w.ends[chosen]) - np.searchsorted(at, w.starts[chosen])
    return T.row_sums(w.row[chosen], many, w.n_rows)


def _repeated_lines(chunk: T.Chunk, w: T.Words) -> np.ndarray:
    lines = T.words(chunk, T.LINE_END, lower=False)
    worded = np.searchsorted(w.starts, lines.starts) < np.searchsorted(w.starts, lines.ends)
    row, h = lines.row[worded], lines.hashes()[worded]
    offsets, _ = T.distinct(row, h, w.n_rows)
    return np.bincount(row, minlength=w.n_rows) - np.diff(offsets)


def _repeated_words(w: T.Words, h: np.ndarray) -> np.ndarray:
    """Words inside a window of three that occurs twice or more in its text."""
    if len(h) < 3:
        return np.zeros(w.n_rows, np.int64)
    whole = np.flatnonzero(w.row[:-2] == w.row[2:])
    a, b, c = h[whole], h[whole + 1], h[whole + 2]
    window = T.mix(a + T.mix(b + T.mix(c + w.row[whole].astype(np.uint64))))
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    hit = np.zeros(len(whole), bool)
    hit[order[1:][same]] = True
    hit[order[:-1][same]] = True
    marked = np.zeros(len(h), bool)
    for k in range(3):
        marked[whole[hit] + k] = True
    return np.bincount(w.row[marked], minlength=w.n_rows)


def _tokens(w: T.Words, h: np.ndarray, encode: Callable) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the chunk and the number of each word; a distinct word is tokenised once."""
    _, first, which = np.unique(h, return_index=True, return_inverse=True)
    data = w.data.tobytes()
    texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(w.starts[first], w.ends[first])]
    coded = encode(texts, num_threads=1) if texts else []
    size = np.array([len(x) for x in coded], np.int64)
    flat = np.fromiter((t for x in coded for t in x), np.int32, int(size.sum()))
    begin, many = (np.cumsum(size) - size)[which], size[which]
    where = np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())
    return flat[where], many


def _entropy(tokens: np.ndarray, row: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Bits per token of each row's own token distribution."""
    keys = np.sort(row.astype(np.int64) << 32 | tokens)
    edge = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(np.append(edge, len(keys)))
    of = keys[edge] >> 32
    share = times / count[of]
    return T.row_sums(of, -share * np.log2(share), len(count))
