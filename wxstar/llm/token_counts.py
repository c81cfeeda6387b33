"""Token counts under a unigram vocabulary, by dynamic programming on a trie of words.

The distinct words of a chunk of text form a trie. The best segmentation of a prefix is the
same for every word that has it, so forward scores are computed once per trie node, level by
level over all nodes at once; the node that ends a word holds its token count.
A document's count is the sum over its words.

The vocabulary is that of a public SentencePiece model. Its pieces are ranked, not weighted,
so the piece of rank r has a probability proportional to 1 / (r + 2). A byte that no piece
covers is a token of its own at the price of the last rank.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm import text as T

_SLOTS = 20


@dataclass
class Pieces:
    """Hashes of the pieces in ascending order, their log-probabilities, and the longest in bytes."""

    hashes: np.ndarray
    scores: np.ndarray
    longest: int
    byte_score: float
    coarse: np.ndarray


def pieces_of(model: bytes) -> Pieces:
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = vocabulary.get_piece_size()
    total = np.log(1 / (np.arange(n) + 2.0)).astype(float)
    norm = np.log(np.exp(total).sum())
    found = {}
    for i in range(n):
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)):
            piece = vocabulary.id_to_piece(i).replace("▁", " ").encode()
            if piece.rfind(b" ") <= 0:
                found[piece] = total[i] - norm
    hashes = np.array([T.hash_of(p) for p in found], np.uint64)
    order = np.argsort(hashes)
    coarse = np.zeros(1 << _SLOTS, bool)
    coarse[hashes >> np.uint64(64 - _SLOTS)] = True
    scores = np.array(list(found.values()))[order]
    return Pieces(hashes[order], scores, max(map(len, found)), float(total[-1] - norm), coarse)


def token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_words, n_tokens and their log_probability.

    Words are cut at white space and keep their case. A null or empty text has no tokens;
    repeated rows are counted alike; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for chunk in T.chunks(batches, max_bytes=2 * T.CHUNK_BYTES):
            w = T.words(chunk, lower=False)
            _, first, which = np.unique(w.hashes(), return_index=True, return_inverse=True)
            data, offsets = T.gathered(w, first, w.data)
            tokens, scores = segmented(data, offsets, pieces)
            columns = [
                w.counts(), np.bincount(w.row, tokens[which], w.n_rows).astype(np.int64),
                T.row_sums(w.row, scores[which], w.n_rows),
            ]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), *map(pa.array, columns)],
                ["doc_id", "n_words", "n_tokens", "log_probability"],
            )

    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, n_tokens bigint, log_probability double")


def segmented(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and log-probability of the best segmentation of each word, a space before it."""
    n = len(offsets) - 1
    raw = data.tobytes()
    spelled = [b" " + raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    order = sorted(range(n), key=spelled.__getitem__)
    flat = np.frombuffer(b"".join(spelled[i] for i in order), np.uint8)
    size = np.array([len(spelled[i]) for i in order], np.int64)
    begin = np.cumsum(size) - size
    spans = T.Spans(flat)
    tokens, scores = np.zeros(n, np.int64), np.zeros(n)
    # node[d][i]: the trie node of depth d on the way to word i; best and count: values of these nodes.
    node, best, count = [np.zeros(n, np.int64)], [np.zeros(1)], [np.zeros(1, np.int64)]
    active = np.arange(n)
    for depth in range(1, int(size.max(initial=0)) + 1):
        active = active[size[active] >= depth]
        letter, parent = flat[begin[active] + depth - 1], node[-1][active]
        fresh = np.ones(len(active), bool)
        fresh[1:] = (letter[1:] != letter[:-1]) | (parent[1:] != parent[:-1])
        here = np.zeros(n, np.int64)
        here[active] = np.cumsum(fresh) - 1
        word = active[fresh]
        # A single byte can always stand alone.
        top = best[-1][parent[fresh]] + pieces.byte_score
        many = count[-1][parent[fresh]] + 1
        end = begin[word] + depth
        for length in range(1, min(depth, pieces.longest) + 1):
            hashes = spans.hashes(end - length, end)
            at = np.flatnonzero(pieces.coarse[hashes >> np.uint64(64 - _SLOTS)])
            piece = np.minimum(np.searchsorted(pieces.hashes, hashes[at]), len(pieces.hashes) - 1)
            real = pieces.hashes[piece] == hashes[at]
            at, piece = at[real], piece[real]
            source = node[-length][word[at]]
            score, step = best[-length][source] + pieces.scores[piece], count[-length][source] + 1
            better = (score > top[at]) | ((score == top[at]) & (step < many[at]))
            top[at[better]], many[at[better]] = score[better], step[better]
        node, best, count = ([*x[-pieces.longest :], y] for x, y in ((node, here), (best, top), (count, many)))
        done = active[size[active] == depth]
        tokens[done], scores[done] = many[here[done]], top[here[done]]
    back = np.empty(n, np.int64)
    back[order] = np.arange(n)
    return tokens[back], scores[back]
