"""Byte-pair encoding of whole texts on a trie of distinct words, and decoding.

The tokens that BPE gives the start of a word depend on that start alone, so words that share
a prefix share its encoding. It is enough to keep one state per trie node, the last token of
the node's encoding: cutting that token off leads to an earlier node, where the next one stands.
Sorted words are the trie in depth-first order, so the nodes a word shares with the word
before it are on the stack already and only the rest is worked out.

The last token at a node is the one that BPE keeps apart from the last token of the node it
starts from: no merge across the border between the two comes before a merge inside them.

Tokenizer files are those of the `tokenizers` library with a BPE model that marks word ends,
byte-level symbols, and a normalizer of NFC, white space and lower case.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

CACHE_BYTES = 64 << 20
"""Spelling of words whose encodings a task keeps before it starts a new trie."""

_NEVER = 1 << 62
_SEPARATED = regex.compile("[\x1c-\x1f]")


def _symbols() -> dict[str, int]:
    """The byte that each byte-level symbol stands for: printable Latin-1 as is, the others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Merges:
    """The merge rules of a BPE model, and encodings of words by them."""

    def __init__(self, model: dict):
        end, symbols, ids = model["end_of_word_suffix"], _symbols(), model["vocab"]
        self.made = dict.fromkeys(ids.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[left], ids[right]
            token = ids[left + right]
            self.rank[pair], self.parts[token], self.made[token] = rank, pair, rank
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.size = {}
        for spelling, token in ids.items():
            last = spelling.endswith(end)
            raw = bytes(symbols[c] for c in spelling.removesuffix(end))
            if self._whole(token):
                (self.final if last else self.inner)[raw] = token
            self.size[token] = len(raw)
        self.lengths = [self._lengths(self.inner), self._lengths(self.final)]
        self._known: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _lengths(tokens: dict[bytes, int]) -> dict[bytes, list[int]]:
        """The lengths of the tokens that end in each two bytes, longest first; one byte always is a token."""
        found: dict[bytes, set[int]] = {}
        for raw in tokens:
            found.setdefault(raw[-2:], {1}).add(len(raw))
        return {end: sorted(sizes, reverse=True) for end, sizes in found.items()}

    def _crossed(self, left: int, right: int, before: int) -> bool:
        """Whether a merge joins the end of ``left`` to the start of ``right`` before rank ``before``.

        Undoes the later merge of the two sides step by step, so every two pieces that ever
        stand next to each other at the border are looked at, with the ranks that end them.
        """
        left_until = right_until = before
        while True:
            rank = self.rank.get((left, right), _NEVER)
            if rank < left_until and rank <= right_until:
                return True
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                right_until, right = self.made[right], self.parts[right][0]
            else:
                return False

    def _whole(self, token: int) -> bool:
        """Whether BPE makes this very token of its bytes."""
        return self.made[token] < 0 or not self._crossed(*self.parts[token], self.made[token])

    def _apart(self, left: int, right: int) -> bool:
        pair = left, right
        known = self._known.get(pair)
        if known is None:
            known = self._known[pair] = not self._crossed(left, right, _NEVER)
        return known

    def _last(self, word: bytes, end: int, states: list[int], final: bool) -> int:
        """The last token of the encoding of ``word[:end]``, given those of all shorter prefixes."""
        tokens = self.final if final else self.inner
        for size in self.lengths[final].get(word[end - 2 if end > 1 else 0 : end], (1,)):
            if size <= end:
                token = tokens.get(word[end - size : end])
                if token is not None and (size == end or self._apart(states[end - size - 1], token)):
                    return token
        raise ValueError("the vocabulary lacks a byte")

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Distinct words in depth-first order of their trie, each with its tokens."""
        states: list[int] = []
        before = b""
        for word in sorted(words):
            del states[len(os.path.commonprefix([before, word])) :]
            for end in range(len(states) + 1, len(word)):
                states.append(self._last(word, end, states, False))
            ids = [self._last(word, len(word), states, True)]
            at = len(word) - self.size[ids[0]]
            while at:
                ids.append(states[at - 1])
                at -= self.size[ids[-1]]
            yield word, ids[::-1]
            before = word


class Encoder:
    """Encodes texts; keeps the encodings of words it has met, up to ``CACHE_BYTES`` of them."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        self.merges = Merges(spec["model"])
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        library = Tokenizer.from_str(file.decode())
        self.normalize, self.split = library.normalizer, Split(Regex(pattern), "removed", invert=True)
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.assigned: set[str] = set()
        self._clear()

    def _clear(self) -> None:
        self.codes: dict[str, bytes] = {}
        self.whole: set[str] = set()
        self.held = 0

    def _plain(self, text: str) -> bool:
        """Whether Python's character tables and white space agree with the library's on this text."""
        if _SEPARATED.search(text):
            return False
        if not text.isascii():
            fresh = set(text) - self.assigned
            if any(unicodedata.category(c) == "Cn" for c in fresh):
                return False
            self.assigned |= fresh
        return True

    def _pieces(self, text: str) -> list[str]:
        """Parts of the normalized text that no token crosses: what stands between white space."""
        if not self._plain(text):
            words = [w for w, _ in self.split.pre_tokenize_str(self.normalize.normalize_str(text))]
            self.whole.update(w for w in words if not self._plain(w))
            return words
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().split()

    def _learn(self, pieces: set[str]) -> None:
        """Adds the encodings of new pieces, and of the words that they consist of."""
        words = {p: [p] if p.isalpha() or p in self.whole else self.words.findall(p) for p in pieces}
        fresh = {w.encode(): w for w in chain.from_iterable(words.values()) if w not in self.codes}
        for word, ids in self.merges.encode(fresh):
            self.codes[fresh[word]] = np.array(ids, "<u4").tobytes()
        for piece, parts in words.items():
            if piece not in self.codes:
                self.codes[piece] = b"".join(map(self.codes.__getitem__, parts))
            self.held += len(piece) + len(self.codes[piece])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of every text, as little-endian unsigned 32-bit integers."""
        if self.held > CACHE_BYTES:
            self._clear()
        cut = []
        for text in texts:
            # Every other part is the name of a special token.
            parts = self.specials.split(text) if "<" in text else [text]
            cut.append([t if i % 2 else self._pieces(t) for i, t in enumerate(parts)])
        plain = chain.from_iterable(parts[::2] for parts in cut)
        self._learn(set(chain.from_iterable(plain)) - self.codes.keys())
        for parts in cut:
            codes = (self.special[p] if i % 2 else b"".join(map(self.codes.__getitem__, p)) for i, p in enumerate(parts))
            yield b"".join(codes)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> bytes:
    """A tokenizer file of ``folder``, by default of the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _groups(column: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes; a longer value makes a range of its own."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(column)]
    return ((a, b) for a, b in zip(edges[:-1], edges[1:]) if b > a)


def encoded(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """doc_id and the token ids of every row of ``docs``: ids, as packed little-endian uint32.

    Equal to what the library gives without special tokens of its own; their names inside a
    text are single tokens. A null or empty text has no ids. Repeated rows are encoded alike
    and other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for start, stop in _groups(batch.column(1)):
                part = batch.slice(start, stop - start)
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, ids binary")


def decoded(tokens: DataFrame, tokenizer: bytes) -> DataFrame:
    """``tokens`` (doc_id, ids) with the text that the ids spell: token names with spaces between.

    Special tokens are spelled as well. Null ids give an empty text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(tokenizer)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        for batch in batches:
            for start, stop in _groups(batch.column(1)):
                part = batch.slice(start, stop - start)
                ids = (np.frombuffer(v or b"", "<u4").tolist() for v in part.column(1).to_pylist())
                texts = pa.array([" ".join(map(names.__getitem__, i)) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")
