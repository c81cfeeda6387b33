"""License notices in texts, by template matching.

A template is the wording of a notice with optional regions in square brackets, replaceable
ones as {n} (any words, up to n), and choices in parentheses. It is compiled into an
automaton over words; a place in a text is accepted only if all mandatory wording stands there
exactly. The automata start where a template's first word stands, so most text is only hashed.

Short phrases that name a license without being a notice are reported next to them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm import text as T

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_MIT = """
    permission is hereby granted free of charge to any person obtaining a copy of this software and associated
    documentation files the (software|“software”) to deal in the software without restriction including without limitation the
    rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
    persons to whom the software is furnished to do so subject to the following conditions
    the above copyright notice and this permission notice [including the next paragraph] shall be included in all
    copies or substantial portions of the software
    the software is provided (as|“as) (is|is”) without warranty of any kind express or implied including but not limited to the
    warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {12} be liable
    for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or
    in connection with the software or the use or other dealings in the software
"""
_BSD = """
    redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met
    {1} redistributions of source code must retain the above copyright notice this list of conditions and the
    following disclaimer
    {1} redistributions in binary form must reproduce the above copyright notice this list of conditions and the
    following disclaimer in the documentation and or other materials provided with the distribution
    [{1} neither the name of {12} nor the names of {6} contributors may be used to endorse or promote products derived
    from this software without specific prior written permission]
    this software is provided by {12} (as|“as) (is|is”) and any express or implied warranties including but not limited to the
    implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be
    liable for any direct indirect incidental special exemplary or consequential damages including but not limited to
    procurement of substitute goods or services loss of use data or profits or business interruption however caused and
    on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in
    any way out of the use of this software even if advised of the possibility of such damage
"""


def _gnu(version: int) -> list[str]:
    """A work placed under the GPL in one sentence, and the notices that its appendix and older files use."""
    grant = "redistribute it and or modify it under the terms of"
    publisher = "as published by the free software foundation"
    return [
        "licensed under the [terms of the] gnu general public license [as published by {6}] [either] "
        f"version {version}",
        f"{grant} the gnu general public license {publisher} [either] version {version}",
        f"{grant} the gnu general public license version {version} {publisher}",
        f"{grant} version {version} of the gnu general public license {publisher}",
    ]


def _creative_commons(short: str, long: str) -> list[str]:
    return [f"cc {short} 4 0", f"licensed under (a|the) [terms of the] creative commons {long} 4 0"]


TEMPLATES = {
    "apache-2.0": ["licensed under the [terms of the] apache license [of {3}] version 2 [0]"],
    "bsd": [_BSD],
    "cc-by-4.0": _creative_commons("by", "attribution"),
    "cc-by-nc-4.0": _creative_commons("by nc", "attribution noncommercial"),
    "cc-by-sa-4.0": _creative_commons("by sa", "attribution sharealike"),
    "gpl-2.0": _gnu(2),
    "gpl-3.0": _gnu(3),
    "mit-notice": ["(released|licensed|distributed|available) under the [terms of the] mit license"],
    "mit-text": [_MIT],
    "mpl-2.0": ["subject to the terms of the mozilla public license (v|version) 2 0"],
}
BETWEEN = T.separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_SCHEMA = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double"
)


class Automaton:
    """States 0 .. accept; every state has word edges and edges that read nothing.

    ``mandatory[s]`` is the number of mandatory words read on the way to state s.
    """

    def __init__(self, template: str):
        self.edges: list[list[tuple[frozenset[int] | None, int]]] = [[]]
        self.free: list[list[int]] = [[]]
        self.mandatory = [0]
        opened: list[int] = []
        for part in re.findall(r"\[|\]|\{\d+\}|\([^)]*\)|[^\s\[\]{}()]+", template):
            if part == "[":
                opened.append(len(self.edges) - 1)
            elif part == "]":
                self.free[opened.pop()].append(len(self.edges) - 1)
            elif part[0] == "{":
                first = len(self.edges) - 1
                for _ in range(int(part[1:-1])):
                    self._add(None, 0)
                for state in range(first, len(self.edges) - 1):
                    self.free[state].append(len(self.edges) - 1)
            else:
                words = part.strip("()").split("|")
                self._add(frozenset(T.hash_of(w.encode()) for w in words), not opened)
        self.accept = len(self.edges) - 1

    def _add(self, words: frozenset[int] | None, mandatory: int) -> None:
        self.edges[-1].append((words, len(self.edges)))
        self.edges.append([])
        self.free.append([])
        self.mandatory.append(self.mandatory[-1] + mandatory)

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for after in self.free[todo.pop()]:
                if after not in states:
                    states.add(after)
                    todo.append(after)
        return states

    def read(self, words: Iterable[int]) -> float:
        """Share of the mandatory wording that stands at the start of ``words``; 1 is a match."""
        states, reached = self._closed({0}), 0
        for word in words:
            states = self._closed(
                {to for s in states for label, to in self.edges[s] if label is None or word in label}
            )
            if not states:
                break
            reached = max(reached, *(self.mandatory[s] for s in states))
            if self.accept in states:
                return 1.0
        return min(reached, self.mandatory[-1] - 1) / self.mandatory[-1]


def license_scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): phrases found, labels, and a score.

    base_labels come from the phrases, labels also from the templates; the score is the largest
    share of a template's mandatory wording found in one place. A null or empty text has no
    words and no labels (empty strings). Repeated rows are scanned alike; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, Automaton(t)) for label, several in templates.items() for t in several]
        starts: dict[int, list[tuple[str, Automaton]]] = {}
        for label, automaton in automata:
            for word in automaton.edges[0][0][0]:
                starts.setdefault(word, []).append((label, automaton))
        phrases = [([T.hash_of(w.encode()) for w in p.split()], label) for p, label in PHRASES.items()]
        for chunk in T.chunks(batches):
            yield _scanned(chunk, phrases, starts)

    return rows.mapInArrow(run, _SCHEMA)


def _scanned(chunk: T.Chunk, phrases: list, starts: dict) -> pa.RecordBatch:
    w = T.words(chunk, BETWEEN)
    h, first, n = w.hashes(), w.first(), w.n_rows
    named: list[set[str]] = [set() for _ in range(n)]
    added: list[set[str]] = [set() for _ in range(n)]
    score, found = np.zeros(n), []
    for words, label in phrases:
        at = np.flatnonzero(h[: max(len(h) - len(words) + 1, 0)] == np.uint64(words[0]))
        for k, word in enumerate(words[1:], 1):
            at = at[(h[at + k] == np.uint64(word)) & (w.row[at + k] == w.row[at])]
        found.append(at)
        for row in np.unique(w.row[at]):
            named[row].add(label)
    for at in np.flatnonzero(np.isin(h, np.array(sorted(starts), np.uint64))):
        row = w.row[at]
        for label, automaton in starts[int(h[at])]:
            share = automaton.read(map(int, h[at : first[row + 1]]))
            # One word of a notice says nothing.
            if share * automaton.mandatory[-1] > 1:
                score[row] = max(score[row], share)
            if share == 1:
                added[row].add(label)
    places = np.sort(np.concatenate(found))
    many = np.bincount(w.row[places], minlength=n)
    ends = np.cumsum(many)
    some = many > 0
    low, high = np.zeros(n, np.int64), np.zeros(n, np.int64)
    low[some] = places[(ends - many)[some]] - first[:-1][some]
    high[some] = places[ends[some] - 1] - first[:-1][some]
    return pa.RecordBatch.from_arrays(
        [
            chunk.column("doc_id"), pa.array(w.counts()), pa.array(many),
            pa.array(low, mask=~some), pa.array(high, mask=~some),
            pa.array([",".join(sorted(x)) for x in named], pa.string()),
            pa.array([",".join(sorted(x | y)) for x, y in zip(named, added)], pa.string()), pa.array(score),
        ],
        [f.split()[0] for f in _SCHEMA.split(", ")],
    )
