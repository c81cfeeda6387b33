"""Near-duplicate components against all pairs compared by brute force."""

import random
import re

import numpy as np
import pytest

from wxstar.llm.linking import exact_classes, linked_components
from wxstar.llm.near_duplicates import PERCENT, near_duplicates, word_sets
from wxstar.llm.text import distinct


def shingle_set(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """{id: smallest id reachable} over all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= PERCENT * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def varied(seed, n=120):
    """Made-up texts: chains of edited copies, exact copies and unrelated texts."""
    rng = random.Random(seed)
    texts = {}
    for i in range(n):
        if i and rng.random() < 0.7:
            words = texts[rng.randrange(max(0, i - 30), i)].split()
            for _ in range(rng.choice([0, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
        else:
            words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(40, 90))]
        texts[i] = " ".join(words)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, seed):
    texts = varied(seed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == components(texts)


def test_groups_beyond_the_byte_bound_lose_no_link(spark):
    texts = varied(3)
    rows = [(0, i, t) for i, t in texts.items()]
    members = spark.createDataFrame(rows, "group bigint, id bigint, text string")
    found = linked_components(members, PERCENT, word_sets, group_bytes=6000)
    got = {i: i for i in texts} | {r.node: r.component for r in found.collect()}
    assert got == components(texts)


def test_odd_rows(spark):
    rows = [
        (1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "One two", "x"), (5, "one  TWO", "x"),
        (5, "one  TWO", "x"), (None, "one two", "x"), (6, "long " * 100_000, "x"), (7, "é é", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
        (None, 1, None, True), (6, 1, 6, True), (7, 1, 7, True),
    }
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("members", [1, 2, 3, 32, 33, 60])
def test_classes_of_rows_that_repeat_shingles(members):
    # Made-up hashes: every row changes a few of the row before it and holds some of them twice.
    rng = np.random.default_rng(members)
    keys, rows = [], []
    for key in range(3):
        row = rng.integers(0, 1 << 63, 40).astype(np.uint64)
        for _ in range(members):
            row = row.copy()
            row[: rng.integers(0, 8)] = rng.integers(0, 1 << 63)
            keys.append(key)
            rows.append(np.concatenate([row, row[:: rng.integers(1, 9)]]))
    sets, label = [set(r.tolist()) for r in rows], list(range(len(rows)))
    links = [
        (a, b) for a in label for b in range(a)
        if keys[a] == keys[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    offsets = np.cumsum([0, *map(len, rows)])
    assert exact_classes(np.array(keys), offsets, np.concatenate(rows), 80).tolist() == label


def test_distinct_values_of_short_and_long_rows():
    sizes = [3, 0, 5000, 1, 4096, 9000]
    row = np.repeat(np.arange(len(sizes)), sizes)
    values = np.random.default_rng(5).integers(0, 3000, len(row)).astype(np.uint64)
    offsets, found = distinct(row, values, len(sizes))
    for i in range(len(sizes)):
        assert found[offsets[i] : offsets[i + 1]].tolist() == sorted(set(values[row == i].tolist()))
