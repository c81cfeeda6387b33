"""Collocations against phrases counted one by one in plain Python."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from samples import LOWER, ODD_ROWS, odd

from wxstar.llm import collocations as C


def expected(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    counts[lang][tuple(words[i : i + k])] += 1
    out = []
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and found[p[i:j]] == a
        }
        scored = []
        for p, a in kept.items():
            if p not in inside:
                cuts = [(found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
                score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(p).encode(), *cuts[k]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made(seed, n=300):
    """Texts over few words, some of which mostly stand together."""
    rng = random.Random(seed)
    fixed = ["new york city", "in spite of", "Öl und gas", "a b c d e f", "of the"]
    alone = ["the", "of", "new", "City", "Öl", "x.y", "b", "c d", "und", "\n", ",", "zoé\t"]
    texts = [" ".join(rng.choice(fixed if rng.random() < 0.3 else alone) for _ in range(rng.randint(0, 60))) for _ in range(n)]
    return [(i, t, rng.choice(["en", "en", "de", None, "und"])) for i, t in enumerate(texts)]


@pytest.mark.parametrize("sampled,top", [(16, 2000), (200, 7)])
def test_equals_counting_every_phrase(spark, monkeypatch, sampled, top):
    # With one document in 200 the sample misses most phrases, and the second pass must find them.
    monkeypatch.setattr(C, "SAMPLED", sampled)
    rows = made(5)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    got = sorted(map(tuple, C.collocations(docs, 5, 20, top).collect()))
    assert got == expected(rows, 5, 20, top) and len(got) > 10


def test_a_full_table_of_proposals_loses_nothing(spark, monkeypatch):
    full = np.full(1 << (C.TABLE_BITS - 6), ~np.uint64(0))
    monkeypatch.setattr(C, "_table", lambda hashes: full)
    rows = made(6, 60)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(map(tuple, C.collocations(docs, 4, 10, 50).collect())) == expected(rows, 4, 10, 50)


def test_phrases_that_no_task_picked_are_spelled_later(spark, monkeypatch):
    levels = C._levels
    # As if every phrase were so frequent that hardly an occurrence is picked.
    monkeypatch.setattr(C, "_levels", lambda counts: levels(counts) * np.uint8(8))
    rows = made(7, 60)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(map(tuple, C.collocations(docs, 4, 10, 50).collect())) == expected(rows, 4, 10, 50)


def test_only_wanted_phrases_are_spelled(spark, monkeypatch):
    monkeypatch.setattr(C, "LEVEL_BITS", 1)
    monkeypatch.setattr(C, "SPELLED_SLOTS", 2)
    rows = spark.createDataFrame([(i, f"a b c{i} d{i} e{i}", "en", 7, i) for i in range(200)],
                                 "doc_id long, text string, lang string, seed long, key long")
    counts = C._counted(rows, 3).where("n >= 100 AND phrase & 1 = 1")
    spelled = C._spelled(rows, 3, counts, 64)
    assert [r.words for r in spelled.select("words").collect()] == ["a b"]


def test_odd_rows_and_empty_tables(spark):
    docs = odd(spark)
    rows = [(doc_id, text, lang) for doc_id, text, _, lang in ODD_ROWS]
    assert sorted(map(tuple, C.collocations(docs).collect())) == expected(rows, 5, 100, 2000) != []
    assert C.collocations(docs.limit(0)).count() == 0


def test_held_phrases_are_counted_in_little_more_memory_than_they_take():
    rng = np.random.default_rng(3)
    held = [rng.integers(0, 1 << 18, 1 << 18, dtype=np.uint64) for _ in range(8)]
    hashes, counts = np.unique(np.concatenate(held), return_counts=True)
    found = pa.Table.from_batches(C._tallied(held[:])).group_by("phrase").aggregate([("n", "sum")]).sort_by("phrase")
    assert found["phrase"].to_numpy().tolist() == hashes.tolist() and found["n_sum"].to_numpy().tolist() == counts.tolist()
    tracemalloc.start()
    rows = max(batch.num_rows for batch in C._tallied(held[:]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * sum(h.nbytes for h in held) and rows <= C.BATCH
