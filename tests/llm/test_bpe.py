"""BPE ids and decoded texts against the tokenizers library."""

import random

import numpy as np
from samples import ODD_ROWS, invented, odd
from tokenizers import Tokenizer

from wxstar.llm import bpe

FILE = bpe.tokenizer_file()


def compare(spark, rows):
    library = Tokenizer.from_str(FILE.decode())
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r for r in bpe.decoded(bpe.encoded(docs, FILE), FILE).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids, text
        assert got[doc_id].text == library.decode(ids, skip_special_tokens=False)


def test_ids_and_texts_equal_the_library(spark):
    rng = random.Random(3)
    letters = ["aab", "the ring s'tre", "Σσς İıé́ 1२", "!.<|=-\x1c\x85 ", "中文ก็ा\U0001f600՘⭳a"]
    texts = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randint(1, 80))) for _ in range(3000)]
    texts += [t for _, t in invented(8)]
    texts += ["x<|startoftext|><|endoftext|> y<|ENDOFTEXT|>", "Á it's I'LL", "q" * 50_000, "", None]
    compare(spark, list(enumerate(texts)))


def test_every_token_is_the_encoding_of_its_own_spelling():
    merges = bpe.Encoder(FILE).merges
    assert len(merges.inner) + len(merges.final) == len(merges.made)
    assert all(ids == [merges.final[w]] for w, ids in merges.encode(merges.final))


def test_a_full_cache_changes_nothing(monkeypatch):
    texts = [t for _, t in invented(9)]
    once = list(bpe.Encoder(FILE).encode(texts))
    monkeypatch.setattr(bpe, "CACHE_BYTES", 100)
    encoder = bpe.Encoder(FILE)
    assert [ids for t in texts for ids in encoder.encode([t])] == once


def test_odd_rows_and_empty_tables(spark):
    docs = odd(spark)
    rows = bpe.decoded(bpe.encoded(docs, FILE), FILE).collect()
    assert sorted(r.doc_id or 0 for r in rows) == sorted(r[0] or 0 for r in ODD_ROWS)
    assert bpe.encoded(docs.limit(0), FILE).count() == 0
