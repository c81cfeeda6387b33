"""Made-up documents for the tests, and the word rules in plain Python."""

import random
import re

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD_ROWS = [
    (1, None, "a", None), (2, "", None, "en"), (3, " \n\t", "a", "en"), (4, "One two", "b", "xx"),
    (4, "One two", "b", "xx"), (None, "é one\n\nTwo ÉÉ", "b", None), (5, "long " * 60_000, "c", "de"),
    (6, "x" * 100_000, None, "de"), (7, "a@b.cd +1 234 567 8901 1.2.3.4", "c", "fr"),
]


def words(text, lower=True):
    text = text or ""
    return re.findall("[^\x20\x09-\x0d]+", text.translate(LOWER) if lower else text)


def odd(spark):
    """Nulls in every column, empty and very long texts, repeated rows, clashing column names."""
    rows = [(*r, i, "x") for i, r in enumerate(ODD_ROWS)]
    columns = "doc_id bigint, text string, source string, lang string, size int, bucket string"
    return spark.createDataFrame(rows, columns)


def invented(seed, n=80, vocabulary=300, length=(3, 120)):
    """Texts of invented words with capitals, line ends and passages that return."""
    rng = random.Random(seed)
    kinds = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9))) for _ in range(vocabulary)]
    texts = []
    for _ in range(n):
        made = [rng.choice(kinds) for _ in range(rng.randint(*length))]
        if texts and rng.random() < 0.4:
            other = rng.choice(texts).split(" ")
            at = rng.randrange(len(other))
            made[rng.randrange(len(made)) :] = other[at : at + rng.randint(5, 100)]
        made = [w.capitalize() if rng.random() < 0.1 else w for w in made]
        texts.append(" ".join(made).replace(" a", "\n"))
    return list(enumerate(texts))
