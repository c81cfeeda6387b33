"""Personal data in texts: fixed formats, and identifiers discovered by their context.

Addresses, numbers and long keys of known format are the seeds. The two words before a seed
are a pattern; every number-like token of the corpus is an instance of the pattern it
follows. Spark scores the pattern-instance graph in turns: a pattern is as good as the
share of its instances that are believed to be identifiers, and an instance is as good as
its best pattern. Patterns that end above a threshold, with enough different
instances, name further identifiers whose format nobody wrote down.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm import text as T
from wxstar.session import materialize

ROUNDS = 3
MIN_CONFIDENCE = 0.6
MIN_INSTANCES = 3  # different ones; a pattern seen with fewer says little
KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is tried from its first digit only, which gives the same matches in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_KEY = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TOKEN = re.compile(r"[A-Za-z0-9]+(?:[-_./:][A-Za-z0-9]+)*+")
_HINTS = np.isin(np.arange(256), list(b"0123456789@"))
_FOUND = (
    "row string, doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, base_spans string, "
    "near array<struct<pattern: string, instance: string, start: int, end: int, seed: boolean, inside: boolean>>"
)


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of local@domain: the local part reaches back to the last match at most."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last))
        at = text.find("@", max(at + 1, last))
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def formatted(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of identifiers with a known format, by kind and start."""
    out = [("email", *span) for span in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def instances(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """Number-like tokens with the two words before them, and whether a seed covers them."""
    spans = sorted((start, end) for _, start, end in known)
    out, before, at = [], ("", ""), 0
    for word in _WORD.finditer(text):
        token = _TOKEN.search(word[0]) if any(c in "0123456789" for c in word[0]) else None
        if token and len(token[0]) >= 6 and sum(c in "0123456789" for c in token[0]) >= 2:
            start, end = word.start() + token.start(), word.start() + token.end()
            while at < len(spans) and spans[at][1] <= start:
                at += 1
            inside = at < len(spans) and spans[at][0] < end
            out.append({
                "pattern": " ".join(before), "instance": token[0], "start": start, "end": end,
                "seed": inside or _KEY.fullmatch(token[0]) is not None, "inside": inside,
            })
        # Numbers and long words would make patterns that never come again.
        plain = word[0].lower() if len(word[0]) <= 30 and not token else "#"
        before = (before[1], plain)
    return out


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): counts per format, base_sha256, spans.

    spans lists kind:start:end in code points, formats first, then ``id`` for discovered
    identifiers; base_sha256 is the digest of the formats' part alone. A null or empty text has
    no spans (an empty string). Repeated rows are searched alike and count once as instances.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = materialize(rows.mapInArrow(_search, _FOUND), "identifiers")
    near = found.select("row", F.explode("near").alias("x")).select("row", "x.*")
    good = good_patterns(near)
    new = near.where("not inside").join(good, "pattern").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("new")
    )
    added = F.transform("new", lambda s: F.concat_ws(":", F.lit("id"), s["start"], s["end"]))
    spans = F.concat_ws(",", F.expr("nullif(base_spans, '')"), F.array_join(added, ","))
    return found.join(new, "row", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", spans.alias("spans"),
        F.when(F.col("new").isNull(), 0).otherwise(F.size("new")).cast("bigint").alias("n_discovered"),
    )


def good_patterns(near: DataFrame) -> DataFrame:
    """Patterns (pattern) whose instances are identifiers, by turns over the graph of both."""
    pairs = near.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    many = pairs.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_INSTANCES)
    pairs = materialize(pairs.join(many.select("pattern"), "pattern"), "pattern-instances")
    belief = pairs.withColumn("belief", F.col("seed").cast("double"))
    for turn in range(ROUNDS):
        patterns = belief.groupBy("pattern").agg(F.avg("belief").alias("confidence"))
        if turn + 1 < ROUNDS:
            known = pairs.join(patterns, "pattern")
            best = known.groupBy("instance").agg(F.max("confidence").alias("best"))
            believed = F.greatest(F.col("seed").cast("double"), F.col("best"))
            belief = materialize(pairs.join(best, "instance").withColumn("belief", believed), "beliefs")
    return patterns.where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern")


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = hashlib.sha256(b"").hexdigest()
    for chunk in T.chunks(batches):
        n, name = chunk.rows.num_rows, uuid.uuid4().hex
        counts = np.zeros((len(KINDS), n), np.int64)
        digests, spans, near = [nothing] * n, [""] * n, [[] for _ in range(n)]
        at = np.flatnonzero(_HINTS[chunk.data])
        for row in np.unique(np.searchsorted(chunk.offsets, at, "right") - 1):
            text = chunk.data[chunk.offsets[row] : chunk.offsets[row + 1]].tobytes().decode("utf-8", "replace")
            known = formatted(text)
            for kind, _, _ in known:
                counts[KINDS.index(kind), row] += 1
            spans[row] = ",".join(f"{kind}:{start}:{end}" for kind, start, end in known)
            digests[row] = hashlib.sha256(spans[row].encode()).hexdigest()
            near[row] = instances(text, known)
        kind = pa.struct([
            ("pattern", pa.string()), ("instance", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
            ("seed", pa.bool_()), ("inside", pa.bool_()),
        ])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([f"{name}-{i}" for i in range(n)]), chunk.column("doc_id"), *map(pa.array, counts),
                pa.array(digests), pa.array(spans), pa.array(near, pa.list_(kind)),
            ],
            ["row", "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "base_spans", "near"],
        )
