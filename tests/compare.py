"""Order-free comparison of a Spark result with an expected row set."""

from __future__ import annotations

import datetime as dt
import decimal
import math

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, bool):
            key.append((1, str(v)))
        elif isinstance(v, int):
            key.append((2, v))
        elif isinstance(v, float):
            key.append((2, float(f"{v:.6g}")))
        else:
            key.append((3, repr(v)))
    return tuple(key)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual_rows, expected_rows, columns: list[str], limit: int = 5) -> None:
    actual = normalized(actual_rows)
    expected = normalized(expected_rows)
    assert len(actual) == len(expected), f"row count {len(actual)} != expected {len(expected)}"
    bad = []
    for a, e in zip(actual, expected):
        if not _same(a, e):
            diff = {c: (x, y) for c, x, y in zip(columns, a, e) if not _same(x, y)}
            bad.append(diff)
            if len(bad) >= limit:
                break
    assert not bad, f"rows differ (actual, expected): {bad}"
