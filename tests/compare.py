"""Order-free comparison of a Spark result with DuckDB rows, doubles to 1e-6 relative."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def sorted_rows(rows):
    return sorted((_norm(tuple(r)) for r in rows), key=_key)


def mismatch(got, want) -> str | None:
    """None when the two row lists hold the same rows, else a short description."""
    got, want = sorted_rows(got), sorted_rows(want)
    if len(got) != len(want):
        return f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        if not _close(a, b):
            return f"got {a}, expected {b}"
    return None
