"""Order-insensitive comparison of query results."""

from __future__ import annotations

import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(actual, expected) -> None:
    a, b = rows_of(actual), rows_of(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows against {len(b)}; only in result: {list(sa - sb)[:3]}; only expected: {list(sb - sa)[:3]}"
        )
