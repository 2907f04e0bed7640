"""Row comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalise(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), repr(v)) for v in row)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def _round_floats(row):
    return tuple(round(v, 4) if isinstance(v, float) else v for v in row)


def assert_rows_equal(actual, expected, ordered: bool = False, label: str = "") -> None:
    actual = [tuple(normalise(v) for v in r) for r in actual]
    expected = [tuple(normalise(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: _sort_key(_round_floats(r)))
        expected = sorted(expected, key=lambda r: _sort_key(_round_floats(r)))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"{label}: row {i} width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert close(x, y), f"{label}: row {i} column {j}: {x!r} != {y!r}\n{a}\n{e}"
