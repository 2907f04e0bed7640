"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware: Spark's own ``trim`` strips only spaces and leaves tabs.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(_col(col), _EDGE_WHITESPACE, "")


def norm_code(col: Column | str) -> Column:
    """Normalise a product code as typed at the till: trimmed and upper case."""
    return F.upper(trim_ws(col))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
