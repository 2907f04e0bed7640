"""Exact money arithmetic.

``BIGINT * DECIMAL(24,9)`` would widen past 38 digits and silently drop to six
fractional digits. The whole and the fractional part of the price are therefore
multiplied apart and added as ``DECIMAL(37,9)``, exact with nine fractional digits
for every quantity. A product of 1e28 or more does not fit and gives NULL, so that
one absurd row does not stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.schemas import AMOUNT

GROSS = "decimal(37,9)"


def exact_gross(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit_price as DECIMAL(37,9); NULL if either is NULL."""
    units, price = _c(quantity).cast("decimal(19,0)"), _c(unit_price).cast("decimal(24,9)")
    whole = F.floor(price)
    part = (price - whole).cast("decimal(10,9)")
    return F.try_add((units * whole).try_cast(GROSS), (units * part).cast(GROSS)).try_cast(GROSS)


def exact_net(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """gross - discount as DECIMAL(38,9): not rounded, not clamped, may be negative."""
    return (exact_gross(quantity, unit_price) - _c(discount)).cast(AMOUNT)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
