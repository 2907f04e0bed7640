"""Keep one row per key.

``row_number() = 1`` over a window lets Spark plan a WindowGroupLimit: each map
task keeps only its best row per key before the shuffle, so a key that holds a
third of all rows still ships one row per task, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a value of its own): the first by ``order_by``.

    ``order_by`` should end in a total tie-break so the survivor is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]
