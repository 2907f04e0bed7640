"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def with_step(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later steps read many times, and evaluate each exactly once.

    A plain ``withColumns`` would let the optimizer copy an expensive expression into
    every place that reads it, also into lambdas, where it would run once per element.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank one.

    Splitting on a single character is several times faster than on a pattern, so every
    white space becomes a space first and the empty pieces between two spaces go.
    """
    spaced = F.coalesce(text, F.lit(""))
    for c in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """Number of words without building them; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name
