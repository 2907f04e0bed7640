"""Surrogate keys for dimensions and facts.

A key is the MD5 (32 lower-case hex digits) of an injective text encoding of
its parts: each part is written as ``<length>:<text>``, and a NULL part as a
bare ``~``. Length prefixes keep ('a-b', 'c') apart from ('a', 'b-c'), and the
NULL marker keeps NULL apart from '' and from any text, so only a hash
collision can map different inputs to one key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_KEY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_KEY_FORMAT = "yyyy-MM-dd"


def surrogate_key(*parts: Column | str) -> Column:
    """Deterministic, NULL-safe hash key over the given parts, in order.

    Parts must already be text (or castable to text without ambiguity); format
    dates and timestamps with :func:`text_of_date` / :func:`text_of_timestamp`.
    """
    if not parts:
        raise ValueError("surrogate_key needs at least one part")
    encoded = []
    for part in parts:
        text = (F.col(part) if isinstance(part, str) else part).cast("string")
        encoded.append(
            F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit("~"))
        )
    return F.md5(F.concat(*encoded))


def text_of_timestamp(col: Column | str) -> Column:
    """A timestamp as key text, always with six fractional digits."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, TIMESTAMP_KEY_FORMAT)


def text_of_date(col: Column | str) -> Column:
    """A date as key text, ``yyyy-MM-dd``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, DATE_KEY_FORMAT)
