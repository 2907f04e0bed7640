"""Encode texts as byte-pair tokens and decode them, with Spark's own functions alone.

A text is split into pieces (words with the space before them, numbers, marks, white space).
A piece starts as its single bytes, written in hex as ``<68><69>``; a fold then joins, again and
again, the neighbours whose union has the lowest rank. Ranks are a literal in the query, hashed
into buckets, so a look-up takes the same time for any vocabulary.

Most of a text consists of few distinct words. Those that occur most often in the whole table
are encoded once and become a literal too, bounded by ``remembered``; all others are folded
where they stand. Both ways give the same ids.
"""

from __future__ import annotations

import json
import struct
import zlib
from base64 import b64decode
from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.columns import with_step

#: How texts are split before encoding; the usual pattern for byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Most distinct words whose ids are kept at hand, and the longest of them in bytes.
REMEMBERED, LONGEST = 100_000, 64
#: Longer than any text, for "up to the end".
LONG = (1 << 31) - 1


@lru_cache(maxsize=4)
def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a file with one base64 token and its rank a line, which is also its id."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times, also within a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class HashedMap:
    """A literal map from texts to values; Spark's own maps are searched from end to end."""

    def __init__(self, entries: dict[str, object], kind: str):
        self.size = len(entries) // 4 + 1  # few, small buckets: every task unpacks them once
        buckets: list = [None] * self.size
        for key, value in entries.items():
            at = zlib.crc32(key.encode()) % self.size
            buckets[at] = buckets[at] or {}
            buckets[at][key] = value
        self.literal = F.from_json(F.lit(json.dumps(buckets, separators=(",", ":"))), f"array<map<string,{kind}>>")

    def use(self, use: Callable[[Callable[[Column], Column]], Column]) -> Column:
        """An expression that looks up texts with a function from text to value, or null.

        The whole map is part of a query as often as it is named, so it is named once."""

        def get(table: Column, key: Column) -> Column:
            return F.get(table, (F.crc32(key.cast("binary")) % self.size).cast("int"))[key]

        return _let(self.literal, lambda table: use(partial(get, table)))


def _merge_order(ranks: dict[bytes, int]) -> dict[str, int]:
    """Twice the rank of every token, plus one if its pair must be joined one place at a time.

    All places of a pair can be joined at once unless a new neighbourhood could be more urgent
    than the pair itself: a longer token with a lower rank begins or ends with the union."""
    single = set()
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            left, right = ranks.get(token[:i]), ranks.get(token[i:])
            if left is not None and right is not None:
                single.update(part for part, r in ((token[:i], left), (token[i:], right)) if rank < r)
    return {f"<{token.hex().upper()}": 2 * rank + (token in single) for token, rank in ranks.items()}


class BytePairs:
    """Encodes and decodes texts by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.pattern = pattern
        self.ranks = HashedMap(_merge_order(ranks), "int")
        tokens: list = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token.hex().upper()
        self.tokens = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
        packed = [struct.pack("<I", i).hex() for i in range(len(tokens))]
        self.packed = F.from_json(F.lit(json.dumps(packed)), "array<string>")

    def pieces(self, text: Column) -> Column:
        """The parts of a text that are encoded apart; white space is that of Unicode."""
        return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"(?U){self.pattern}"), F.lit(0))

    def _join(self, rank: Callable[[Column], Column], state: Column) -> Column:
        """Join the neighbours of the lowest rank, or close the state if none may be joined."""
        text = state["text"]

        def joined(parts: Column, order: Column, least: Column) -> Column:
            at = F.array_position(order, least).cast("int")
            left, right = F.get(parts, at - 1), F.get(parts, at)
            pair = F.concat(left, F.lit(">"), right, F.lit(">"))
            union = F.concat(left, F.substring(right, 2, LONG), F.lit(">"))
            start = F.position(pair, text)
            one = F.concat(
                F.substring(text, F.lit(1), start - 1), union, F.substring(text, start + F.length(pair), F.lit(LONG))
            )
            return F.when(least % 2 == 0, F.replace(text, pair, union)).otherwise(one)

        def step(parts: Column) -> Column:
            order = F.transform(
                F.slice(parts, F.lit(2), F.size(parts) - 2),
                lambda right, i: rank(F.concat(F.get(parts, i), F.substring(right, 2, LONG))),
            )
            return _let(order, lambda o: _let(F.array_min(o), lambda least: joined(parts, o, least)))

        found = _let(F.split(text, ">"), step)
        return _let(found, lambda f: F.struct(F.coalesce(f, text).alias("text"), f.isNotNull().alias("open")))

    def _fold(self, rank: Callable[[Column], Column], piece: Column) -> Column:
        """The ids of one piece: its own if it is a token, else by joining its bytes."""
        whole = rank(F.concat(F.lit("<"), F.hex(piece.cast("binary"))))
        start = F.struct(
            F.regexp_replace(F.hex(piece.cast("binary")), "(..)", "<$1>").alias("text"), F.lit(True).alias("open")
        )
        steps = F.sequence(F.lit(1), F.greatest(F.octet_length(piece) - 1, F.lit(1)))
        parts = F.aggregate(
            steps, start, lambda s, _: F.when(s["open"], self._join(rank, s)).otherwise(s), lambda s: F.split(s["text"], ">")
        )
        found = F.transform(F.array_remove(parts, ""), lambda part: F.shiftright(rank(part), 1))
        return _let(whole, lambda w: F.when(w.isNotNull(), F.array(F.shiftright(w, 1))).otherwise(found))

    def frequent(self, texts: DataFrame, remembered: int = REMEMBERED) -> HashedMap:
        """The ids of the pieces that occur most often in the ``text`` of a whole table."""
        counts = texts.select(F.explode(self.pieces(F.col("text"))).alias("piece")).groupBy("piece").count()
        most = counts.where(F.octet_length("piece") <= LONGEST).orderBy(F.desc("count"), "piece").limit(remembered)
        ids = self.ranks.use(lambda rank: self._fold(rank, F.col("piece")))
        encoded = most.repartition("piece").select("piece", ids.alias("ids")).collect()
        return HashedMap({row["piece"]: row["ids"] for row in encoded}, "array<int>")

    def encode(self, text: Column, known: HashedMap | None = None) -> Column:
        """The ids of a text; an empty array for a null or empty one."""

        def with_ranks(rank: Callable[[Column], Column]) -> Column:
            if known is None:
                return F.flatten(F.transform(self.pieces(text), lambda p: self._fold(rank, p)))
            return known.use(
                lambda ids: F.flatten(F.transform(self.pieces(text), lambda p: F.coalesce(ids(p), self._fold(rank, p))))
            )

        return self.ranks.use(with_ranks)

    def decode(self, ids: Column) -> Column:
        """The bytes that tokens stand for, one after the other. Ids without a token add nothing."""
        return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(self.tokens, i)), ""))

    def pack(self, ids: Column) -> Column:
        """Token ids as little-endian 32-bit integers, the form in which training data is stored."""
        return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(self.packed, i)), ""))


def encoded(docs: DataFrame, pairs: BytePairs, remembered: int = REMEMBERED) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every document's whole ``text``.

    Other columns are left out. A null text counts as empty and has no tokens; repeated rows
    are encoded alike. The words that are encoded ahead are counted over all documents."""
    known = pairs.frequent(docs, remembered)
    return with_step(docs.select("doc_id", "text"), ids=pairs.encode(F.col("text"), known)).select("doc_id", "ids")
