"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut twice between words (or sentences) and written as prefix, suffix, middle or as
suffix, prefix, middle, each part behind its mark. The cuts are found in a wavelet matrix over
the texts of a batch: every byte belongs to a class that says what ends with it, the ranks of
the classes that end a unit add up to a count of boundaries, and bisection on that count finds
the boundary drawn. Memory is bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.columns import with_step

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: What ends with a byte: nothing, a word, a word and its sentence, or white space that closes the text.
NOTHING, WORD, SENTENCE, REST = range(4)
#: The classes that end a unit, for each unit that texts can be cut into.
UNITS = {"words": (WORD, SENTENCE, REST), "sentences": (SENTENCE, REST)}
#: Texts are indexed together up to about this many bytes.
PART = 1 << 23

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))


class WaveletMatrix:
    """A sequence of small numbers that counts any of them before any position."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.levels = []
        for level in reversed(range(depth)):
            ones = (symbols >> level & 1).astype(bool)
            self.levels.append((level, Bits(ones), len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        first = np.zeros(1, np.int64)
        for level, bits, zeros in self.levels:
            if symbol >> level & 1:
                first, at = zeros + bits.rank(first), zeros + bits.rank(at)
            else:
                first, at = first - bits.rank(first), at - bits.rank(at)
        return at - first


def classes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that lie one after the other."""
    space = _SPACE[data]
    last = np.zeros(len(data), bool)
    last[ends[ends > starts] - 1] = True
    ends_word = ~space & (np.append(space[1:], True) | last)
    found = np.where(ends_word, WORD, NOTHING).astype(np.uint8)
    found[ends_word & (_STOP[data] | last)] = SENTENCE
    found[space & last] = REST
    return found


def boundaries(
    data: np.ndarray, offsets: np.ndarray, draws: tuple[np.ndarray, ...], unit: str
) -> tuple[np.ndarray, ...]:
    """The number of units of each text and, for each draw, the byte at which the text is cut.

    A draw is taken modulo the number of units plus one; that many units lie before the cut."""
    starts, ends = offsets[:-1], offsets[1:]
    matrix = WaveletMatrix(classes(data, starts, ends), 2)

    def count(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(kind, at) for kind in UNITS[unit])

    before = count(starts)
    units = count(ends) - before
    cuts = []
    for draw in draws:
        wanted = before + draw % (units + 1)
        low, high = starts.copy(), ends.copy()
        while (open_ := low < high).any():
            half = (low + high) // 2
            enough = count(half) >= wanted
            high = np.where(open_ & enough, half, high)
            low = np.where(open_ & ~enough, half + 1, low)
        cuts.append(low - starts)
    return units, np.minimum(*cuts), np.maximum(*cuts)


def _parts(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most PART bytes together, or of one longer text."""
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PART, "right")) - 1)
        yield first, end
        first = end


def _cuts(unit: str):
    @F.arrow_udf("struct<units:bigint,first:bigint,second:bigint>")
    def cut(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, places, values = texts.buffers()
        offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values or b"", np.uint8)
        draws = one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)
        found = [
            boundaries(
                data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], tuple(d[a:b] for d in draws), unit
            )
            for a, b in _parts(offsets)
        ]
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "first", "second"])

    return cut


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, unit: str = "words"
) -> DataFrame:
    """Each document with its number of units, form, parts and rearranged text.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. ``percent`` of the texts
    are rearranged, ``suffix_first`` percent of these with the suffix in front (form ``spm``,
    else ``psm``); the rest stay ``plain`` and have no parts. Which ones and where they are cut
    depends on ``seed`` and ``doc_id`` alone, so equal rows have equal outcomes and a rerun
    changes nothing. White space belongs to the word after it; at the end of a text it is a
    unit of its own. A null text counts as empty, and an empty text or one that holds a mark
    stays plain. A null id draws like an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    drawn = with_step(docs.select("doc_id", text.alias("text"), digest.alias("_digest")), _draws=F.array(*draws))
    cut = drawn.withColumn("_cut", _cuts(unit)("text", F.col("_draws")[0], F.col("_draws")[1]))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    form = (
        F.when((F.col("text") == "") | marked | (F.col("_draws")[2] % 100 >= percent), "plain")
        .when(F.col("_draws")[3] % 100 < suffix_first, "spm")
        .otherwise("psm")
    )

    def part(start: Column, end: Column | None = None) -> Column:
        length = F.octet_length("text") if end is None else end - start
        found = F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), length.cast("int"))
        return F.when(F.col("form") != "plain", found.cast("string"))

    first, second = F.col("_cut.first"), F.col("_cut.second")
    parts = with_step(
        with_step(cut, form=form),
        prefix=part(F.lit(0), first),
        middle=part(first, second),
        suffix=part(second),
    )
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
        .otherwise(F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
    )
    return parts.select(
        "doc_id", F.col("_cut.units").alias("n_units"), "form", "prefix", "middle", "suffix", output.alias("output")
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made an output of."""
    psm, spm = (
        rf"(?s)\A{a}(.*?){b}(.*?){MIDDLE}(.*)\z" for a, b in ((PREFIX, SUFFIX), (SUFFIX, PREFIX))
    )
    return (
        F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1"))
        .otherwise(output)
    )
