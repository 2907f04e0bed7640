"""Quality rules whose cut-offs adapt to each language and source.

Every text gets a few signals (share of symbols, of repeated lines, of repeated phrases,
of capitals and exclamation marks, mean word length). Their distributions are summarised
per language and source by mergeable quantile sketches: counts in logarithmic buckets,
which add up whatever the partitioning, hold quantiles within ``SKETCH_ERROR`` and give
the same answer on every run. A text is rejected when a signal lies far outside the
spread of its own group. Groups with few documents use the merged sketch of their
language, and rare languages that of the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.columns import SPACES, with_step, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
#: Relative width of a sketch bucket, and the smallest value it tells from zero.
SKETCH_ERROR = 0.02
SMALLEST = 1e-4


@dataclass(frozen=True)
class Signal:
    """One quality signal: a text fails above median + ``spreads`` x (upper quartile -
    median), where a spread counts as ``least`` or more; with ``both`` also below the
    mirrored bound."""

    name: str
    least: float
    both: bool = False


SIGNALS = (
    Signal("symbol_share", 0.01),
    Signal("dup_line_share", 0.1),
    Signal("repeat_share", 0.06),
    Signal("shout_share", 0.1),
    Signal("word_length", 0.8, both=True),
)
SPREADS = 4.0
MIN_GROUP = 200


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and the signals.

    Null and blank texts count 0 everywhere. A repeated phrase is a window of three words
    that occurs twice or more in the text; all its words count, the first time too. Windows
    are found by sorting (hash, position) packed in one long; those that meet are compared
    as text, so a hash collision changes nothing.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    df = with_step(docs, _w=words(body))
    df = with_step(df, _h=F.expr("transform(_w, x -> xxhash64(x))"))
    df = with_step(
        df,
        _keys=F.expr(
            "transform(slice(_h, 1, greatest(size(_h) - 2, 0)),"
            " (x, i) -> xxhash64(x, get(_h, i + 1), get(_h, i + 2)))"
        ),
        _bits=F.ceil(F.log2(F.size("_w") + F.lit(2))).cast("int"),
    )
    # Most texts repeat no window: their hashes are all distinct and need no sorting.
    df = with_step(
        df,
        _sorted=F.expr(
            "if(size(array_distinct(_keys)) = size(_keys), array(0L),"
            " sort_array(transform(_keys, (k, i) -> shiftleft(k, _bits) | i)))"
        ),
    )
    df = with_step(
        df,
        _met=F.expr(
            """sort_array(transform(
                filter(_sorted, (k, i) -> shiftright(k ^ get(_sorted, i + 1), _bits) = 0
                                       or shiftright(k ^ get(_sorted, i - 1), _bits) = 0),
                k -> struct(
                    concat_ws(' ', slice(_w, int(k & (shiftleft(1L, _bits) - 1)) + 1, 3)) as phrase,
                    int(k & (shiftleft(1L, _bits) - 1)) as at)))"""
        ),
    )
    df = with_step(
        df,
        _again=F.expr(
            """sort_array(transform(
                filter(_met, (m, i) -> m.phrase = get(_met, i + 1).phrase
                                    or m.phrase = get(_met, i - 1).phrase),
                m -> m.at))"""
        ),
        _lines=F.filter(
            F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0
        ),
    )
    n = F.size("_w")
    covered = F.expr(
        "aggregate(transform(_again, (p, i) -> least(3, coalesce(p - get(_again, i - 1), 3))),"
        " 0L, (a, x) -> a + x)"
    )
    df = with_step(
        df,
        n_words=n.cast("long"),
        word_chars=F.length(F.array_join("_w", "")).cast("long"),
        n_symbols=F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_repeat_words=covered,
        _n_lines=F.size("_lines"),
        _shout=F.length(F.regexp_replace(body, r"[^\p{Lu}!]+", "")),
    )
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return df.withColumns(
        {
            "symbol_share": F.col("n_symbols") / chars,
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1)),
            "shout_share": F.col("_shout") / chars,
            "word_length": F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)),
        }
    ).drop("_w", "_h", "_keys", "_bits", "_sorted", "_met", "_again", "_lines", "_n_lines", "_shout")


def base_failed() -> Column:
    """Texts too short or too repetitive for any source."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _bucket(value: Column) -> Column:
    step = F.log(F.lit(1 + SKETCH_ERROR))
    return F.when(value <= SMALLEST, F.lit(0)).otherwise(
        F.ceil(F.log(value / SMALLEST) / step).cast("int")
    )


def _bucket_value(bucket: Column) -> Column:
    return F.when(bucket == 0, F.lit(0.0)).otherwise(
        SMALLEST * F.pow(F.lit(1 + SKETCH_ERROR), bucket - 0.5)
    )


def sketches(counted: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Quantile sketches of every signal per group: (keys, signal, bucket, n)."""
    signals = F.array(*[F.struct(F.lit(s.name).alias("signal"), _bucket(F.col(s.name)).alias("bucket")) for s in SIGNALS])
    return (
        counted.where(~base_failed())
        .select(*keys, F.inline(signals))
        .groupBy(*keys, "signal", "bucket")
        .agg(F.count("*").alias("n"))
    )


def bounds(sketch: DataFrame, keys: tuple[str, ...], prefix: str, spreads: float = SPREADS) -> DataFrame:
    """One row per group: how many documents it holds and the bounds of each signal."""
    by = Window.partitionBy(*keys, "signal")
    ranked = sketch.withColumns(
        {"upto": F.sum("n").over(by.orderBy("bucket")), "total": F.sum("n").over(by)}
    )
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), _bucket_value(F.col("bucket"))))
    cuts = ranked.groupBy(*keys, "signal").agg(
        F.max("total").alias("total"), at(0.25).alias("q1"), at(0.5).alias("q2"), at(0.75).alias("q3")
    )
    limits = [F.max("total").alias(f"{prefix}_docs")]
    for s in SIGNALS:
        own = F.col("signal") == s.name
        above = F.col("q2") + spreads * F.greatest(F.col("q3") - F.col("q2"), F.lit(s.least))
        limits.append(F.max(F.when(own, above)).alias(f"{prefix}_{s.name}_max"))
        if s.both:
            below = F.col("q2") - spreads * F.greatest(F.col("q2") - F.col("q1"), F.lit(s.least))
            limits.append(F.max(F.when(own, below)).alias(f"{prefix}_{s.name}_min"))
    return cuts.groupBy(*keys).agg(*limits)


def judge(
    counted: DataFrame,
    lang: str = "lang",
    source: str = "source",
    spreads: float = SPREADS,
    min_group: int = MIN_GROUP,
) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that carry :func:`text_counts`.

    The input is read twice, so pass a stored table. Null languages and sources form
    groups of their own. An empty input gives an empty result.
    """
    keyed = counted.withColumns({"_l": F.struct(F.col(lang)), "_s": F.struct(F.col(source))})
    # A struct is never null itself, so rows with a null language or source join as well.
    fine = sketches(keyed, ("_l", "_s"))
    per_lang = fine.groupBy("_l", "signal", "bucket").agg(F.sum("n").alias("n"))
    overall = per_lang.groupBy("signal", "bucket").agg(F.sum("n").alias("n")).withColumn("_a", F.lit(1))
    joined = (
        keyed.withColumn("_a", F.lit(1))
        .join(bounds(fine, ("_l", "_s"), "g", spreads), ["_l", "_s"], "left")
        .join(bounds(per_lang, ("_l",), "l", spreads), ["_l"], "left")
        .join(bounds(overall, ("_a",), "a", spreads), ["_a"], "left")
    )

    def limit(name: str) -> Column:
        return (
            F.when(F.col("g_docs") >= min_group, F.col(f"g_{name}"))
            .when(F.col("l_docs") >= min_group, F.col(f"l_{name}"))
            .otherwise(F.col(f"a_{name}"))
        )

    odd = F.lit(False)
    for s in SIGNALS:
        odd = odd | F.coalesce(F.col(s.name) > limit(f"{s.name}_max"), F.lit(False))
        if s.both:
            odd = odd | F.coalesce(F.col(s.name) < limit(f"{s.name}_min"), F.lit(False))
    return joined.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~odd}).select(
        *counted.columns, "base_failed", "kept"
    )
