"""Draw the documents that look most like a target corpus.

Words fall into hashed buckets. A bucket's gain says how much more often the target holds it
than the documents do, and a document's weight is the mean gain of its words, looked up in an
array. With a random draw added to the weight, the highest scores are a sample by importance.

Exact ranks come from parallel sorting by regular sampling: rows are sorted where they lie,
every so many of them in each sorted run is a sample, evenly spaced samples split all rows
into segments of similar size, each segment is sorted, and the number of rows in the segments
before it turns places into ranks. No task sees more than one segment.
"""

from __future__ import annotations

import json
import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.columns import with_step

#: ASCII characters other than letters and digits separate words.
APART = "".join(c for c in map(chr, range(128)) if not c.isalnum())
UPPER, LOWER = string.ascii_uppercase, string.ascii_lowercase
BUCKETS = 10_000
#: Most samples taken from one sorted run, on average. A segment exceeds its even share by
#: at most one part in this many of all rows.
SAMPLES = 256


def _words(text: Column) -> Column:
    """The words of a text with A to Z in lower case; other letters stay as they are.

    Exchanging single characters and splitting at spaces is much faster than a pattern."""
    plain = F.translate(F.coalesce(text, F.lit("")), APART + UPPER, " " * len(APART) + LOWER)
    return F.array_remove(F.split(plain, " "), "")


def _runs(words: Column, longest: int) -> Column:
    """All runs of one to ``longest`` words that follow each other, joined by a space."""
    if longest == 1:
        return words

    def of(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1)))
        return F.coalesce(F.transform(starts, lambda i: F.array_join(F.slice(words, i, F.lit(n)), " ")), F.array())

    return F.concat(*[of(n) for n in range(1, longest + 1)])


def buckets(texts: DataFrame, longest: int = 1, n_buckets: int = BUCKETS) -> DataFrame:
    """``texts`` with the number of words and the bucket of every feature, as ``_words`` and ``_buckets``."""
    split = with_step(texts, _found=_words(F.col("text")))
    hashed = F.transform(_runs(F.col("_found"), longest), lambda f: (F.crc32(f.cast("binary")) % n_buckets).cast("int"))
    return split.select(*texts.columns, F.size("_found").alias("_words"), hashed.alias("_buckets"))


def bucket_counts(bucketed: DataFrame, n_buckets: int) -> list[int]:
    """How many features each bucket holds; the result has one number a bucket, whatever the input."""
    counts = [0] * n_buckets
    for row in bucketed.select(F.explode("_buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def gains(raw: list[int], target: list[int]) -> list[int]:
    """How much likelier the target draws each bucket than the raw texts do, in thousandths of a
    natural logarithm, rounded down. Every bucket counts as if it held one more feature."""
    raw_all, target_all = float(sum(raw) + len(raw)), float(sum(target) + len(target))
    return [
        math.floor(1000 * math.log((t + 1.0) * raw_all / ((s + 1.0) * target_all))) for s, t in zip(raw, target, strict=True)
    ]


def _literal(values: list, kind: str) -> Column:
    """A nested list of whole numbers as one literal."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in ascending order of whole-number columns without nulls.

    ``rows`` should be stored, as they are read three times. Rows that tie in all of ``order``
    share neighbouring ranks in any order.
    """
    spark = rows.sparkSession
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    every = max(rows.count() // (segments * min(segments, SAMPLES)), 1)
    key = F.struct(*[F.col(c).cast("long").alias(c) for c in order])

    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # place within its run
    samples = (
        rows.select(key.alias("key"))
        .sortWithinPartitions("key")
        .withColumn("place", place)
        .where(F.col("place") % every == every // 2)
        .select("key", F.row_number().over(Window.orderBy("key")).alias("n"), F.count("*").over(Window.partitionBy()).alias("all"))
    )
    step = F.greatest(F.ceil(F.col("all") / segments), F.lit(1))
    picked = samples.where(F.col("n") % step == 0).select("key.*").distinct().orderBy(*order).collect()
    splitters = _literal([list(r) for r in picked], "array<array<bigint>>")

    def bisect(state: Column, _: Column) -> Column:
        low, high = state["low"], state["high"]
        half = F.floor((low + high) / 2).cast("int")
        below = F.get(splitters, half) < F.array(*[F.col(c).cast("long") for c in order])
        return F.when(low >= high, state).otherwise(
            F.struct(F.when(below, half + 1).otherwise(low).alias("low"), F.when(below, high).otherwise(half).alias("high"))
        )

    start = F.struct(F.lit(0).alias("low"), F.lit(len(picked)).alias("high"))
    steps = F.sequence(F.lit(0), F.lit(math.ceil(math.log2(len(picked) + 1))))
    split = rows.withColumn("_segment", F.aggregate(steps, start, bisect, lambda s: s["low"]))
    before = Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = split.groupBy("_segment").count().select("_segment", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_segment").orderBy(*order))
    return (
        split.withColumn("_place", place)
        .join(offsets, "_segment")
        .select(*rows.columns, (F.col("_before") + F.col("_place")).alias("rank"))
    )


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    n_buckets: int = BUCKETS,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Every document with its number of features, weight and score, and its rank if drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are left out.
    Features are all runs of up to ``longest`` words. Of the documents with at least
    ``least_words`` words, ``percent`` percent are drawn, the highest scores first and the
    smaller ``doc_id`` first among equal ones. A null or empty text has no features and weight
    0. Repeated rows count as often as they occur; a null id ranks before all others.
    """
    docs = docs.select("doc_id", "text")
    found = buckets(docs, longest, n_buckets)
    counted = [bucket_counts(b, n_buckets) for b in (found, buckets(target.select("text"), longest, n_buckets))]
    gain = _literal(gains(*counted), "array<bigint>")
    total = F.aggregate("_buckets", F.lit(0).cast("long"), lambda acc, b: acc + F.get(gain, b))
    n = F.size("_buckets").cast("long")
    summed = F.col("_total")
    mean = F.when(n == 0, F.lit(0).cast("long")).otherwise(F.floor((summed - F.pmod(summed, n)) / n))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighed = with_step(found, _total=total).select(
        "doc_id", "_words", n.alias("n_features"), mean.alias("weight"), F.floor(-1000 * F.ln(-F.ln(uniform))).alias("_luck")
    )
    scored = weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.col("_luck")).alias("score"), (F.col("_words") >= least_words).alias("_fit")
    ).checkpoint()
    fit = scored.where("_fit").select(
        "*", (-F.col("score")).alias("_down"), F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("_id")
    )
    drawn = fit.count() * percent // 100
    ranks = ranked(fit, "_down", "_id").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank").cast("long")).alias("rank")
    )
    rest = scored.where("not _fit").select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    return ranks.unionByName(rest)
