"""Mix sources to target weights.

The words of each source, document after document, are packed into blocks of fixed length.
Output shards hold a fixed number of slots. Which source fills a slot is drawn at random:
the counts of a shard follow a multinomial draw under the condition that the counts of all
shards add up to each source's target, so no target is missed by chance and no source is
repeated more than allowed. A source's slots run through a pseudorandom permutation of its
block numbers, pass after pass, and blocks join their slots by number. Everything depends
only on the documents, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.columns import SPACES, WORD, free_name, with_step, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
#: Rounds of the index permutation; slots that one task writes out at a time.
ROUNDS = 16
RUN = 4096


def permuted(index: str, size: str, key: str) -> Column:
    """A pseudorandom permutation of 0 .. size-1: the swap-or-not shuffle.

    Each round pairs every index with a partner and swaps the pair or not, on a bit hashed
    from the larger of the two. That is one-to-one for any size and needs no table.
    """
    partner = f"pmod(xxhash64({key}, r) - x, {size})"
    return F.expr(
        f"aggregate(sequence(1, {ROUNDS}), bigint({index}), (x, r) ->"
        f" if(xxhash64({key}, r, greatest(x, {partner})) & 1 = 1, {partner}, x))"
    )


def source_targets(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS
) -> DataFrame:
    """One row per source ``_s`` (a struct, so that null is a source): size and target in words.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times all words. A target stops at ``repeats`` times its source; what is left over goes to
    the others by weight. That level is the largest over all choices of which sources, by
    size per weight, have stopped.
    """
    order = F.row_number().over(Window.orderBy(F.col("_s.source").asc_nulls_last())) - 1
    by_ratio = Window.orderBy("_ratio", "_rank")
    everything = Window.partitionBy(F.lit(1))
    return (
        sized.groupBy("_s")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_rank", order)
        .withColumn("_weight", F.element_at(F.lit(list(weights)), (F.col("_rank") % len(weights) + 1).cast("int")))
        .withColumn("_most", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("_ratio", F.col("_most") / F.col("_weight"))
        .withColumn(
            "_level",
            (share * F.sum("source_size").over(everything) - F.sum("_most").over(by_ratio) + F.col("_most"))
            / (F.sum("_weight").over(everything) - F.sum("_weight").over(by_ratio) + F.col("_weight")),
        )
        .withColumn(
            "target", F.least(F.col("_weight") * F.max("_level").over(everything), F.col("_most"))
        )
        .select("_s", "_rank", "source_size", "target")
    )


def located(docs: DataFrame, buckets: int) -> DataFrame:
    """Place every document in its source's stream of words: ``_start`` is its first word.

    Running sums take two steps, within buckets of documents and over the buckets, so that
    a source of any size is spread over many tasks. ``_s, _bucket, _row`` name a row.
    """
    keyed = docs.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "size"), F.lit(buckets)))
    in_order = Window.partitionBy("_s", "_bucket").orderBy("doc_id", "size")
    placed = keyed.withColumns(
        {
            "_row": F.row_number().over(in_order),
            "_in_bucket": F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
        }
    )
    before = (
        keyed.groupBy("_s", "_bucket")
        .agg(F.sum("size").alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy("_s").orderBy("_bucket")) - F.col("_n"))
    )
    return placed.join(before.drop("_n"), ["_s", "_bucket"]).withColumn(
        "_start", F.col("_before") + F.col("_in_bucket")
    )


def slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """Every slot of the output: ``shard, position`` and the block ``_s, _block`` that fills it."""
    counted = targets.where("source_size > 0").withColumn(
        "_blocks", F.ceil(F.col("source_size") / block_words)
    )
    counted = counted.withColumn(
        "_slots", F.round(F.col("target") / F.col("source_size") * F.col("_blocks")).cast("long")
    )
    counted = counted.withColumns(
        {
            "_first": F.sum("_slots").over(Window.orderBy("_rank")) - F.col("_slots"),
            "_all": F.sum("_slots").over(Window.partitionBy(F.lit(1))),
        }
    ).where("_slots > 0")
    runs = counted.withColumn("_run", F.explode(F.expr(f"sequence(0, (_slots - 1) div {RUN})")))
    # A run is one small row until it is written out, so its size must not decide on the number
    # of tasks: a given number is kept, where Spark would otherwise put all runs into one.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = runs.repartition(tasks, "_rank", "_run").withColumn(
        "_slot", F.explode(F.expr(f"sequence(_run * {RUN}, least(_slots, (_run + 1) * {RUN}) - 1)"))
    )
    each = with_step(each, _at=permuted("_first + _slot", "_all", str(seed)))
    return each.select(
        "_s",
        permuted("_slot % _blocks", "_blocks", f"{seed + 1}, _rank").alias("_block"),
        (F.col("_slot") / F.col("_blocks")).cast("int").alias("_pass"),
        F.expr(f"_at div {shard_slots}").alias("shard"),
        (F.col("_at") % shard_slots).alias("position"),
    )


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 20240601,
) -> DataFrame:
    """Mix ``doc_id, source, size`` (words): one row per input row with ``source_size``,
    ``target`` (both of its source), ``taken`` (words the mix takes, repeats counted) and
    ``pieces``: its parts in the mix as (shard, position, pass, first word, words).

    The input is read several times, so pass a stored table. Further columns are kept.
    Empty documents take part with nothing; repeated rows each stand for themselves; an
    empty table gives an empty result.
    """
    keyed = docs.withColumn("_s", F.struct(F.col("source")))
    sized = keyed.select("_s", "doc_id", "size")
    targets = source_targets(sized, weights, share, repeats)
    rows = located(keyed, max(1, math.isqrt(docs.count())))
    name = ["_s", "_bucket", "_row"]
    first, last = f"_start div {block_words}", f"(_start + size - 1) div {block_words}"
    parts = (
        rows.where("size > 0")
        .select(*name, "size", "_start", F.explode(F.expr(f"sequence({first}, {last})")).alias("_block"))
        .withColumn("_from", F.greatest(F.col("_block") * block_words - F.col("_start"), F.lit(0)))
        .withColumn("_to", F.least((F.col("_block") + 1) * block_words - F.col("_start"), F.col("size")))
    )
    # For the same reason slots look small enough to broadcast, but they grow with the corpus.
    filled = slots(targets, block_words, shard_slots, seed).hint("merge")
    taken = (
        parts.join(filled, ["_s", "_block"])
        .groupBy(*name)
        .agg(
            F.sum(F.col("_to") - F.col("_from")).alias("taken"),
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("_pass").alias("pass"),
                        F.col("_from").alias("first_word"),
                        (F.col("_to") - F.col("_from")).alias("n_words"),
                        "shard",
                        "position",
                    )
                )
            ).alias("pieces"),
        )
    )
    return (
        rows.join(taken, name, "left")
        .join(targets, "_s")
        .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
        .select(*docs.columns, "source_size", "target", "taken", "pieces")
    )


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: the same columns, with the words that each pass takes.

    A document taken on two passes gives two rows; one that is not taken gives none. The
    white space between words stays as it was, ``n_chars`` follows the new text.
    """
    size = free_name(docs, "size")
    sized = docs.withColumn(size, word_count(F.col("text")))
    if size != "size":
        raise ValueError("rename the column 'size' before mixing")
    mixed = mix(sized, **options).where("taken > 0")
    mixed = mixed.withColumn("_pass", F.explode(F.array_distinct(F.col("pieces.pass"))))
    # Most passes take a document whole; only the others need its words one by one.
    mixed = with_step(mixed, _p=F.expr("filter(pieces, p -> p.pass = _pass)"))
    whole = F.expr("aggregate(_p, 0L, (a, p) -> a + p.n_words) = size")
    each = F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    mixed = with_step(mixed, _w=F.when(~whole, each))
    cut = F.btrim(
        F.expr(
            "array_join(transform(_p, p ->"
            " array_join(slice(_w, int(p.first_word) + 1, int(p.n_words)), '')), '')"
        ),
        F.lit(SPACES),
    )
    text = F.when(F.col("_w").isNull(), F.col("text")).otherwise(cut)
    out = with_step(mixed, _text=text)
    new = {"text": F.col("_text")} | ({"n_chars": F.length("_text").cast("long")} if "n_chars" in docs.columns else {})
    return out.withColumns(new).select(*docs.columns)
