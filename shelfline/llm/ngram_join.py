"""Join near-duplicate texts by the Jaccard similarity of their word n-grams, exactly.

Signatures after PartEnum: sets of similar size (a band) that are similar enough differ in at
most k elements. Elements are dealt into partitions by hash. When there are more partitions
than k, some are equal in both sets, so two similar sets share at least one signature. For
small k, signatures are hashes of all subsets of partitions that k differences can leave
untouched; for larger k, of single partitions, the first k + 1 that hold anything. Sets near
the upper end of their band also get the signatures of the next band.

The sets of a signature are first compared on bit sketches, whose distance never exceeds the
true one, and only those close enough are connected; signatures held by the same sets are
compared once. What is connected forms small candidate groups, whose texts are then compared
exactly. Groups too large for one task are cut into blocks, and every two blocks meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import components
from shelfline.llm.storage import scratch_tables
from shelfline.llm.word_hashes import mix, shingles

WORDS = 3
PERCENT = 90
BAND = 1.6
#: Partitions of a band for each difference it allows, since some partitions of a set are empty.
SPARE = 1.15
ENUMERATED = 3
#: Most shingles and sets that one comparing task holds of each of its two blocks.
BLOCK_SHINGLES = 2_000_000
BLOCK_SETS = 8192


def _bands(largest: int, percent: int) -> list[int]:
    """First size of each band; sizes below the first can only match identical sets."""
    edges = [max(1, -(-percent // (100 - percent)))]
    step = max(BAND, 100 / percent)
    while len(edges) < 3 or edges[-2] <= largest * 100 // percent + 1:
        edges.append(max(edges[-1] + 1, int(edges[-1] * step) + 1))
    return edges


def _band_signatures(items: np.ndarray, last: int, band: int, percent: int) -> np.ndarray:
    """Signatures of a set under the scheme of a band whose largest size is ``last``."""
    k = 2 * last * (100 - percent) // (100 + percent)
    parts = k + 2 if k <= ENUMERATED else int(k * SPARE) + 3
    part = (mix(items + np.uint64(band)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, values = part[order], mix(items[order])
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    held, sums = part[starts], np.add.reduceat(values, starts)
    tag = np.uint64(band * 1_000_003)
    if k <= ENUMERATED:
        every = np.zeros(parts, np.uint64)
        every[held] = sums
        chosen = list(combinations(range(parts), parts - k))
        return np.array([mix(np.array([every[list(c)] @ np.arange(1, len(c) + 1, dtype=np.uint64) + tag + np.uint64(i)]))[0] for i, c in enumerate(chosen)], np.uint64)
    # The most in which this set can differ from a similar one of the band. Of two similar sets,
    # the first equal partition that holds anything comes after at most as many others.
    most = (len(items) + min(last, len(items) * 100 // percent)) * (100 - percent) // (100 + percent)
    signs = mix(sums + held.astype(np.uint64) * np.uint64(7919) + tag)[: most + 1]
    # Sets with so few partitions may share none; they meet under a signature of their own.
    return signs if len(held) > most else np.append(signs, mix(np.array([tag]))[0])


def signatures(items: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Two sets whose similarity is at least ``percent`` share one of these or are equal."""
    edges = _bands(len(items), percent)
    band = int(np.searchsorted(edges, len(items), "right")) - 1
    found = [np.zeros(0, np.uint64)]
    if band >= 0:
        found.append(_band_signatures(items, edges[band + 1] - 1, band, percent))
    if len(items) * 100 // percent >= edges[band + 1]:
        last = edges[band + 2] - 1
        found.append(_band_signatures(items, last, band + 1, percent))
    return np.concatenate(found)


def _sketch(items: np.ndarray) -> np.ndarray:
    """Which of two to four bits an element are hit an odd number of times."""
    bits = max(64, 1 << (2 * len(items) - 1).bit_length())
    odd = np.bincount((mix(items) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _matrix(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches folded to the length of the shortest, which keeps their meaning."""
    width = min(map(len, sketches))
    return np.array([np.bitwise_xor.reduce(s.reshape(-1, width)) for s in sketches])


def _read(words: int, percent: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, signs, sketches = [], [], [], []
            for text in batch.column("text"):
                items = shingles((text.as_py() or "").encode().lower(), words)
                node = int((mix(items).sum() ^ mix(np.array([len(items)], np.uint64))[0]).astype(np.int64)) if len(items) else None
                # Copies of a set within a task share their signatures.
                new = node is not None and node not in seen
                sizes.append(len(items))
                nodes.append(node)
                signs.append(signatures(items, percent).view(np.int64) if new else None)
                sketches.append(_sketch(items).tobytes() if new else None)
                seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(signs, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "text_key", "n_shingles", "node", "signs", "sketch"],
            )

    return read


def _connected(
    sketches: np.ndarray, sizes: np.ndarray, percent: int, similar: Callable[[int, int], bool] | None = None
) -> np.ndarray:
    """The smallest index that each set is linked to, directly or by way of others.

    Sets link when their sketches are close enough and, if given, ``similar`` agrees. A set is
    compared only with those that nothing has reached yet."""
    label = np.arange(len(sizes))
    rest = label.copy()
    while len(rest):
        lead, rest = rest[0], rest[1:]
        reached = [lead]
        while reached and len(rest):
            one = reached.pop()
            total = sizes[rest] + sizes[one]
            near = np.minimum(sizes[rest], sizes[one]) * 100 >= np.maximum(sizes[rest], sizes[one]) * percent
            apart = np.bitwise_count(sketches[rest] ^ sketches[one]).sum(axis=1, dtype=np.int64)
            near &= apart * (100 + percent) <= total * (100 - percent)
            if similar:
                near[near] = [similar(one, other) for other in rest[near]]
            label[rest[near]] = lead
            reached.extend(rest[near])
            rest = rest[~near]
    return label


def _link_close(percent: int):
    """Connect the sets of each signature whose sketches are close; rows come in order of ``sign, i, j, node``."""

    def links(rows: pd.DataFrame) -> pa.RecordBatch:
        keys, nodes, sizes = rows[["sign", "i", "j"]].to_numpy(), rows["node"].to_numpy(), rows["n"].to_numpy()
        sketches = [np.frombuffer(s, np.uint64) for s in rows["sketch"]]
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(rows)]
        lead = nodes.copy()
        for start, end in zip(edges, edges[1:]):
            label = _connected(_matrix(sketches[start:end]), sizes[start:end], percent)
            lead[start:end] = nodes[start:end][label]
        linked = lead != nodes
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(lead[linked])], ["node", "lead"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            rows = pd.concat([*waiting, batch.to_pandas()], ignore_index=True)
            if len(rows):
                last = (rows[["sign", "i", "j"]] == rows[["sign", "i", "j"]].iloc[-1]).all(axis=1)
                waiting = [rows[last]]
                if not last.all():
                    yield links(rows[~last])
        if waiting:
            yield links(waiting[0])

    return link


def _compare(words: int, percent: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        nodes = group["node"].to_numpy()
        sets = [shingles((t or "").encode().lower(), words) for t in group["text"]]

        def similar(one: int, other: int) -> bool:
            shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
            return 100 * shared >= percent * (len(sets[one]) + len(sets[other]) - shared)

        label = _connected(_matrix([_sketch(s) for s in sets]), np.array([len(s) for s in sets]), percent, similar)
        return pd.DataFrame({"node": nodes, "lead": nodes[label]}).query("node != lead")

    return compare


def _in_blocks(members: DataFrame, group: str, blocks: DataFrame) -> DataFrame:
    """Deal the members of each group into its number of ``blocks``; every two blocks ``i, j`` meet."""
    return (
        members.join(blocks, group)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .drop("blocks", "block", "other")
    )


def _candidates(read: DataFrame, percent: int) -> DataFrame:
    """``node, root``: sets connected by shared signatures and close sketches."""
    # One shuffle serves both the count per signature and the way back to its sets.
    signed = read.select("node", F.explode("signs").alias("sign")).repartition("sign")
    marks = [F.sum(F.pmod(F.xxhash64("node", F.lit(i)), F.lit(1 << 31))).alias(f"mark{i}") for i in range(2)]
    groups = (
        signed.groupBy("sign")
        .agg(F.min("node").alias("lead"), F.max("node").alias("last"), F.count("*").alias("n"), *marks)
        .where("lead < last")
        .groupBy("lead", "last", "n", "mark0", "mark1")
        .agg(F.min("sign").alias("sign"))
        .select("sign", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks"))
    )
    sets = read.where("signs is not null").groupBy("node").agg(F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch"))
    sorted_rows = (
        _in_blocks(signed, "sign", groups)
        .join(sets, "node")
        .select("sign", "i", "j", "node", "n", "sketch")
        .repartition("sign", "i", "j")
        .sortWithinPartitions("sign", "i", "j", "node")
    )
    return components(sorted_rows.mapInArrow(_link_close(percent), "node bigint, lead bigint"))


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: one row per input row.

    Texts are compared with A-Z in lower case by their distinct ``words``-word shingles; a
    shorter text has its whole sequence as its only one. Two texts link when they share at
    least ``percent`` of all their shingles; ``component_id`` is the smallest ``doc_id`` that
    links reach. Texts without words link with nothing; null texts count as such. Copies of a
    text and repeated ids each keep their row. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    with scratch_tables(spark, "ngram-join") as store:
        read = store(
            texts.mapInArrow(
                _read(words, percent),
                f"doc_id {kind}, text_key bigint, n_shingles bigint, node bigint, signs array<bigint>, sketch binary",
            ),
            "sets",
        )
        candidates = _candidates(read, percent)
        members = candidates.union(candidates.select("root", "root").distinct())
        chosen = (
            read.where("node is not null")
            .join(members, "node")
            .groupBy("node", "root")
            .agg(F.min(F.struct("text_key", "doc_id")).alias("_of"), F.max("n_shingles").alias("n"))
            .checkpoint()
        )
        blocks = chosen.groupBy("root").agg(
            F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks")
        )
        dealt = _in_blocks(chosen.drop("n"), "root", blocks)
        with_text = dealt.join(texts.select("text", F.struct("text_key", "doc_id").alias("_of")), "_of")
        linked = with_text.select("node", "root", "i", "j", "text").groupBy("root", "i", "j").applyInPandas(
            _compare(words, percent), "node bigint, lead bigint"
        )
        labels = components(linked)
        joined = read.select("doc_id", "n_shingles", "node").join(labels, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        smallest = joined.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
        return (
            joined.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .checkpoint()
        )
