"""Byte-pair tokens against the tiktoken library, and exact round trips."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from shelfline.llm import byte_pairs
from shelfline.llm.queries import RANKS

#: A small vocabulary in which "bcd" is more urgent than the pair it grows from.
SMALL = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate((b"bcd", b"ab", b"cd", b"aa", b"bc", b"aaa", b"abcd"))}


def texts():
    rng = random.Random(2)
    odd = ["", " ", "a", "I'll  say\n\n it's 12345 times!!! \xa0　x\x85", "日本語 😀 ====== ", "a" * 5000, "ab" * 300 + "ba", "#" * 4000]
    return odd + ["".join(rng.choice("aaabbccdd  é") for _ in range(rng.randint(1, 60))) for _ in range(300)]


def compare(spark, ranks, remembered):
    pairs = byte_pairs.BytePairs(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, 0) for i, t in enumerate(texts())] + [(2, "a", 0), (0, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(4)
    ids = byte_pairs.encoded(docs, pairs, remembered)
    found = ids.select("*", pairs.decode(F.col("ids")).alias("back"), pairs.pack(F.col("ids")).alias("packed")).collect()
    assert len(found) == len(rows)
    by_id = {i: t for i, t, _ in rows if t is not None}
    for row in found:
        text = by_id[row.doc_id]
        assert row.ids == library.encode_ordinary(text), text[:80]
        assert bytes(row.back) == text.encode()
        assert bytes(row.packed) == b"".join(i.to_bytes(4, "little") for i in row.ids)
    assert byte_pairs.encoded(docs.limit(0), pairs).count() == 0


def test_small_vocabulary(spark):
    compare(spark, SMALL, 100)
    compare(spark, SMALL, 1)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_public_vocabulary(spark):
    compare(spark, byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)), 50)
