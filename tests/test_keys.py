"""Surrogate keys: deterministic, NULL-safe and injective over their parts."""

from __future__ import annotations

from shelfline.functions.keys import surrogate_key


def test_key_laws(spark):
    pairs = [("a-b", "c"), ("a", "b-c"), (None, "x"), ("", "x"), ("x", None), ("x", ""),
             ("~", "x"), ("1:a", "b"), ("1", ":ab"), (None, None), ("b", "a"), ("a", "b")]
    df = spark.createDataFrame(pairs, "p string, q string")
    keys = df.select("p", "q", surrogate_key("p", "q").alias("k")).collect()
    assert len({r.k for r in keys}) == len(pairs)
    assert all(len(r.k) == 32 and r.k == r.k.lower() for r in keys)
    again = df.select(surrogate_key("p", "q").alias("k")).collect()
    assert [r.k for r in again] == [r.k for r in keys]
