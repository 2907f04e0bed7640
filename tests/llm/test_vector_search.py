"""Exact nearest vectors against a full scan."""

import math
import random

from shelfline.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, k):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in good:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in good if i != q and len(w) == len(v))
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_matches_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 70)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    rng = random.Random(1)
    f32 = lambda x: math.floor(x * 4096) / 4096
    rows = [(i, [f32(rng.gauss(0, 0.4)) for _ in range(8)], "x") for i in range(400)]
    rows += [(1000 + i, rows[50][1], "x") for i in range(60)]  # many ties
    rows += [(2000, None, ""), (2050, [], ""), (2100, [None] * 8, ""), (2150, [float("nan")] * 8, ""), (None, rows[0][1], ""), (2200, [float("inf")] * 8, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    assert sorted(tuple(r) for r in found) == brute(rows, 5)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0], ""), (1, [1.0], "")], SCHEMA)
    assert [tuple(r) for r in vector_search.nearest(two, two.where("vec_id = 0")).collect()] == [(0, 1, 1, 65536)]
    assert vector_search.nearest(two.limit(0), two.limit(0)).count() == 0
