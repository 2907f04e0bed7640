"""Source mixing: targets, the cap on repeats, reruns and the mixed texts."""

from collections import Counter

from pyspark.sql import functions as F

from shelfline.llm import mixing
from shelfline.llm.columns import word_count


def water_level(sizes, weights=(5, 2, 1), share=1.5, cap=2):
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > cap * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        for s in full:
            target[s] = cap * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def corpus(spark):
    sources = ["b", "a", None, "É", "z", "b", "b", "b"]
    rows = [(i // 2, sources[i % 8], " ".join(f"w{i}.{j}" for j in range(i * 37 % 400))) for i in range(400)]
    rows += [(None, "a", None), (None, "a", ""), (5, "b", "same"), (5, "b", "same")]
    return spark.createDataFrame([(*r, len(r[2] or "")) for r in rows], "doc_id long, source string, text string, n_chars long")


def test_targets_caps_and_reruns(spark):
    sized = corpus(spark).withColumn("size", word_count(F.col("text"))).drop("text").checkpoint()
    mixed = mixing.mix(sized, block_words=16).drop("pieces").collect()
    again = mixing.mix(sized.repartition(7), block_words=16).drop("pieces").collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(key, mixed)) == sorted(map(key, again))
    assert len(mixed) == sized.count()
    assert all(0 <= r.taken <= 2 * r.size for r in mixed)
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = water_level(dict(sizes))
    for r in mixed:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - expected[r.source]) < 1e-6 * max(1, expected[r.source])
    assert all(abs(taken[s] - t) <= 32 for s, t in expected.items())


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 1000):
        found = spark.range(n).select(mixing.permuted("id", str(n), "42")).collect()
        assert sorted(r[0] for r in found) == list(range(n))


def test_mixed_texts_hold_the_words_taken(spark):
    docs = corpus(spark)
    mixed = mixing.mixed_texts(docs, block_words=16).checkpoint()
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(word_count(F.col("text")))).first()[0]
    sized = docs.withColumn("size", word_count(F.col("text"))).checkpoint()
    assert words == mixing.mix(sized, block_words=16).agg(F.sum("taken")).first()[0]
    used = Counter(w for r in mixed.collect() for w in r.text.split())
    assert max(n for w, n in used.items() if w != "same") == 2
    assert mixing.mixed_texts(docs.limit(0)).count() == 0
