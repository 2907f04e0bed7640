"""Importance sampling against a plain computation, and ranks of large and skewed tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shelfline.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(importance.UPPER, importance.LOWER)


def features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def by_hand(rows, targets, longest):
    docs = [(i, *features(t, longest)) for i, t in rows]
    s = Counter(b for _, _, f in docs for b in f)
    t = Counter(b for x in targets for b in features(x, longest)[1])
    whole_s, whole_t = sum(s.values()), sum(t.values())
    out = []
    for i, words, f in docs:
        gains = [
            math.floor(1000 * math.log((t[b] + 1.0) * (whole_s + 10000.0) / ((s[b] + 1.0) * (whole_t + 10000.0)))) for b in f
        ]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        out.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    fit = sorted((-score, i) for i, _, _, score, words in out if words >= 20)
    rank = {i: n for n, (_, i) in enumerate(fit[: len(fit) * 10 // 100], 1)}
    return sorted((*o[:4], rank.get(o[0])) for o in out)


@pytest.mark.parametrize("longest", [1, 2])
def test_against_plain_computation(spark, longest):
    rng = random.Random(4)
    words = ["Ärger", "ärger", "Don't", "it", "日本", "A1", "x-y", "\xa0", "END.", "\x00", "É"] + [f"w{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 25, 60])))) for i in range(700)] + [(700, None), (701, " . ")]
    targets = [" ".join(rng.choices(words[:20], k=30)) for _ in range(9)] + [None, ""]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, score string").repartition(5)
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    found = importance.importance_sample(docs, target, longest=longest)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == by_hand(rows, targets, longest)


def test_empty_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    target = docs.select("text").limit(0)
    found = importance.importance_sample(docs, target, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]
    assert importance.importance_sample(docs.limit(0), target).count() == 0


def test_ranks_are_exact_for_ties_and_any_order(spark):
    rng = random.Random(6)
    values = [(rng.choice([0, 0, 0, 5, rng.randint(-(10**6), 10**6)]), i) for i in range(5000)]
    rng.shuffle(values)
    rows = spark.createDataFrame(values, "a long, b long").repartition(7).checkpoint()
    found = importance.ranked(rows, "a", "b").orderBy("rank").collect()
    assert [(r.a, r.b) for r in found] == sorted(values)
    assert [r["rank"] for r in found] == list(range(1, 5001))
