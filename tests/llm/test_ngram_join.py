"""Near-duplicate groups against all pairs compared."""

import random
import re

import numpy as np
import pytest

from shelfline.llm import ngram_join
from shelfline.llm.components import components
from shelfline.llm.word_hashes import shingles, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, n=3):
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def brute(rows, percent):
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a, (i, s) in enumerate(sets):
        for j, t in sets[a + 1 :]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: (len(s), top(i)) for i, s in sets}


@pytest.mark.parametrize("percent", [80, 90])
def test_groups_match_all_pairs(spark, percent):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "É x y z"), (7, "é x y z")]
    for size in (9, 10, 11, 12, 20, 31, 60, 150, 400):
        base = [f"{size}w{i}" for i in range(size + 2)]
        for _ in range(14):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, size // 20])):
                text[rng.randrange(len(text))] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int")
    found = ngram_join.similar_groups(docs, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute(rows, percent)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 5)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[: i % 100] + [f"x{i}"] + base[i % 100 + 1 :])) for i in range(40)]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=88).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute(rows, 88)


def test_repeated_rows_and_ids(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (3, "a b c d"), (None, "q r s t"), (7, "other words here now")]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (3, 3), (7, 3), (7, 3), (7, 7)]
    assert ngram_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_hashes_do_not_depend_on_place():
    text = "ab cd\tab é\x0b" + "x" * 70 + " cd"
    hashes, starts, ends = words(text.encode())
    assert [text.encode()[a:b].decode() for a, b in zip(starts, ends, strict=True)] == WORD.findall(text)
    assert hashes[0] == hashes[2] and hashes[1] == hashes[5] and len(np.unique(hashes)) == 4
    assert len(shingles(b"", 3)) == 0 and len(shingles(b"a b", 3)) == 1


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 200), (100, 150)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 61), 0) | {150: 100, 200: 100}
