"""Fill-in-the-middle: cuts against plain token lists, exact round trips."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfline.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text):
    tokens, digest = TOKEN.findall(text), hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(tokens)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, None, text
    if h[3] % 100 < 80:
        return n, "spm", prefix, middle, suffix, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", prefix, middle, suffix, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_against_token_lists_and_back(spark, monkeypatch):
    rng = random.Random(1)
    texts = ["", " ", "\n\n", "x", " x", "x ", "<P", "a <M> b", "<S> x", "é\x85ü \xa0 日本 😀", "S> <P", "word " * 30000]
    texts += ["".join(rng.choice(["a", ".", " ", "\t", "<", ">", "P", "é", "😀"]) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(3, "x", "n"), (7, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, units string").repartition(3)
    cut = fim.fill_in_middle(docs)
    found = cut.select("*", fim.restored(cut["output"], cut["form"]).alias("back")).collect()
    assert sorted(f[:7] for f in found) == sorted((i, *by_hand(i, t or "")) for i, t, _ in rows)
    assert all(f.back == (f.output if f.form == "plain" else f.prefix + f.middle + f.suffix) for f in found)
    assert {f.form for f in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_null_ids(spark):
    assert fim.fill_in_middle(spark.createDataFrame([(None, "a b c")], "doc_id long, text string")).count() == 1


def test_sentences(spark):
    docs = spark.createDataFrame([(i, "One two. Three! Four five") for i in range(60)], "doc_id long, text string")
    found = fim.fill_in_middle(docs, percent=100, unit="sentences").collect()
    whole = {"", "One two.", "One two. Three!", "One two. Three! Four five"}
    assert {f.prefix for f in found} == whole and {f.n_units for f in found} == {3}
    assert {f.prefix + f.middle for f in found} <= whole


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 1000])
def test_ranks(n):
    symbols = np.random.default_rng(n).integers(0, 4, n).astype(np.uint8)
    matrix, at = fim.WaveletMatrix(symbols, 2), np.arange(n + 1)
    for s in range(4):
        assert (matrix.rank(s, at) == np.concatenate(([0], np.cumsum(symbols == s)))).all()


def test_texts_are_indexed_in_parts(monkeypatch):
    monkeypatch.setattr(fim, "PART", 10)
    assert list(fim._parts(np.array([0, 4, 8, 30, 31, 31]))) == [(0, 2), (2, 3), (3, 5)]
    assert list(fim._parts(np.array([0]))) == []
