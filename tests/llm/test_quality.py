"""Quality rules: counts against a plain-Python reading, adaptive verdicts, odd rows."""

import re
from collections import Counter

from shelfline.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words_note string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, again, len(covered)


def prose(seed, n=120):
    return " ".join(f"word{(seed * 31 + i * 7919) % 9973}" for i in range(n)) + "."


def test_counts_match_a_plain_reading(spark):
    texts = [
        None, "", " \n\t ", "one", "a b a b a b a b", "x y z\nx y z\n\n \nx y z", "#tag | a|b <i> 100% & $5*",
        "\x0bv\x0cf\r\nend", "nbsp stays é 日本 😀", "a a a a a", prose(1) + "\n" + prose(1), "w " * 30000 + "end",
    ]
    rows = [(i, t, None, None, "x") for i, t in enumerate(texts)]
    found = quality.text_counts(spark.createDataFrame(rows, SCHEMA)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in found} == {i: counts(t) for i, t in enumerate(texts)}


def test_verdicts_adapt_to_the_group(spark):
    clean = [(i, prose(i), "en", "a", "") for i in range(300)]
    # A source of tables, where bars between cells are normal, and one such text elsewhere.
    tables = [(1000 + i, prose(i).replace(" ", " | "), "en", "tables", "") for i in range(300)]
    odd = [(5000, prose(7).replace(" ", " | "), "en", "a", ""), (5001, prose(8).upper(), "en", "a", "")]
    few = [(6000, prose(9), None, None, ""), (6001, prose(9), None, None, ""), (6002, None, None, None, "")]
    docs = spark.createDataFrame(clean + tables + odd + few, SCHEMA)
    kept = {r.doc_id: r.kept for r in quality.judge(quality.text_counts(docs).checkpoint()).collect()}
    assert len(kept) == docs.count()
    assert all(kept[r[0]] for r in clean + tables + few[:2])
    assert not kept[5000] and not kept[5001] and not kept[6002]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.judge(quality.text_counts(docs)).count() == 0
