"""Personal data: fixed patterns against plain regular expressions, learned contexts, masks.

All names, numbers and addresses here are made up for the tests.
"""

import re

from pyspark.sql import functions as F

from shelfline.llm import personal_data as pd

PLAIN = [
    re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    re.compile(r"[0-9]([\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in pattern.finditer(text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                0: True,
                1: all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                2: 14 <= len(digits) <= 19 and luhn(digits) if digits else False,
                3: 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), kind, m.end()))
    return ",".join(f"{pd.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_fixed_patterns(spark):
    texts = [
        None, "", "write to a.b@c.example.com_x@y.example, or @no.pe", "1.2.3.4.5.6.7.8 300.1.1.1 007.1.2.3",
        "pay 4111 1111 1111 1111 or 4111-1111-1111-1112 now", "+1 (555) 010-0199 +12 +44 20 7946 0958 x",
        "é😀 4111111111111111 😀 a@b.example", "a" * 50000, "a@b" + ".c" * 4000, "1" * 9000, "a@b.example " * 60, "+1((((" * 200,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans_of string")
    found = pd.personal_data(docs).select("doc_id", pd.listed(F.col("base")).alias("b")).collect()
    assert {r.doc_id: r.b for r in found} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_contexts_reveal_numbers_without_a_form_of_their_own(spark):
    seeds = [(i, f"Text {i}. Please call me on +1 (555) 010-01{i:02d} today") for i in range(20)]
    hidden = [(100, "You can call me on 555 010 7788 tonight"), (101, "CALL ME ON 5550107789")]
    clean = [(200, "The part number is 555 010 7788 here"), (201, "we sold on 20240601 items"), (202, "call me on Monday")]
    docs = spark.createDataFrame(seeds + hidden + clean, "doc_id long, text string")
    found = {r.doc_id: r for r in pd.personal_data(docs).withColumn("masked", pd.masked(F.col("text"), F.col("spans"))).collect()}
    assert found[100].masked == "You can call me on <phone> tonight"
    assert found[101].masked == "CALL ME ON <phone>"
    assert all(found[i].masked == t and not found[i].spans for i, t in clean)
    assert found[3].masked == "Text 3. Please call me on <phone> today"


def test_discovered_values_open_further_contexts(spark):
    local = [f"555 010 77{i:02d}" for i in range(6)]
    texts = [f"Please call me on +1 (555) 010-01{i:02d} today" for i in range(20)]
    texts += [f"You can call me on {number} tonight" for number in local[:5]]
    mobile = [f"Hello, my mobile is {number} as ever" for number in local]
    # Few of the numbers here are known as phones, so nothing is learned from this context.
    invoices = [f"We paid invoice number {number} in full" for number in [*local[:3], *(f"900 {i} 4411" for i in range(100, 130))]]
    rows = list(enumerate(texts + mobile + invoices))
    found = pd.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found}
    assert [spans[len(texts) + i] for i in range(6)] == [[(3, number)] for number in local]
    assert not any(spans[i] for i in range(len(texts) + len(mobile), len(rows)))


def test_empty_table(spark):
    assert pd.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
