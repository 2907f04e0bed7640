"""Find and mask personal data: fixed patterns first, then contexts learned from them.

E-mail addresses, IP addresses, payment cards and international phone numbers have a form
of their own and are found by pattern. They also seed a search for identifiers without such
a form. The words in front of a seed are a lexical pattern; patterns and the values seen
after them form a graph, which is scored back and forth: a pattern is as good as the values
it introduces, and a value as good as the patterns that introduce it. Patterns that end up
with high confidence mark the values after them that no fixed pattern knows, such as a phone
number without its country code after "call me on". These values are seeds in turn: where they
stand after other words, those can be learned too, until nothing new is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.columns import free_name, with_step

#: kind -> pattern. Possessive quantifiers and look-behinds match the same text as plain
#: ones here, but keep very long runs of the same characters from being tried again at every
#: position.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Values that context may reveal: numbers of 7 digits and more with common separators,
#: addresses without a full domain, and longer numeric addresses.
CANDIDATE = r"(?<![A-Za-z0-9])(?:[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++|\(?[0-9](?:[()./\x20-]{0,2}[0-9]){6,}+)"
SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"
CONTEXT_CHARS = 48
ROUNDS = 3
MIN_SEEDS = 3
CONFIDENCE = 0.8


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return _digits(value).between(14, 19) & F.call_function(
            "luhn_check", F.regexp_replace(value, "[^0-9]", "")
        )
    if kind == "phone":
        return _digits(value).between(10, 15)
    return F.lit(True)


def _spans(text: str, kind: str, pattern: str) -> Column:
    """Matches from left to right as (start, kind, end, value); positions are code points.

    Splitting at the matches gives the gaps between them, so positions are running sums.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(F.col(text), pattern), lambda g: F.length(g))
    steps = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("value")))
    none = F.array().cast(SPANS)
    order = F.lit(KINDS.index(kind) if kind in KINDS else len(KINDS))
    placed = F.aggregate(
        F.filter(steps, lambda s: s["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda a, s: F.struct(
            (a["at"] + s["gap"] + F.length(s["value"])).alias("at"),
            F.array_append(
                a["spans"],
                F.struct(
                    (a["at"] + s["gap"]).alias("start"),
                    order.alias("kind"),
                    (a["at"] + s["gap"] + F.length(s["value"])).alias("end"),
                    s["value"].alias("value"),
                ),
            ).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return F.when(F.regexp_like(F.col(text), F.lit(pattern)), placed).otherwise(none)


def _valid_spans(text: str, kind: str) -> Column:
    return F.filter(_spans(text, kind, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("h"), F.crc32(text).alias("c"), F.length(text).alias("n"))


def marked(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_base`` (valid spans by start, then kind), ``_maybe`` (other values with the
    words before them) and ``_key`` (names the text). Null texts count as empty."""
    body = free_name(docs, "_body")
    df = with_step(docs, **{body: F.coalesce(text, F.lit(""))})
    spans = {f"_{k}": _valid_spans(body, k) for k in KINDS}
    df = with_step(df, **spans, _maybe=_spans(body, "maybe", CANDIDATE))
    base = F.sort_array(F.concat(*[F.col(c) for c in spans]))
    df = with_step(df, _base=base)
    before = lambda s: F.substring(
        F.col(body), F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS))
    )
    with_context = lambda s: F.struct(
        s["start"].alias("start"),
        s["end"].alias("end"),
        s["kind"].alias("kind"),
        s["value"].alias("value"),
        # The last two words before the value, in lower case, without the white space after them.
        F.regexp_extract(F.lower(before(s)), r"(\S+\s+\S+)[\s\"'(]*$", 1).alias("before"),
    )
    free = F.filter(
        F.col("_maybe"),
        lambda m: ~F.exists(F.col("_base"), lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
    )
    return df.withColumns(
        {
            "_seen": F.transform(F.concat("_base", free), with_context),
            "_key": _text_key(F.col(body)),
        }
    ).drop(body, "_maybe", *spans)


def _fits(kind: Column, value: Column) -> Column:
    """Whether a value could be of a kind at all."""
    digits = _digits(value)
    return (
        F.when(kind == 0, value.contains("@"))
        .when(kind == 1, F.lit(False))
        .when(kind == 2, ~value.contains("@") & digits.between(13, 19))
        .otherwise(~value.contains("@") & digits.between(7, 15))
    )


def _trusted(edges: DataFrame, rounds: int, min_seeds: int, confidence: float) -> DataFrame:
    """Contexts whose values are mostly of one kind: ``before`` and ``kinds``, by falling trust."""
    other = len(KINDS)
    # Only contexts with enough seeds can reach the confidence asked for.
    seeds = (
        edges.where(F.col("kind") < other)
        .groupBy("before", F.col("kind").alias("as_kind"))
        .agg(F.count("*").alias("seeds"))
        .where(F.col("seeds") >= min_seeds)
    )
    links = (
        edges.join(seeds, "before")
        .where((F.col("kind") < other) | _fits(F.col("as_kind"), F.col("value")))
        .select("before", "as_kind", "value", (F.col("kind") == F.col("as_kind")).cast("double").alias("seed"), (F.col("kind") < other).alias("known"))
    ).checkpoint()
    scored = links.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = scored.groupBy("before", "as_kind").agg(
            (F.sum("score") / (F.count("*") + F.lit(0.5))).alias("trust")
        )
        values = (
            links.where("not known")
            .join(patterns, ["before", "as_kind"])
            .groupBy("value", "as_kind")
            .agg(F.avg("trust").alias("worth"))
        )
        scored = links.join(values, ["value", "as_kind"], "left").withColumn(
            "score", F.when(F.col("known"), F.col("seed")).otherwise(F.col("worth"))
        )
    return (
        scored.groupBy("before", "as_kind")
        .agg((F.sum("score") / (F.count("*") + F.lit(0.5))).alias("trust"))
        .where(F.col("trust") >= confidence)
        .groupBy("before")
        .agg(F.sort_array(F.collect_list(F.struct("trust", (-F.col("as_kind")).alias("k"))), asc=False).alias("kinds"))
        .checkpoint()
    )


def _revealed(values: DataFrame, trusted: DataFrame) -> DataFrame:
    """The values of no fixed kind that follow a trusted context, with their best fitting kind as ``_best``."""
    fitting = F.filter("kinds", lambda k: _fits(-k["k"], F.col("value")))
    return (
        values.where(F.col("kind") == len(KINDS))
        .join(trusted, "before")
        .withColumn("_best", F.get(fitting, F.lit(0)))
        .where("_best is not null")
    )


def discovered(found: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS, confidence: float = CONFIDENCE) -> DataFrame:
    """Spans that learned contexts reveal: ``_key`` and ``_more``, one row per text.

    Values that a trusted context reveals become seeds themselves, so that other contexts they
    occur in can be learned, until no context reveals anything new.
    ``found`` comes from :func:`marked`; it is read several times, so pass a stored table.
    """
    # Copies of a text say nothing new: count each (text, place) once.
    seen = (
        found.select("_key", F.inline("_seen"))
        .where("before != ''")
        .distinct()
    )
    # The graph's edges: one per pattern and value, whatever the number of texts.
    edges = seen.groupBy("before", "value").agg(F.min("kind").alias("kind")).checkpoint()
    while True:
        trusted = _trusted(edges, rounds, min_seeds, confidence)
        new = _revealed(edges, trusted).groupBy("value").agg((-F.max("_best")["k"]).cast("int").alias("new_kind")).checkpoint()
        if new.isEmpty():
            break
        # A fixed pattern's own kind is the smaller number and stays.
        edges = (
            edges.join(new, "value", "left")
            .select("before", "value", F.least("kind", "new_kind").alias("kind"))
            .checkpoint()
        )
    return (
        _revealed(seen, trusted)
        .groupBy("_key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", (-F.col("_best")["k"]).cast("int").alias("kind"), "end", "value"))
            ).alias("_more")
        )
    )


def personal_data(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Add ``base`` (spans of the fixed patterns) and ``spans`` (these and the discovered
    ones), each an array of (start, kind, end, value) by start and kind.

    Empty and null texts have none. Repeated rows get the same spans.
    """
    read = marked(docs, text)
    learned = discovered(marked(docs.select(text), text).select("_key", "_seen").checkpoint(), **options)
    return (
        read.join(learned, "_key", "left")
        .withColumns(
            {
                "base": F.col("_base"),
                "spans": F.sort_array(F.concat("_base", F.coalesce("_more", F.array().cast(SPANS)))),
            }
        )
        .select(*docs.columns, "base", "spans")
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.lit(list(KINDS))
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets, as in ``<email>``.

    Where spans overlap, the text up to the end of the last one is replaced.
    """
    kinds = F.lit([f"<{k}>" for k in KINDS])
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= a["at"],
                F.concat(
                    a["parts"],
                    F.array(F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.element_at(kinds, s["kind"] + 1)),
                ),
            ).otherwise(a["parts"]).alias("parts"),
        ),
    )
    joined = F.transform(
        F.array(done), lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, F.get(joined, F.lit(0))).otherwise(text)
