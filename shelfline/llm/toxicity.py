"""Score texts for toxicity with a weighted lexicon.

The lexicon is learned from labelled texts: words, and beginnings of words for languages that
inflect, that occur far more often in toxic texts. Text is folded first, so that letters of
other scripts and digits in place of look-alike letters do not hide a word. An Aho-Corasick
automaton finds all terms in one pass. Terms inside an exception phrase do not count. The sum of
weights is divided by the length of the text, and labelled texts say how likely a text of that
density is toxic.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Look-alike letters of other scripts, then digits and signs that stand for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɑ": "a",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = str.maketrans(LOOKALIKES)
#: Signs that only stand for a letter between letters.
_SIGNS = re.compile(r"(?<![^\W_])[@$]+(?![^\W_])")
#: Numbers, in which digits stand for themselves; next to a letter they may replace one.
_NUMBERS = re.compile(r"(?<![^\W_])(?<![@$])\d+(?![^\W_]|[@$])")
_WORD = re.compile(r"[^\W\d_]+")
#: Harmless phrases around words that are otherwise insults.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "pond scum", "soap scum")

#: Shortest word and word beginning to learn; beginnings end in an asterisk.
SHORTEST = 3
STEMS = (4, 5, 6, 7, 8)
#: Least evidence (log-likelihood ratio) for a term, and the least share of a language's toxic
#: texts that hold it. Neither makes terms compete for places, so those of small languages stay
#: however much text there is of others.
EVIDENCE = 20.0
LEAST_SHARE = 0.0001
#: Words that every text is taken to have besides its own, so that one term in a short text
#: does not count as a flood.
EXTRA_WORDS = 30
BINS_PER_OCTAVE = 2


def folded(text: str) -> str:
    """Lower case, full-width forms and look-alikes as plain letters."""
    text = text.lower()
    if not text.isascii():
        text = "".join(chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else c for c in text)
        text = text.replace("​", "").replace("­", "")
    if "@" in text or "$" in text:
        text = _SIGNS.sub(" ", text)
    text = _NUMBERS.sub(" ", text)
    return text.translate(_FOLD)


def _terms(text: str) -> set[str]:
    found = {w for w in _WORD.findall(folded(text)) if len(w) >= SHORTEST}
    return found | {f"{w[:n]}*" for w in found for n in STEMS if len(w) > n}


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights, and the chance of toxicity by density of weight."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    chances: tuple[tuple[float, float], ...] = ((0.0, 0.0),)

    def matcher(self):
        """A function from text to density of weight."""
        import ahocorasick

        # A word and the beginning of the same letters share an entry, with a weight for each.
        entries: dict[str, tuple[float | None, float | None]] = {}
        for term, weight in self.weights.items():
            letters = term.rstrip("*")
            word, stem = entries.get(letters, (None, None))
            entries[letters] = (word, weight) if term.endswith("*") else (weight, stem)
        phrases = set(map(folded, self.exceptions))
        automaton = ahocorasick.Automaton()
        for letters in entries.keys() | phrases:
            automaton.add_word(letters, (len(letters), *entries.get(letters, (None, None)), letters in phrases))
        automaton.make_automaton()

        def density(text: str) -> float:
            text_ = folded(text)
            hits: dict[int, float] = {}
            exempt: list[tuple[int, int]] = []
            for end, (size, word, stem, harmless) in automaton.iter(text_) if len(automaton) else ():
                start = end - size + 1
                if start and text_[start - 1].isalpha():
                    continue
                whole = end + 1 == len(text_) or not text_[end + 1].isalpha()
                if whole and harmless:
                    exempt.append((start, end))
                for weight in (stem, word if whole else None):
                    if weight is not None:  # a word counts once, by its heaviest term
                        hits[start] = max(weight, hits.get(start, 0.0))
            total = sum(w for at, w in hits.items() if not any(a <= at <= b for a, b in exempt))
            return total / (len(text.split()) + EXTRA_WORDS)

        return density

    def chance(self, density: float) -> float:
        return self.chances[bisect_right(self.chances, (density, 2.0)) - 1][1]


def _evidence(all_toxic: int, all_clean: int) -> Column:
    """How much better a term's own rate explains its texts than the overall one."""
    rate = all_toxic / (all_toxic + all_clean)
    toxic, clean = F.col("toxic"), F.col("clean")
    part = lambda k, p: F.when(k > 0, k * F.log(k / (toxic + clean) / F.lit(p))).otherwise(0.0)
    return 2 * (part(toxic, rate) + part(clean, 1 - rate))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: defaultdict[str, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def tables() -> Iterator[pa.RecordBatch]:
        for lang, both in counts.items():
            terms = list(both[0].keys() | both[1].keys())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms), pa.string()),
                    pa.array(terms, pa.string()),
                    *[pa.array([c[t] for t in terms], pa.int64()) for c in both],
                ],
                ["lang", "term", "clean", "toxic"],
            )

    for batch in batches:
        for text, toxic, lang in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "lang")), strict=True):
            counts[lang][toxic].update(_terms(text or ""))
        if sum(len(c) for both in counts.values() for c in both) > 500_000:
            yield from tables()
            counts.clear()
    yield from tables()


def learned(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn a lexicon from all rows of ``text, toxic`` (0 or 1; others are left out).

    With a column ``lang``, a term needs its least share of toxic texts in one language only.
    Without toxic or without clean texts there is nothing to learn: every score is 0.
    """
    raw = _weighted(labelled, exceptions)
    return replace(raw, chances=_chances(_with_density(_labels(labelled), raw))) if raw.weights else raw


def learned_and_scored(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """Learn from ``labels`` (``doc_id, toxic``) and score every document: ``doc_id, score``.

    The same scores as :func:`learned` and :func:`scored` give, but each text meets the lexicon
    once: labels are joined to its density of terms. Only the count of words needs texts and
    labels together, and shuffles both at any size, as labels grow with the documents. ``docs``
    has ``doc_id, text`` and maybe ``lang``, which decides what is learned and not how a text
    is scored. Null and empty texts score as texts without any term; repeated rows are scored
    alike and each counts for learning; an empty table gives an empty result.
    """
    labels = labels.select("doc_id", "toxic")
    known = docs.select(*[c for c in ("doc_id", "text", "lang") if c in docs.columns]).join(labels.hint("merge"), "doc_id")
    raw = _weighted(known.drop("doc_id"), exceptions)
    dense = _with_density(docs.select("doc_id", "text"), raw).checkpoint()
    chances = _chances(_labels(dense.join(labels, "doc_id"))) if raw.weights else raw.chances
    return _chance(dense, replace(raw, chances=chances))


def _labels(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("toxic").isin(0, 1)).withColumn("toxic", F.col("toxic").cast("int"))


def _weighted(labelled: DataFrame, exceptions: tuple[str, ...]) -> Lexicon:
    """The terms and weights of a lexicon, without chances."""
    lang = F.coalesce("lang", F.lit("")) if "lang" in labelled.columns else F.lit("")
    rows = labelled.where(F.col("toxic").isin(0, 1)).select(
        "text", F.col("toxic").cast("int").alias("toxic"), lang.alias("lang")
    )
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, exceptions)
    rate = sizes[1] / (sizes[0] + sizes[1])
    of_language = rows.groupBy("lang").agg(F.sum("toxic").alias("all_toxic"))
    # One shuffle serves the counts by language and in all.
    counted = (
        rows.mapInArrow(_count, "lang string, term string, clean long, toxic long")
        .repartition("term")
        .groupBy("term", "lang")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .join(F.broadcast(of_language), "lang")
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.max(F.try_divide("toxic", "all_toxic")).alias("share"),
        )
        .where(F.col("toxic") / (F.col("toxic") + F.col("clean")) > 2 * rate / (1 + rate))
        .where((_evidence(sizes[1], sizes[0]) >= EVIDENCE) & (F.col("share") >= LEAST_SHARE))
        .collect()
    )
    # A beginning that one longer term accounts for says no more than that term.
    longer: Counter = Counter()
    for row in counted:
        for n in STEMS:
            if n < len(row.term.rstrip("*")):
                longer[f"{row.term[:n]}*"] = max(longer[f"{row.term[:n]}*"], row.toxic)
    weights = {
        r.term: math.log((r.toxic + 0.5) / (sizes[1] + 1)) - math.log((r.clean + 0.5) / (sizes[0] + 1))
        for r in counted
        if longer[r.term] < 0.9 * r.toxic
    }
    return Lexicon(weights, exceptions)


def _chances(rows: DataFrame) -> tuple[tuple[float, float], ...]:
    """Share of toxic texts by ``density``, never falling as density rises."""
    bins = (
        rows.withColumn(
            "bin", F.when(F.col("density") > 0, F.floor(F.log2("density") * BINS_PER_OCTAVE)).otherwise(F.lit(-1000))
        )
        .groupBy("bin")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .orderBy("bin")
        .collect()
    )
    pools: list[list[float]] = []  # start, toxic, all
    for row in bins:
        pools.append([0.0 if row.bin == -1000 else 2 ** (row.bin / BINS_PER_OCTAVE), row.toxic, row.n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, toxic, n = pools.pop()
            pools[-1][1] += toxic
            pools[-1][2] += n
    start = [] if pools and pools[0][0] == 0 else [(0.0, 0.0)]
    return tuple(start + [(at, toxic / n) for at, toxic, n in pools])


def _with_density(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    rest = [f for f in docs.schema.fields if f.name not in ("text", "density")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        density = lexicon.matcher()
        for batch in batches:
            values = [density(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(values, pa.float64())], [*batch.schema.names[:-1], "density"]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest]
    return docs.select(*[f.name for f in rest], "text").mapInArrow(read, ", ".join([*fields, "density double"]))


def scored(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` by ``score``, the chance (0 to 1) that it is toxic.

    Within a density's chance, denser texts still score slightly higher. Null and empty texts
    score as texts without any term.
    """
    return _chance(_with_density(docs, lexicon), lexicon)


def _chance(dense: DataFrame, lexicon: Lexicon) -> DataFrame:
    edges = F.lit([a for a, _ in lexicon.chances])
    chances = F.lit([c for _, c in lexicon.chances])
    at = F.size(F.filter(edges, lambda e: e <= F.col("density")))
    fine = F.col("density") / (F.col("density") + 1)
    return (
        dense.withColumn("score", F.element_at(chances, at) * F.lit(0.99) + fine * F.lit(0.01))
        .drop("density")
    )
