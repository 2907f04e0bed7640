"""Find passages that occur word for word in several documents, with a sparse suffix array.

Of each text's suffixes only those at content-selected positions are kept, about one in
eleven; a shared passage selects the same positions everywhere. Suffixes are sorted by their
first words, so that neighbours share the longest beginnings, and once more by the words before
them. Neighbours that can share enough are extended to the left and right on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.shared_words import neighbours, only_shared, per_document, places, selected, whole_copies, with_texts
from shelfline.llm.storage import scratch_tables
from shelfline.llm.word_hashes import mix, windows, words

LEAST_WORDS = 50
#: Words at the start of a suffix that must agree before texts are compared.
BEGINNING = 30


def _bounds(n: int) -> np.ndarray:
    """Where the eight parts of ``n`` words begin and end."""
    return np.arange(9) * n // 8


def _parts(hashes: np.ndarray, first: np.ndarray, step: int, n: int) -> np.ndarray:
    """A byte for each eighth of the ``n`` words from ``first`` on, forwards or backwards, the
    nearest first: sorting by it puts those side by side that agree the furthest."""
    padded = np.concatenate((np.zeros(n, np.uint64), hashes, np.zeros(n, np.uint64)))
    around = padded[(n + first)[:, None] + step * np.arange(n)]
    sums = np.add.reduceat(mix(around + np.arange(n, dtype=np.uint64)), _bounds(n)[:-1], axis=1)
    shifts = np.arange(56, -1, -8, dtype=np.uint64)
    return np.bitwise_or.reduce((mix(sums) >> np.uint64(56)) << shifts, axis=1)


def _suffixes(least: int, beginning: int):
    def pick(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        keys = windows(hashes, beginning)
        at = selected(hashes, least - beginning + 1)
        at = at[at < len(keys)]
        n = least - beginning
        return at, keys[at], _parts(hashes, at + beginning, 1, n), _parts(hashes, at - 1, -1, n)

    return pick


def _can_reach(least: int, beginning: int):
    """Whether two places can share ``least`` words, by the parts after and before their beginnings."""
    # With so many equal parts, at most so many words agree.
    bounds = _bounds(least - beginning)
    most = np.append(np.maximum(bounds[1:] - 1, bounds[:-1]), least)

    def agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = a.view(np.uint64) ^ b.view(np.uint64)
        return most[sum((apart < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))]

    return lambda after_a, after_b, before_a, before_b: (
        agreeing(after_a, after_b) + agreeing(before_a, before_b) + beginning >= least
    )


def extended(a: np.ndarray, b: np.ndarray, at_a: int, at_b: int) -> tuple[int, int]:
    """How many words agree before and from a pair of positions."""
    n = min(at_a, at_b)
    left = a[at_a - n : at_a][::-1] != b[at_b - n : at_b][::-1]
    m = min(len(a) - at_a, len(b) - at_b)
    right = a[at_a : at_a + m] != b[at_b : at_b + m]
    return int(left.argmax()) if left.any() else n, int(right.argmax()) if right.any() else m


def _extend(least: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int]] = []
            for row in batch.to_pylist():
                a, b = (words(row[c].encode())[0] for c in ("text_a", "text_b"))
                matches: set[tuple[int, int, int]] = set()
                for seed in row["seeds"]:
                    left, right = extended(a, b, seed["at_a"], seed["at_b"])
                    if left + right >= least:
                        matches.add((seed["at_a"] - left, seed["at_b"] - left, left + right))
                for at_a, at_b, n in sorted(matches):
                    rows += [(row["a"], at_a, n, row["b"]), (row["b"], at_b, n, row["a"])]
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["node", "first_word", "n_words", "other"]
            )

    return read


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, first_word, n_words, other_doc_id``: the parts of each document that are covered
    by matches of ``least`` words or more with other documents, and whole texts that several
    documents hold.

    Words are separated by white space and compared as they are. Each document that holds a
    repeated passage has a row for it, with one other document that holds it too; a passage in
    n documents gives about n rows, not n squared. A place is compared with the texts that agree
    furthest after it and furthest before it. Where these are two others, and a third agrees
    less on each side but more in all, a part can come out shorter than with all pairs compared.
    Null, empty and shorter texts have none.
    """
    with scratch_tables(docs.sparkSession, "repeated-passages") as store:
        everything = store(places(docs, _suffixes(least, BEGINNING), ("after", "before")), "all")
        suffixes = store(only_shared(everything), "suffixes")
        close = _can_reach(least, BEGINNING)
        pairs = neighbours(suffixes, "after", "before", close).union(neighbours(suffixes, "before", "after", close))
        seeds = pairs.groupBy("a", "b").agg(F.collect_set(F.struct("at_a", "at_b")).alias("seeds"))
        matches = with_texts(docs, seeds.checkpoint()).mapInArrow(
            _extend(least), "node bigint, first_word bigint, n_words bigint, other bigint"
        )
        return per_document(docs, matches.distinct()).union(whole_copies(docs, least)).distinct().checkpoint()
