"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut; nothing else is. How pieces are combined depends
only on how many there are of each length, so the packing itself works on that table, which
has at most one row per token of a sequence, whatever the size of the corpus:

* dominance reduction (Martello and Toth): a largest piece together with a partner is fixed
  for good when no other company of that piece could leave a better rest: partners that fill
  the sequence exactly, or the largest one that fits where at most one (or no better pair) fits;
* best fit: the remaining lengths, longest first, go to the fullest sequences that hold them.

The outcome says which ranks of each length go where; ranks are counted on the cluster.
"""

from __future__ import annotations

import json
import math
import os
import struct
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: Distinct words whose ids a worker remembers; then it starts anew.
REMEMBERED = 1_000_000
#: Marks after a word that are encoded apart from it.
MARKS = ".,;:!?#*$%&|<>"

PIECES = (
    "piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
)


def _token_bytes(encode, known: dict[str, bytes], text: str, fold_case: bool) -> bytes:
    """The ids of a text as little-endian 32-bit integers.

    The tokenizers meant here never join what white space separates, so a text's ids are
    those of its words, and a word is encoded once per worker. With ``fold_case`` the tokenizer
    lowers case itself, so doing it first saves encoding a word twice; special tokens and the
    one letter whose lower case depends on its place are left to the tokenizer.
    """
    for space in "\n\t\r\x0b\x0c":
        if space in text:
            text = text.replace(space, " ")
    if fold_case and "<|" not in text and "Σ" not in text:
        text = text.lower()
    parts = text.split(" ")
    if new := set(parts).difference(known):
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(parts)
        # Letters and the marks after them are separate tokens to these tokenizers.
        marked = {}
        for part in new:
            letters = part.rstrip(MARKS)
            if len(letters) < len(part) and letters.isalpha():
                marked[part] = letters, part[len(letters) :]
        learn = list({half for halves in marked.values() for half in halves}.union(new.difference(marked)).difference(known))
        known.update(zip(learn, encode(learn), strict=True))
        for part, (letters, marks) in marked.items():
            known[part] = known[letters] + known[marks]
    return b"".join(map(known.__getitem__, parts))


def _word_encoder(model: str) -> Callable[[list[str]], list[bytes]]:
    """A function that gives the ids of each of many words.

    Handing words over one by one costs as much as encoding them. Where the vocabulary marks
    the tokens that end a word, words of letters alone go in together and are told apart by these.
    """
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_str(model)
    suffix = json.loads(model)["model"].get("end_of_word_suffix")
    vocabulary = loaded.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix:
        ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def singly(words: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in loaded.encode_batch(words, add_special_tokens=False)]

    def together(words: list[str]) -> list[bytes]:
        ids = np.array(loaded.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = 4 * (np.flatnonzero(ends_word[ids]) + 1)
        if len(ends) != len(words):  # a letter to Python that the tokenizer splits off
            return singly(words)
        packed_ids, ends = ids.tobytes(), ends.tolist()
        return [packed_ids[start:end] for start, end in zip([0, *ends], ends)]

    def encode(words: list[str]) -> list[bytes]:
        plain = [w for w in words if w.isalpha()] if suffix else []
        if not plain:
            return singly(words)
        found = dict(zip(plain, together(plain), strict=True))
        other = [w for w in words if w not in found]
        found.update(zip(other, singly(other), strict=True))
        return [found[w] for w in words]

    return encode


@lru_cache(maxsize=1)
def _encoder(model: str) -> tuple[Callable[[list[str]], list[bytes]], dict[str, bytes], bool]:
    """How to encode words, the words encoded so far, and whether case is folded. A worker runs
    many tasks; it loads the tokenizer and learns each word for all of them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    encode = _word_encoder(model)
    return encode, {}, encode(["Aa", "Bb."]) == encode(["aa", "bb."])


def tokenized(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_TEXT,
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32, ids``.

    ``tokenizer`` is the path of a tokenizers file whose pre-tokenizer drops white space; the
    driver reads it, so executors need no copy. Every document ends with ``end_id``; a null
    text counts as empty. ``ids`` (little-endian unsigned 32-bit) stays null unless asked for.
    """
    model = Path(tokenizer).read_text(encoding="utf-8")
    kind = docs.schema["doc_id"].dataType
    schema = f"doc_id {kind.simpleString()}, {PIECES}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known, fold_case = _encoder(model)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            ids_of = batch.column("doc_id")
            rows: list[list] = [[] for _ in range(6)]
            for at, text in enumerate(batch.column("text")):
                ids = _token_bytes(encode, known, text.as_py() or "", fold_case) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    values = (at, piece, start // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None)
                    for column, value in zip(rows, values, strict=True):
                        column.append(value)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [ids_of.take(pa.array(rows[0], pa.int64())), *[pa.array(c, t) for c, t in zip(rows[1:], types, strict=True)]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class Layout:
    """Places runs of equal pieces: (length, first rank, pieces, pieces per sequence, first
    sequence, offset)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.used = dict.fromkeys(self.left, 0)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int, int]] = []

    def place(self, length: int, pieces: int, per_sequence: int, first: int, offset: int) -> None:
        self.runs.append((length, self.used[length], pieces, per_sequence, first, offset))
        self.used[length] += pieces
        self.left[length] -= pieces
        if not self.left[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n


def _best_pair(lengths: list[int], left: dict[int, int], room: int) -> int:
    """The largest sum of two remaining pieces that is at most ``room``; 0 if none."""
    best, low, high = 0, 0, len(lengths) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room or (low == high and left[lengths[low]] < 2):
            high -= 1
        else:
            best = max(best, total)
            low += 1
    return best


def reduce_dominated(layout: Layout) -> None:
    """Fix every piece, longest first, whose best company is certain."""
    for length in sorted(layout.lengths, reverse=True):
        while layout.left[length]:
            room, lengths, left = layout.capacity - length, layout.lengths, layout.left
            left[length] -= 1  # the piece itself is not its own company
            fitting = [x for x in lengths[: bisect_right(lengths, room)][-2:] if left[x]]
            smallest = next((x for x in lengths[:2] if left[x]), room + 1)
            second = smallest if left.get(smallest, 0) > 1 else next((x for x in lengths[:3] if x > smallest and left[x]), room + 1)
            left[length] += 1
            if not fitting or smallest > room:
                n = left[length]
                layout.place(length, n, 1, layout.open(n), 0)
                break
            partner = fitting[-1]
            certain = partner == room or smallest + second > room
            if not certain:
                third = 3 * smallest > room  # at most two more pieces fit
                certain = third and partner >= _best_pair(lengths, left, room)
            if not certain:
                break
            if partner == length:
                n = left[length] // 2
                layout.place(length, 2 * n, 2, layout.open(n), 0)
            else:
                n = min(left[length], left[partner])
                first = layout.open(n)
                layout.place(length, n, 1, first, 0)
                layout.place(partner, n, 1, first, length)


def best_fit(layout: Layout) -> None:
    """Put the remaining pieces, longest first, into the fullest sequences that hold them."""
    rooms: list[int] = []  # sorted; open[room]: runs of sequences (first, n) with that room
    open_runs: dict[int, list[tuple[int, int]]] = {}

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_runs:
                insort(rooms, room)
                open_runs[room] = []
            open_runs[room].append((first, n))

    for length in sorted(layout.lengths, reverse=True):
        while pieces := layout.left[length]:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            else:
                room, n = layout.capacity, -(-pieces // (layout.capacity // length))
                first = layout.open(n)
            per = min(room // length, pieces)
            full = min(n, pieces // per)
            layout.place(length, full * per, per, first, layout.capacity - room)
            keep(room - per * length, first, full)
            keep(room, first + full, n - full)


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    The input is read several times, so pass a stored table. Sequences are filled from 0
    without gaps. Repeated rows are packed each; an empty table gives an empty result.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    layout = Layout(counts, capacity)
    reduce_dominated(layout)
    best_fit(layout)
    spark = pieces.sparkSession
    runs = spark.createDataFrame(
        layout.runs, "length long, first_rank long, n long, per_sequence long, first_sequence long, first_offset long"
    )
    by_length = runs.groupBy("length").agg(
        F.collect_list(F.struct("first_rank", "n", "per_sequence", "first_sequence", "first_offset")).alias("_runs")
    )
    # Ranks within a length take two steps, so that a very common length is spread over tasks.
    buckets = max(1, math.isqrt(sum(counts.values())))
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    before = (
        keyed.groupBy("length", "_bucket")
        .agg(F.count("*").alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n"))
        .drop("_n")
    )
    ranked = keyed.withColumn("_row", F.row_number().over(inside) - 1).join(before, ["length", "_bucket"])
    # At most one row per length up to the capacity: the broadcast does not grow with the corpus.
    placed = (
        ranked.withColumn("_rank", F.col("_before") + F.col("_row"))
        .join(F.broadcast(by_length), "length")
        .withColumn(
            "_run",
            F.get(F.filter("_runs", lambda r: (r["first_rank"] <= F.col("_rank")) & (F.col("_rank") < r["first_rank"] + r["n"])), F.lit(0)),
        )
        .withColumn("_in_run", F.col("_rank") - F.col("_run.first_rank"))
    )
    return placed.select(
        *pieces.columns,
        (F.col("_run.first_sequence") + F.expr("_in_run div _run.per_sequence")).alias("sequence_id"),
        (F.col("_run.first_offset") + F.expr("_in_run % _run.per_sequence") * F.col("length")).alias("offset"),
    )


def sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence from packed pieces that carry ``ids``: ``sequence_id``, its
    ``ids`` and where its documents begin, so that attention can stop there."""
    return (
        placed.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))).alias("_p"))
        .select(
            "sequence_id",
            F.col("_p.offset").alias("offsets"),
            F.col("_p.doc_id").alias("doc_ids"),
            F.aggregate(F.col("_p.ids"), F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"),
        )
    )
