"""Packing: token ids against the tokenizer, valid and tight sequences."""

import os
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from shelfline.llm import packing
from shelfline.llm.queries import tokenizer_path


def sequences_of(counts, capacity):
    layout = packing.Layout(counts, capacity)
    packing.reduce_dominated(layout)
    packing.best_fit(layout)
    placed, used = defaultdict(list), defaultdict(int)
    for length, rank, pieces, per, first, offset in layout.runs:
        assert rank == used[length]
        used[length] += pieces
        for i in range(pieces):
            placed[first + i // per].append((offset + i % per * length, length))
    assert used == counts
    for parts in placed.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert sorted(placed) == list(range(layout.sequences))
    return layout.sequences


def first_fit(counts, capacity):
    """Sequences that first fit needs, longest pieces first."""
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = next((i for i, room in enumerate(rooms) if room >= length), len(rooms))
            rooms[at:] = [capacity, *rooms[at + 1 :]] if at == len(rooms) else rooms[at:]
            rooms[at] -= length
    return len(rooms)


def test_layouts_are_valid_and_tight():
    rng = random.Random(3)
    for capacity in (1, 5, 10, 64, 100):
        for _ in range(60):
            counts = {n: rng.choice([1, 2, 3, 50]) for n in rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 20)))}
            n = sequences_of(counts, capacity)
            assert -(-sum(k * v for k, v in counts.items()) // capacity) <= n <= first_fit(counts, capacity)


def test_exact_partners_are_fixed_for_good():
    assert sequences_of({6: 3, 4: 3, 5: 2, 10: 1}, 10) == 5
    assert sequences_of({7: 2, 2: 2, 3: 1, 1: 1}, 10) == 3


def test_pieces_and_ids(spark):
    texts = [
        None, "", "Hello, World.", "it's  don't\n\nÉCOLE ΣΑΣ ΑΣ. İx <|endoftext|> a<|endoftext|>b", "x y\x85z\x1cq",
        "word " * 5000, "日本語 😀 ...", "Same", "Same",
    ]
    docs = spark.createDataFrame([(i % 8, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = packing.tokenized(docs, tokenizer_path(), with_ids=True).checkpoint()
    model = Tokenizer.from_file(tokenizer_path())
    whole = defaultdict(bytes)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start)):
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length and r.start == 4096 * r.piece
        whole[r.doc_id] += r.ids
    for i, text in enumerate(texts[:8]):
        if i:  # two rows share id 0
            ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
            assert whole[i] == struct.pack(f"<{len(ids)}I", *ids)
    placed = packing.packed(pieces)
    assert placed.count() == pieces.count()
    ids = {r.sequence_id: r.ids for r in packing.sequences(placed).collect()}
    assert sum(map(len, ids.values())) == sum(map(len, whole.values()))
    assert max(map(len, ids.values())) <= 4 * 4096 and len(ids) == 2
    assert packing.packed(pieces.limit(0)).count() == 0


if not os.environ.get("TOKENIZER_DIR"):
    pytestmark = pytest.mark.skip(reason="TOKENIZER_DIR is not set")
