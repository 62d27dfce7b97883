import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from geomart.llm import packing
from llm.documents import COLUMNS, odd_documents


def check(rows, capacity):
    """Each sequence is filled from 0 without gaps, up to the capacity."""
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for items in by.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


@pytest.mark.parametrize("capacity", [64, 2048])
def test_round_trip(spark, capacity):
    rows = odd_documents()
    odd = ["<|endoftext|> it's 12 o'clock\u00a0\u3000 x", " " * 100_000 + "a", "a" * 50_000, "-" * 50_000, "\r\n \n\t 😀é"]
    rows += [(800 + i, text, *[None] * 4) for i, text in enumerate(odd)]
    pieces = packing.tokenized(spark.createDataFrame(rows, COLUMNS), capacity)
    packed = packing.pack(pieces, capacity).collect()
    check(packed, capacity)
    encoder = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = sorted((r[0], [*encoder.encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in rows)
    whole = defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        ids = [int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert len(ids) == r.length and (r.piece == 0 or r.length == capacity)
        whole[r.doc_id].append((r.start, ids))
    for doc_id, ids in expected:
        copies = sum(d == doc_id for d, _ in expected)
        assert sum(len(x) for _, x in whole[doc_id]) == copies * len(ids)
        for start, part in whole[doc_id]:
            assert ids[start : start + len(part)] == part


def best_fit_decreasing(lengths, capacity):
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= n]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= n
        else:
            room.append(capacity - n)
    return len(room)


def test_needs_no_more_sequences_than_best_fit_item_by_item(spark):
    rng = random.Random(3)
    for capacity in (10, 50, 97):
        lengths = [rng.choice([rng.randint(1, capacity), 7, 1]) for _ in range(300)]
        pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
        used = check(packing.pack(pieces, capacity).collect(), capacity)
        assert -(-sum(lengths) // capacity) <= used <= best_fit_decreasing(lengths, capacity) + 1


def test_empty_table(spark):
    assert packing.pack(packing.tokenized(spark.createDataFrame([], COLUMNS))).count() == 0
