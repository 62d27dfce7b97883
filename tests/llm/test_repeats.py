import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from geomart.llm import repeats
from geomart.llm.blocks import cut_repeated_passages
from geomart.llm.suffixes import cut_repeated_bytes, without_repeated_text
from llm.documents import COLUMNS, odd_documents


def brute_force(sequences, length):
    """For each sequence which tokens a window covers that starts more than once overall."""
    count = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    covered = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if count[tuple(s[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        covered.append(gone)
    return covered


def expected_bytes(rows, length):
    texts = [(r[1] or "").encode() for r in rows]
    out = []
    for row, text, gone in zip(rows, texts, brute_force(texts, length)):
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((row[0], bytes(b for b, g in zip(text, gone) if not g), sum(gone), runs))
    return sorted(out)


@pytest.mark.parametrize("length", [40, 100])
def test_repeated_bytes_match_brute_force(spark, length):
    rows = odd_documents()
    found = cut_repeated_bytes(spark.createDataFrame(rows, COLUMNS).repartition(5), length).collect()
    got = sorted((r.doc.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found)
    assert got == expected_bytes(rows, length)
    assert any(r[2] for r in got) and any(not r[2] for r in got)


def test_documents_longer_than_a_block_match_brute_force(spark, monkeypatch):
    rows = odd_documents(2)
    rows.append((900, " ".join(r[1] or "" for r in rows[:30]), None, None, None, None))
    texts = pd.DataFrame({"doc_id": [r[0] for r in rows], "version": 0, "text": [(r[1] or "").encode() for r in rows]})
    monkeypatch.setattr(repeats, "BLOCK", 1 << 12)
    monkeypatch.setattr(repeats.Hashes, "up", {})
    monkeypatch.setattr(repeats.Hashes, "down", {})
    from geomart.llm.suffixes import byte_tokens

    runs = pd.concat(repeats.RepeatFinder(byte_tokens, 40).runs(21)(iter([texts])))
    # Every window of every document belongs to exactly one run.
    for text, (doc_id, own) in zip(texts["text"], ((i, runs[runs["doc_id"] == i]) for i in texts["doc_id"])):
        copies = sum(texts["doc_id"] == doc_id)
        windows = np.concatenate([np.arange(a, a + n) for a, n in zip(own["start"], own["windows"])] or [[]])
        assert len(windows) == copies * max(0, len(text) - 39)
        assert len(set(windows)) == max(0, len(text) - 39)


def test_repeated_passages_match_brute_force(spark):
    rows = odd_documents(3)
    found = cut_repeated_passages(spark.createDataFrame(rows, COLUMNS).repartition(3), 10).collect()
    texts = [(r[1] or "").encode().split() for r in rows]
    expected = sorted(
        (r[0], b" ".join(w for w, g in zip(t, gone) if not g), len(t), sum(gone))
        for r, t, gone in zip(rows, texts, brute_force(texts, 10))
    )
    assert sorted((r.doc.doc_id, bytes(r.kept), r.n_words, r.n_removed) for r in found) == expected


def test_documents_keep_their_columns_and_whole_characters(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, COLUMNS)
    left = without_repeated_text(docs, 40)
    assert left.schema == docs.schema
    expected = sorted((r[0], b.decode("utf-8", "ignore")) for r, (_, b, *_) in zip(sorted(rows, key=lambda r: r[0]), expected_bytes(rows, 40)) if r[1] is not None)
    assert sorted((r.doc_id, r.text) for r in left.where("text is not null").collect()) == expected


def test_empty_table(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert cut_repeated_bytes(empty).count() == 0
    assert cut_repeated_passages(empty).count() == 0


def test_joined_unites_overlapping_and_touching_spans():
    spans = np.array([(5, 9), (0, 3), (3, 4), (6, 7), (12, 13)])
    assert repeats.joined(spans).tolist() == [[0, 4], [5, 9], [12, 13]]
