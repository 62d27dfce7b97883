import random
import re
from collections import Counter

import pytest

from geomart.llm import variants
from llm.documents import COLUMNS


def is_near(a, b):
    """One code point inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, times=10):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if is_near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if near and counts[best] >= times * n else None
        rows[word] = [form, n, len(near), counts.get(form)]

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return {(word, row[0], root(word), *row[1:]) for word, row in rows.items()}


def misspelt_words(seed):
    """Made-up words with up to three errors each, runs of one letter and very long words among them."""
    rng = random.Random(seed)
    found = {"aaaaaaa", "aaaaaaaa", "aaaaaaab", "x" * 3000, "x" * 2999 + "y", "x" * 3001}
    for _ in range(25):
        word = [rng.choice("abcdé") for _ in range(rng.randint(7, 13))]
        for _ in range(12):
            found.add("".join(word))
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
    return {w: rng.choice([1, 2, 30, 400, 5000]) for w in found if w}


@pytest.mark.parametrize("tile", [2_000, 1])
def test_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(variants, "TILE", tile)
    counts = misspelt_words(4)
    found = variants.variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(counts) and set(rows) == plain_variants(counts)
    assert any(form and root != form for _, form, root, *_ in rows)


def test_words_of_odd_documents(spark):
    texts = [None, "", "1234 ...", "Abcdefg abcdefg ABCDEFG_x", "Élevage élevage ÉLEVAGE", "Élevage", "seventy " * 5000]
    docs = spark.createDataFrame([(i, text, *[None] * 4) for i, text in enumerate(texts)], COLUMNS)
    expected = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected["".join(c.lower() if c.isascii() else c for c in run)] += 1
    found = {r.word: r.n for r in variants.word_counts(docs).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}


def test_an_empty_table(spark):
    words = variants.word_counts(spark.createDataFrame([], COLUMNS))
    assert variants.variants(words).count() == 0
