import math

import numpy as np
import pytest

from geomart.llm import maxscore, negatives, vectors

COLUMNS = "vec_id long, embedding array<float>, label int, score double, rank string, packed long"


def odd_rows(seed, count=150, width=12):
    """Vectors with close neighbours and ties, and ones that may take no part; extra columns have names used inside."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, width))
    rows = [(i, (centres[i % 6] + rng.standard_normal(width) / 3).tolist(), i % 4) for i in range(count)]
    rows += [(count + i, rows[i][1], rows[i + 1][2]) for i in range(20)]
    rows += [(500, None, 1), (501, [1.0, None], 1), (502, [math.nan, 1.0], 1), (503, [math.inf], 1), (504, [1e30], 1)]
    rows += [(None, [1.0], 1), (510, [1.0, -2.0], 2), (520, [], 2), (530, rows[5][1], None)]
    return [(*row, 0.5, "r", 7) for row in rows]


def whole_numbers(rows, factor, width=12):
    """ids, vectors and labels of the rows that take part."""
    usable = [r for r in rows if r[0] is not None and r[1] is not None]
    usable = [r for r in usable if all(x is not None and abs(x) < 1e20 for x in r[1])]
    filled = [[*np.float32(r[1]).astype(float), *[0.0] * (width - len(r[1]))] for r in usable]
    return [r[0] for r in usable], np.floor(np.array(filled) * factor).astype(int), [r[2] for r in usable]


@pytest.mark.parametrize("groups", [(65_536, 16_384), (10, 3)])
def test_highest_scores_match_brute_force(spark, monkeypatch, groups):
    monkeypatch.setattr(vectors, "ROWS", groups[0])
    monkeypatch.setattr(vectors, "QUERIES", groups[1])
    rows = odd_rows(1)
    table = vectors.integer_vectors(spark.createDataFrame(rows, COLUMNS), 8)
    found = maxscore.top_scores(table.where("vec_id % 10 = 0"), table, 7).collect()
    ids, whole, _ = whole_numbers(rows, 8)
    expected = []
    for own, query in zip(ids, whole):
        if own % 10 == 0:
            order = sorted((-int(row @ query), i) for i, row in zip(ids, whole) if i != own)[:7]
            expected += [(own, rank + 1, i, -score) for rank, (score, i) in enumerate(order)]
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.mark.parametrize("size", [1, 3_000, 20_000_000])
def test_shard_search_is_exact_at_every_magnitude(monkeypatch, size):
    monkeypatch.setattr(maxscore, "BLOCK", 16)
    rng = np.random.default_rng(size)
    whole = (rng.standard_normal((200, 20)) ** 3 * size).astype(np.int32)
    number = vectors.exact_type(whole, whole)
    shard = maxscore.Shard(np.arange(200), whole.astype(number))
    for own in range(0, 200, 9):
        ids, scores = shard.search(whole[own].astype(number), own, 5)
        exact = sorted((-sum(int(a) * int(b) for a, b in zip(row, whole[own])), i) for i, row in enumerate(whole) if i != own)
        assert [(-int(s), int(i)) for s, i in zip(scores, ids)] == exact[:5]


def test_hard_negatives_match_brute_force(spark):
    rows = odd_rows(2)
    table = vectors.integer_vectors(spark.createDataFrame(rows, COLUMNS), 16, "label")
    found = negatives.hard_negatives(table, "vec_id % 5 = 0", 3, 4, 20, 80).collect()
    ids, whole, labels = whole_numbers([r for r in rows if r[2] is not None], 16)
    expected = []
    for own, query, label in zip(ids, whole, labels):
        if own % 5 == 0:
            order = sorted((-int(row @ query), i, other) for i, row, other in zip(ids, whole, labels) if i != own)
            for score, positive, _ in [x for x in order if x[2] == label][:3]:
                close = [x for x in order if x[2] != label and 20 * -score <= 100 * -x[0] <= 80 * -score][:4]
                expected += [(own, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(close)]
    assert sorted(map(tuple, found)) == sorted(expected) and expected


def test_intervals_hold_every_score():
    import pandas as pd

    rng = np.random.default_rng(3)
    for width in (1, 7, 64, 100):
        whole = (rng.standard_normal((80, width)) * 50).astype(np.int32)
        turned = whole.astype(float) @ negatives.rotation(width)
        along = np.abs(turned).sum(axis=1) / np.sqrt(width)
        rows = pd.DataFrame(
            {
                "vec_id": range(80),
                "label": 0,
                "packed": [x.tobytes() for x in whole],
                "code": [x.tobytes() for x in negatives.bits(turned >= 0)],
                "along": along,
                "across": np.sqrt(np.maximum((turned**2).sum(axis=1) - along**2, 0)),
            }
        )
        index = negatives.Index(rows, np.float64)
        for query in whole[:10].astype(float):
            low, high = index.intervals(query)
            assert (low <= whole @ query).all() and (whole @ query <= high).all()


def test_nothing_comes_of_nothing(spark):
    table = vectors.integer_vectors(spark.createDataFrame([], COLUMNS), 8, "label")
    assert maxscore.top_scores(table, table, 3).count() == 0
    assert negatives.hard_negatives(table, "true").count() == 0
