import random

import numpy as np

from geomart.llm import toxicity
from llm.documents import COLUMNS, invented


def labelled(rng, count):
    """Made-up texts; the toxic ones hold an invented insult."""
    for i in range(count):
        words = invented(rng, rng.randint(5, 80)).split()
        toxic = i % 4 == 0
        if toxic:
            words.insert(rng.randint(0, len(words)), rng.choice(["Grobnik!", "vorzel", "plimfex,"]))
        yield " ".join(words), int(toxic)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(labelled(rng, 600))], "doc_id long, text string, toxic int")
    net = toxicity.learn(rows.drop("toxic"), rows.drop("text"))
    held = list(labelled(rng, 200))
    docs = [(i, text, None, None, None, None) for i, (text, _) in enumerate(held)]
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(docs, COLUMNS), net).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, (_, toxic) in enumerate(held)]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(1, None, *[None] * 4), (2, "", *[None] * 4), (3, "vorzel " * 300_000, *[None] * 4)], COLUMNS)
    found = {r.doc_id: r.score for r in toxicity.score(odd, net).collect()}
    assert found[1] == found[2] < 0.5 <= found[3] <= 1
    assert sorted(r.doc_id for r in toxicity.without_toxic(odd, net).collect()) == [1, 2]


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    shape = [(w, toxicity.DIMENSIONS, toxicity.FILTERS) for w in toxicity.WIDTHS]
    units = len(shape) * toxicity.FILTERS
    net = toxicity.Network(
        np.zeros(1, int), rng.normal(size=(9, toxicity.DIMENSIONS)), [rng.normal(size=s) for s in shape],
        rng.normal(size=units), rng.normal(size=units) / 30, np.zeros(1),
    )
    ids, starts = toxicity.padded([rng.integers(0, 9, n) for n in (0, 5, 12)])
    truth, weight = np.array([0.0, 1.0, 1.0]), np.array([1.0, 2.0, 0.5])

    def loss():
        p = net.raw(ids, starts)
        return -(weight * (truth * np.log(p) + (1 - truth) * np.log(1 - p))).mean()

    for values, found in zip(net.parameters(), toxicity.gradients(net, ids, starts, truth, weight)):
        for at in rng.integers(0, values.size, 5):
            before = values.flat[at]
            values.flat[at] = before + 1e-6
            up = loss()
            values.flat[at] = before - 1e-6
            change = (up - loss()) / 2e-6
            values.flat[at] = before
            assert abs(change - found.flat[at]) < 1e-5


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a", *[None] * 4)], COLUMNS)
    net = toxicity.learn(docs, spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int"))
    assert net is None and toxicity.score(docs, net).first().score == 0


def test_few_toxic_texts_do_not_move_the_thresholds():
    net = toxicity.Network(
        np.zeros(toxicity.BUCKETS, int), np.zeros((1, toxicity.DIMENSIONS)),
        [np.zeros((w, toxicity.DIMENSIONS, toxicity.FILTERS)) for w in toxicity.WIDTHS],
        np.zeros(len(toxicity.WIDTHS) * toxicity.FILTERS), np.zeros(len(toxicity.WIDTHS) * toxicity.FILTERS), np.full(1, -2.0),
    )
    texts = [np.array([1, 2, 3])] * 40
    toxicity.calibrate(net, texts, np.array([1.0] * 2 + [0.0] * 38))
    assert (net.thresholds == 0.5).all()
    toxicity.calibrate(net, texts, np.array([1.0] * 20 + [0.0] * 20))
    assert (net.thresholds < 0.5).all()


def test_a_column_named_like_the_label_does_no_harm(spark):
    docs = spark.createDataFrame([(i, f"{'bad' if i % 2 else 'good'} word {i}", i) for i in range(40)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, i % 2, 5) for i in range(40)], "doc_id long, toxic int, quality int")
    kept = toxicity.without_toxic(docs, toxicity.learn(docs, labels))
    assert kept.columns == docs.columns and kept.count() <= 40
