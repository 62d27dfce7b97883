import random

from geomart.llm import language

WORDS = {
    "xa": "kata miro sulo pinta rako velu",
    "xb": "throx gwynd blesk frump strelk",
}


def sentence(rng, name, words=40):
    return " ".join(rng.choice(WORDS[name].split()) for _ in range(words))


def test_held_out_texts_are_named(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, name), name) for name in WORDS for _ in range(30)] + [(None, "xa"), ("kata", None), ("12", "xa")]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), per_language=20, centroids=2)
    texts = [sentence(rng, "xa"), sentence(rng, "xb"), sentence(rng, "xb", 50_000), None, "", "123 !?", "日本語の文章です" * 9]
    found = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    found = sorted(found, key=lambda r: r.doc_id)
    assert [r.lang_pred for r in found][:6] == ["xa", "xb", "xb", "und", "und", "und"]
    assert found[6].lang_pred in WORDS and found[6].rejected
    assert not found[0].rejected and all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    model = language.learn(spark.createDataFrame([(None, None)], "text string, lang string"))
    found = language.identify(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model).first()
    assert (found.lang_pred, found.score) == ("und", 0.0)
