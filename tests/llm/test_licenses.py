from geomart.llm import licenses
from llm.documents import COLUMNS


def scanned(spark, texts):
    rows = [(i, text, None, None, None, None) for i, text in enumerate(texts)]
    return sorted(licenses.scan(spark.createDataFrame(rows, COLUMNS)).collect(), key=lambda r: r.doc_id)


def test_exact_phrases_with_their_places(spark):
    found = scanned(spark, ["Under the MIT-License; under the mit license", "x CC BY-NC 4", "thunder the mit license", None, "", "é!"])
    assert [[(s.label, s.first_word, s.last_word) for s in r.phrases] for r in found] == [
        [("mit", 0, 3), ("mit", 4, 7)], [("cc-by-nc", 1, 3)], [], [], [], []
    ]
    assert [r.n_words for r in found] == [8, 5, 4, 0, 0, 1]


def test_misspelt_notices_within_the_edit_bound(spark):
    noise = "word " * 500
    found = scanned(spark, [
        noise + "Permision is hereby granted, fre of charge, to any person obtaining a copy " + noise,
        "Released under the GNU Genral Publik License.",
        "Released under the new library card of the general public in this town",
    ])
    assert [{s.label for s in r.notices} for r in found] == [{"mit"}, {"gpl"}, set()]
    span = found[0].notices[0]
    assert (span.first_word, span.last_word, span.edits) == (500, 512, 2)


def test_every_notice_with_edits_anywhere_but_in_telling_words_is_found():
    search = licenses.NoticeSearch(licenses.NOTICES)
    for notice, label, edits, _, telling in search.notices:
        words = notice.split()
        free = [i for i in range(1, len(notice) - 1) if words[notice.count(" ", 0, i)] not in telling and notice[i] != " "]
        for shift in range(1, 9):
            letters = list(notice)
            for k in range(edits):
                letters[free[(shift + k * len(free) // edits) % len(free)]] = "q"
            assert label in {x[2] for x in search.find(f" some words {''.join(letters)} and more ")}


def test_near_misses_of_other_licences(spark):
    texts = {
        "It is released under the BSD license.": {"bsd"},
        "It is released under the GPL licence.": {"gpl"},
        "It is relased under the ISC license.": {"isc"},
        "Text licensed under CC-BY-SA 4.0": {"cc-by-sa"},
        "Text licensed under CC BY ND": {"cc-by-nd"},
        "licensed under the Apache license, version 1": set(),
        "licensed under the Apache licence, version 2.0": {"apache-2"},
        "released under the MIT licence": {"mit"},
        "released under the new license": set(),
        "under the GNU Lesser General Public License": {"lgpl"},
    }
    found = scanned(spark, list(texts))
    assert [{s.label for s in [*r.phrases, *r.notices]} for r in found] == list(texts.values())


def test_phrases_match_brute_force(spark):
    import random
    import re

    rng = random.Random(9)
    words = "under the MIT license apache version 2 cc by nc é".split()
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", ", "]) for _ in range(rng.randint(0, 80))) for _ in range(150)]
    for text, row in zip(texts, scanned(spark, texts)):
        small = "".join(c.lower() if c.isascii() else c for c in text)
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        expected = sorted(
            (i, label)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(own))
            if own[i : i + len(phrase.split())] == phrase.split()
        )
        assert row.n_words == len(own) and sorted((s.first_word, s.label) for s in row.phrases) == expected
