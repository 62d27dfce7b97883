from geomart.llm import decontaminate
from llm.documents import COLUMNS, odd_documents

QUESTIONS = [
    (1, "A baker named Oskar sells 12 loaves in the morning and 30 loaves in the evening. How many loaves does Oskar sell in all?"),
    (2, "The train covers 80 km in the first hour and then slows down to half of that speed until it arrives."),
    (3, "too short"),
    (4, None),
]


def test_exact_and_filled_anew(spark):
    asked = [
        "Some text before. " + QUESTIONS[0][1] + " Some text after.",
        QUESTIONS[0][1].replace("Oskar", "Wilma").replace("12", "7"),
        # One name became two, so this asks something else.
        QUESTIONS[0][1].replace("Oskar", "Wilma", 1),
        "the TRAIN covers 95 miles in the first hour, and then slows down to half of that speed until it arrives!",
        "The train covers 80 km in the first hour and then everybody went home.",
    ]
    rows = odd_documents() + [(900 + i, text, *[None] * 4) for i, text in enumerate(asked)]
    items = spark.createDataFrame(QUESTIONS + QUESTIONS[:1], "item_id long, text string")
    docs = spark.createDataFrame(rows, COLUMNS)
    found = {(r.doc_id, r.item_id): r.changed for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(900, 1): False, (901, 1): True, (903, 2): True}
    kept = decontaminate.without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3


def test_several_passes_find_the_same(spark, monkeypatch):
    items = spark.createDataFrame(QUESTIONS, "item_id long, text string")
    docs = spark.createDataFrame([(i, text, *[None] * 4) for i, text in QUESTIONS], COLUMNS)
    monkeypatch.setattr(decontaminate, "INDEX_SIZE", 9)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} == {(1, 1), (2, 2), (3, 3)}
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0


def test_edited_and_partial_copies(spark):
    question = QUESTIONS[0][1]
    asked = [
        question.replace("in the evening", "late in the evening"),
        question.replace("loaves in the morning", "loaves in morning"),
        question.replace("Oskar", "Anna Maria Berg"),
        "It began so: " + question[: question.index(" How many")] + " Then it rained.",
        # Inserting a word does not hide that one name became two.
        question.replace("Oskar", "Wilma", 1).replace("in the evening", "late in the evening"),
        # Two versions, one after the other.
        question.replace("Oskar", "Wilma") + " " + question.replace("Oskar", "Hugo"),
    ]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    items = spark.createDataFrame(QUESTIONS, "item_id long, text string")
    found = {r.doc_id: r.changed for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {0: False, 1: False, 2: True, 3: False, 5: True}


def test_items_without_a_usable_window_are_found_whole(spark):
    items = [(1, "What is 17 times 23?"), (2, "3 5 8 13 21 34 55 89 144"), (3, None), (4, "")]
    texts = ["Say: what is 17 times 23? I do not know.", "What is 17 times 24?", "so 3, 5, 8, 13, 21, 34, 55, 89, 144 go on", "3 5 8 13 21 34 55 89 145", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1.0, False), (2, 2, 1.0, False)]


def test_an_instruction_that_items_share_is_no_leak(spark):
    rule = "Read the passage below and then choose the one of the four options that follow it which fits best."
    stories = [" ".join(f"{name}{i}" for i in range(90)) for name in ("river", "stone", "cloud")]
    items = [(i, f"{rule} {story}") for i, story in enumerate(stories)] + [(0, f"{rule} {stories[0]}")]
    texts = [f"At school we heard: {rule} We did.", items[1][1], "Once " + " ".join(stories[2].split()[20:45]), f"{rule} and {stories[0][:200]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 0)}
