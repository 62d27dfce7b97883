import os

import corpus_pipeline
from geomart.llm.common import only_result, shared_folder, stored
from llm.documents import COLUMNS


def test_stages_pass_documents_on(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
        assert docs.columns == columns
        assert left // 2 < docs.count() <= left, name
        left = docs.count()
    assert docs.select("doc_id").distinct().count() == left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_repeated_passages_of_over_50_words_and_strings_of_few_words_go(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    fifty = " ".join(f"v{i}" for i in range(50))
    unspaced = "".join(chr(0x4E00 + i) for i in range(140))
    texts = [
        f"first {passage} end",
        f"second\n{passage.replace(' ', '  ')} stop",
        f"third {fifty} end",
        f"fourth {fifty} stop",
        f"fifth {unspaced} end",
        f"sixth ({unspaced}) stop",
        None,
    ]
    assert len(passage) < 400 <= len(unspaced.encode())
    docs = spark.createDataFrame([(i, text, *[None] * 4) for i, text in enumerate(texts)], COLUMNS)
    left = corpus_pipeline.remove_repeated_strings(spark, docs, "")
    assert left.schema == docs.schema
    found = {r.doc_id: r.text and r.text.split() for r in left.collect()}
    assert found == {
        0: ["first", "end"],
        1: ["second", "stop"],
        2: texts[2].split(),
        3: texts[3].split(),
        4: ["fifth", "end"],
        5: ["sixth", "()", "stop"],
        6: None,
    }


def test_only_the_result_stays_stored(spark):
    stored(spark.range(1))
    before = set(os.listdir(shared_folder(spark).removeprefix("file:")))
    result = only_result(lambda: stored(stored(spark.range(5)).where("id > 1")))
    assert len(set(os.listdir(shared_folder(spark).removeprefix("file:"))) - before) == 1
    assert result.count() == 3
