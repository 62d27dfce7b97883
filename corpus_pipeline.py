"""Turns a raw corpus into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; the next one reads it from Parquet.
All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomart.llm import decontaminate, jobs, packing, simhash, suffixes, toxicity
from geomart.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that a classifier trained on the folder's labels calls toxic."""
    model = jobs.toxicity_model(docs, jobs.table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=4, radius=4)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts every string of 400 bytes and every passage of over 50 words that occurs more than once out of the texts."""
    return suffixes.without_repeats(docs, length=400, words=51)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a benchmark item, also a reworded one."""
    return decontaminate.without_leaks(docs, jobs.table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and places their pieces in sequences of 2048 tokens."""
    return packing.pack(packing.tokenized(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_strings),
    ("benchmark_decontamination", drop_leaked_benchmarks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
