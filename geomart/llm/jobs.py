"""Each operator applied to a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm import (
    blocks,
    decontaminate,
    language,
    licenses,
    line_rules,
    maxscore,
    packing,
    pages,
    simhash,
    suffixes,
    toxicity,
    vectors,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(count: int) -> Column:
    """A document's fold, from 0, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of every document; one fold in four is held out from learning."""
    docs = table(spark, folder, "documents")
    model = language.learn(docs.where(fold(4) != 2).select("text", "lang"))
    return language.identify(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places every piece of every document in a training sequence, with a checksum of its tokens."""
    pieces = packing.tokenized(table(spark, folder, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Counts exact licence phrases in every document and names its licences, also from misspelt notices."""
    found = licenses.scan(table(spark, folder, "documents"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.col("phrases.first_word")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.similarity", "notices.similarity")), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts the main text of every page."""
    return pages.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Network | None:
    """Trains on the labelled documents outside the held-out fold."""
    return toxicity.learn(docs, labels.where(fold(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for toxicity; one fold in five is held out from learning."""
    docs = table(spark, folder, "documents")
    scores = toxicity.score(docs, toxicity_model(docs, table(spark, folder, "labels")))
    return scores.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated strings of 400 bytes, as a digest."""
    left = suffixes.cut_repeated_bytes(table(spark, folder, "documents"))
    return left.select(
        "doc.doc_id",
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the repetition rules to every document, with the counts that they rest on."""
    return line_rules.judge(table(spark, folder, "documents"), host="source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "boilerplate",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Lists the benchmark items that each document holds, also with other numbers, names or units."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages of 35 words, as a digest."""
    left = blocks.cut_repeated_passages(table(spark, folder, "documents"))
    return left.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For one vector in twenty, the 20 others of highest inner product."""
    whole = vectors.integer_vectors(table(spark, folder, "embeddings"), 64)
    return maxscore.top_scores(whole.where("vec_id % 20 = 0"), whole, 20)
