"""Quality rules on repetition: within a document, and of lines across the documents of a host.

Lines that very many documents of one host share are its boilerplate. They are removed, and a document
that loses most of its text so is rejected. Everything here is a built-in column function.

Null text has no words and fails the word minimum; a null host is a host like any other; repeated rows
count as documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import same, stored

WHITE = "\t\n\x0b\f\r "
WHITE_RUN = r"[\x09-\x0D\x20]+"
SYMBOLS = "#*$%&|<>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_in(text: Column) -> Column:
    return F.filter(F.split(text, WHITE_RUN), lambda w: w != "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in windows of consecutive words that occur twice or more."""

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - window)
        hashed = F.transform(starts, lambda i: F.struct(F.xxhash64(*(words[i + k] for k in range(window))).alias("h"), i.alias("i")))
        return F.sort_array(hashed)

    def again(found: Column) -> Column:
        return F.filter(
            found,
            lambda x, k: F.coalesce(F.get(found, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(found, k + 1)["h"] == x["h"], F.lit(False)),
        )

    def covered(found: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda x: F.array(*(x["i"] + k for k in range(window)))))))

    counted = bound(words, lambda w: F.when(F.size(w) > window, covered(bound(windows(w), again))))
    return F.coalesce(counted, F.lit(0))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE, "") != "")


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, version (of the text), and what the rules within a document count."""
    text = F.coalesce("text", F.lit(""))
    dense = F.translate(text, WHITE, "")
    counted = bound(
        words_in(text),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")),
    )
    duplicates = bound(lines_with_words(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.select(
        F.col("doc_id"),
        F.hash("text").alias("version"),
        counted.alias("counted"),
        F.length(dense).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        duplicates.cast("long").alias("n_dup_lines"),
    ).select("doc_id", "version", "counted.*", "word_chars", "n_symbols", "n_dup_lines")


def line_hash(line: Column) -> Column:
    """Equal for lines that differ in case and spacing only."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, WHITE_RUN, " "))))


def host_lines(docs: DataFrame, host: str, most_documents: int) -> DataFrame:
    """doc_id, version, the share of its text in lines above the limit, and those lines' hashes."""
    lines = F.transform(
        lines_with_words(F.col("text")), lambda x: F.struct(line_hash(x).alias("line"), F.length(x).alias("chars"))
    )
    per_doc = docs.where("text is not null").select(
        "doc_id", F.hash("text").alias("version"), F.col(host).alias("host"), lines.alias("lines")
    )
    frequent = stored(
        per_doc.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .count()
        .where(F.col("count") > most_documents)
    )
    each = per_doc.select("doc_id", "version", "host", F.explode("lines").alias("x")).select(
        "doc_id", "version", "host", "x.*"
    )
    marked = each.join(frequent, (each["host"].eqNullSafe(frequent["host"])) & (each["line"] == frequent["line"]), "left")
    above = F.col("count").isNotNull()
    return marked.groupBy("doc_id", "version").agg(
        (F.sum(F.when(above, F.col("chars")).otherwise(0)) / F.sum("chars")).alias("boilerplate"),
        F.collect_set(F.when(above, each["line"])).alias("frequent_lines"),
    )


def judge(
    docs: DataFrame,
    host: str = "source",
    most_documents: int = 100,
    most_boilerplate: float = 0.5,
    least_words: int = 50,
    most_repeated: int = 50,
) -> DataFrame:
    """Every document's measures, base_failed, kept, boilerplate (share) and frequent_lines.

    most_documents: documents of a host that may share a line. most_boilerplate: share of the text that
    may go with lines above that. most_repeated: percentage of words in repeated windows of three.
    """
    rules, lines = measures(docs), host_lines(docs, host, most_documents)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    lost = F.coalesce("boilerplate", F.lit(0.0))
    return rules.join(lines, same(rules, lines, "doc_id", "version"), "left").select(
        *(rules[c] for c in rules.columns),
        failed.alias("base_failed"),
        (~failed & (lost <= most_boilerplate)).alias("kept"),
        lost.alias("boilerplate"),
        "frequent_lines",
    )


def clean(docs: DataFrame, **limits) -> DataFrame:
    """The kept documents without the lines that too many documents of their host share."""
    judged = judge(docs, **limits).where("kept").select("doc_id", "version", "frequent_lines")
    judged = judged.dropDuplicates(["doc_id", "version"])
    rows = docs.withColumn("_version", F.hash("text"))
    joined = rows.join(judged, rows["doc_id"].eqNullSafe(judged["doc_id"]) & (rows["_version"] == judged["version"]))
    good = F.filter(F.split(rows["text"], "\n"), lambda x: ~F.array_contains("frequent_lines", line_hash(x)))
    text = F.when(F.size("frequent_lines") > 0, F.array_join(good, "\n")).otherwise(rows["text"])
    return joined.select(*(text.alias(c) if c == "text" else rows[c] for c in docs.columns))
