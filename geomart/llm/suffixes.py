"""Exact substring deduplication in the manner of a suffix array, on bytes.

Suffixes need ordering only to the depth of the threshold: those that agree so far are exactly the
repeated strings. Passes take the most significant digit first and go on only within groups of more
than one, as `geomart.llm.repeats` describes.

Null text counts as empty; texts below the threshold keep all bytes; each of two equal rows repeats
the other. An empty table gives an empty result.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomart.llm.blocks import word_tokens
from geomart.llm.common import only_result
from geomart.llm.repeats import RepeatFinder, joined, versioned, with_spans

#: A random 64-bit value for each byte value.
BYTE_HASHES = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

#: The words of `bytes.split`.
WORD = re.compile(rb"[^ \t\n\r\v\f]+")


def byte_tokens(text: bytes) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(text, np.uint8)]


@F.pandas_udf(T.StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long"))
def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        if found is None:
            rows.append((text, 0, 0))
            continue
        united = joined(np.array([(s["start"], s["end"]) for s in found], np.int64))
        edges = [0, *united.ravel().tolist(), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append((kept, len(text) - len(kept), len(united)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


@F.pandas_udf(T.StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    return kept.map(lambda text: text.decode("utf-8", "ignore"))


def cut_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc (the row as it came), kept (bytes), n_removed and n_spans of every document.

    Cuts each byte that a string of `length` bytes covers which also starts anywhere else.
    """
    spans = RepeatFinder(byte_tokens, length).spans(versioned(docs))
    return with_spans(docs, spans).select("doc", cut("text", "spans").alias("cut")).select("doc", "cut.*")


@F.pandas_udf(T.StringType())
def cut_both(texts: pd.Series, strings: pd.Series, passages: pd.Series) -> pd.Series:
    """Texts without spans of bytes and spans of words."""

    def left(text: bytes, in_bytes, in_words) -> str:
        spans = [(s["start"], s["end"]) for s in in_bytes] if in_bytes is not None else []
        if in_words is not None:
            words = [m.span() for m in WORD.finditer(text)]
            spans += [(words[s["start"]][0], words[s["end"] - 1][1]) for s in in_words]
        edges = [0, *(joined(np.array(spans, np.int64)).ravel().tolist() if spans else []), len(text)]
        return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "ignore")

    return pd.Series([left(*row) for row in zip(texts, strings, passages)], dtype=object)


def without_repeats(docs: DataFrame, length: int = 400, words: int = 51) -> DataFrame:
    """The documents without repeated strings of `length` bytes and repeated passages of `words` words.

    Passages of short words are shorter than the strings, and strings without spaces hold few words, so
    neither search finds what the other does. Both look at the texts as they came.
    """
    texts = versioned(docs)
    none = F.lit(None).cast("array<struct<start: long, end: long>>")
    strings = only_result(lambda: RepeatFinder(byte_tokens, length).spans(texts))
    passages = only_result(lambda: RepeatFinder(word_tokens, words).spans(texts))
    spans = (
        strings.select("doc_id", "version", F.col("spans").alias("strings"), none.alias("passages"))
        .union(passages.select("doc_id", "version", none, "spans"))
        .groupBy("doc_id", "version")
        .agg(F.struct(F.first("strings", True).alias("strings"), F.first("passages", True).alias("passages")).alias("spans"))
    )
    left = F.when(F.col("doc.text").isNotNull(), cut_both("text", "spans.strings", "spans.passages"))
    return with_spans(docs, spans).select(
        *(left.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns)
    )


def without_repeated_text(docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents with their repeated strings cut out of the text; a character cut in half goes too."""
    text = F.when(F.col("doc.text").isNotNull(), whole_characters("kept"))
    return cut_repeated_bytes(docs, length).select(
        *(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns)
    )
