"""Exact removal of repeated word passages, by anchors of fixed size.

Reference blocks of a fixed number of words are indexed by hash, every rolling window looks for its
block there, and hits are extended to the maximal repeated passage. Which blocks serve as reference
is chosen by their hash, alike in every copy of a passage, so that the rolling windows between two
anchors share one row; `geomart.llm.repeats` describes the passes.

Null text has no words; texts shorter than a window keep all; each of two equal rows repeats the
other. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomart.llm.common import WordTable
from geomart.llm.repeats import RepeatFinder, joined, versioned, with_spans

WORD_HASHES = WordTable(xxhash.xxh64_intdigest)


def word_tokens(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))


@F.pandas_udf(T.StructType().add("kept", "binary").add("n_words", "long").add("n_removed", "long"))
def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        words = text.split()
        count = len(words)
        if found is not None:
            united = joined(np.array([(s["start"], s["end"]) for s in found], np.int64))
            edges = [0, *united.ravel().tolist(), count]
            words = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
        rows.append((b" ".join(words), count, count - len(words)))
    return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])


def cut_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """doc (the row as it came), kept (words joined by one space, as bytes), n_words and n_removed.

    Cuts each word that a window of `window` words covers which also starts anywhere else.
    """
    spans = RepeatFinder(word_tokens, window).spans(versioned(docs))
    return with_spans(docs, spans).select("doc", cut("text", "spans").alias("cut")).select("doc", "cut.*")
