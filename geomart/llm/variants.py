"""Groups the spellings of a word that are one typing error apart.

Two words are near if one inserted, deleted or replaced code point turns one into the other; that is so exactly
if their common prefix and common suffix together reach the longer one's length less one. The place of the
difference lies in one of a few stretches of the word, and outside that stretch both words are equal. So words
are dealt into tiles that agree outside one stretch, and in each tile every word is compared with every other
through padded matrices of code points. A tile that would be too large is dealt again by the exact place, where
only near words meet.

Null texts hold no words. Repeated rows count as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import LOWER, stored

#: Letters of Latin alphabets, up to code point 255.
RUN = re.compile("([A-Za-zÀ-ÿ]+)")
OTHER = re.compile("[^A-Za-zÀ-ÿ]")

#: Code points of a text that are taken apart at a time.
PIECE = 100_000

#: Stretches that a word is cut into.
STRETCHES = 4

#: Words of a tile that are compared with each other; larger tiles are dealt again.
TILE = 2_000

#: Code points compared at a time.
AT_ONCE = 2_000_000

#: Distinct runs that a task counts before it passes the counts on.
COUNTED = 50_000

PAIRS = "a string, a_n long, b string, b_n long"


def pieces(text: str) -> Iterator[list[str]]:
    """The text in order, as lists whose odd places hold the runs of letters."""
    at = 0
    while at < len(text):
        cut = OTHER.search(text, at + PIECE)
        stop = cut.start() if cut else len(text)
        yield RUN.split(text[at:stop])
        at = stop


def small(run: str) -> str:
    """Makes capitals A to Z small."""
    return run.lower() if run.isascii() else run.encode("latin-1").translate(LOWER).decode("latin-1")


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """word and n of every run of letters, capitals A to Z made small."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: Counter[str] = Counter()

        def counted() -> pd.DataFrame:
            words = pd.Series(map(small, runs), dtype=object)
            return pd.DataFrame({"word": words, "n": list(runs.values())})

        for batch in batches:
            for text in batch["text"]:
                for parts in pieces(text):
                    runs.update([run for run in parts[1::2] if len(run) >= min_length])
                    if len(runs) > COUNTED:
                        yield counted()
                        runs.clear()
        yield counted()

    words = docs.where("text is not null").select("text").mapInPandas(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def padded(words: list[str], width: int) -> np.ndarray:
    """The code points of one word a row, filled up with zeros."""
    codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    return codes.astype(np.uint8) if codes.max() < 256 else codes


def near_in_tiles(tile: np.ndarray, words: list[str], length: int, first: np.ndarray, last: np.ndarray) -> Iterator:
    """Places of near words (i, j) that share a tile, the longer of `length` code points.

    Rows come sorted by tile. Of the tiles that two words share, the one counts whose stretch holds the first place
    from which they agree to the end.
    """
    front = padded(words, length)
    back = padded([w[::-1] for w in words], length)
    full = np.fromiter((len(w) == length for w in words), bool, len(words))
    apart = 1
    at = np.arange(len(words))
    while len(at := at[at + apart < len(words)]) and len(at := at[tile[at] == tile[at + apart]]):
        for i in np.array_split(at, -(-len(at) * length // AT_ONCE)):
            i = i[full[i] | full[i + apart]]
            j = i + apart
            differs = front[i] != front[j]
            prefix = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
            differs = back[i] != back[j]
            suffix = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
            place = length - 1 - suffix
            near = (prefix >= place) & (place >= first[i]) & (place <= last[i])
            yield i[near], j[near]
        apart += 1


def near_words(words: DataFrame) -> DataFrame:
    """a, a_n, b and b_n: every pair of near words, once."""
    size = F.length("word")
    longer = words.withColumn("length", F.explode(F.array(size, size + 1)))
    stretch = F.explode(F.sequence(F.lit(0), F.lit(STRETCHES - 1)))

    def dealt(places: DataFrame) -> DataFrame:
        """Rows with the same `tile` agree before the place `first` and after the place `last`."""
        after = F.col("length") - 1 - F.col("last")
        begin, end = F.substring("word", F.lit(1), F.col("first")), F.expr("right(word, length - 1 - last)")
        return places.where(after >= 0).withColumn("tile", F.xxhash64("length", "first", "last", begin, end))

    places = longer.withColumn("_stretch", stretch).select(
        "word",
        "n",
        "length",
        F.floor(F.col("length") * F.col("_stretch") / STRETCHES).cast("int").alias("first"),
        (F.floor(F.col("length") * (F.col("_stretch") + 1) / STRETCHES) - 1).cast("int").alias("last"),
    )
    coarse = stored(dealt(places.where(F.col("last") >= F.col("first"))))
    large = stored(coarse.groupBy("tile").count().where(F.col("count") > TILE).select("tile"))
    fine = coarse.join(large, "tile", "left_semi").withColumn("first", F.explode(F.sequence("first", "last")))
    tiles = coarse.join(large, "tile", "left_anti").unionByName(dealt(fine.withColumn("last", F.col("first"))))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def found() -> Iterator[pd.DataFrame]:
            rows = pd.concat(waiting, ignore_index=True)
            for length, part in rows.groupby("length", sort=False):
                word, n = part["word"].to_numpy(), part["n"].to_numpy()
                edges = part["first"].to_numpy(), part["last"].to_numpy()
                for i, j in near_in_tiles(part["tile"].to_numpy(), word.tolist(), length, *edges):
                    a, b = pd.Series(word[i], dtype=object), pd.Series(word[j], dtype=object)
                    yield pd.DataFrame({"a": a, "a_n": n[i], "b": b, "b_n": n[j]})

        for batch in batches:
            if not len(batch):
                continue
            unfinished = batch["tile"] == batch["tile"].iloc[-1]
            waiting.append(batch[~unfinished])
            if not unfinished.all():
                yield from found()
                waiting = []
            waiting.append(batch[unfinished])
        if waiting:
            yield from found()

    dealt_out = tiles.repartition("length", "tile").sortWithinPartitions("length", "tile")
    return dealt_out.select("word", "n", "length", "first", "last", "tile").mapInPandas(compare, PAIRS)


def roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of the chain of forms; `forms`: word and form, which lead to no circle."""
    ends = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        ends = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return ends


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word; `words`: distinct word and its count n.

    The form is the most frequent near word, ties by code points, if it occurs at least `times` as often as the word.
    """
    words = stored(words)
    pairs = near_words(words)
    swapped = F.struct(*(F.col(x).alias(y) for x, y in zip(["b", "b_n", "a", "a_n"], pairs.columns)))
    ways = F.inline(F.array(F.struct(*pairs.columns), swapped))
    best = F.min(F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")))
    near = pairs.select(ways).groupBy("a", "a_n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= times * F.col("a_n")
    near = stored(
        near.select(
            F.col("a").alias("word"),
            "n_near",
            F.when(is_form, F.col("best.word")).alias("form"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        )
    )
    return (
        words.join(near, "word", "left")
        .join(roots(near.where("form is not null")), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
