"""Finds every token that a repeated window of fixed length covers, over all documents.

A window is `length` consecutive tokens of one document; it is repeated if the same tokens also start
anywhere else. Sending every window through a shuffle would cost many times the input, so windows are
told apart digit by digit, as in a radix sort that starts at the most significant digit, and only
groups of more than one go on to the next pass.

A pass represents each window by the least-hashed stretch of some tokens in it, its seed. Equal
windows choose the same seed at the same place, and neighbouring windows mostly share theirs, so they
travel as one run. Runs whose seed occurs once hold no repeated window. Runs with the same seed that
are equal all around repeat in full. What is left, mostly the ends of shared passages, gets longer
seeds, until a seed is a whole window.

Seeds only group what may be equal: no window is left out, and equality is that of 128 hashed bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import same, stored, text_bytes

#: Tokens hashed at a time; longer documents are cut into overlapping blocks.
BLOCK_BITS = 18
BLOCK = 1 << BLOCK_BITS

#: Odd multipliers of the two polynomial hashes.
FIRST, SECOND = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

#: Each pass looks at this fraction of the windows that the one before took together.
FINER = 5

RUN_SCHEMA = "doc_id long, version int, start long, windows int, seed long, run long"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Hashes:
    """Hashes of any stretch of a token sequence, by prefix sums of a polynomial modulo 2**64."""

    up: dict[int, np.ndarray] = {}
    down: dict[int, np.ndarray] = {}

    def __init__(self, tokens: np.ndarray, base: int):
        if base not in self.up:
            self.up[base] = powers(base, BLOCK + 1)
            self.down[base] = powers(pow(base, -1, 1 << 64), BLOCK + 1)
        self.back = self.down[base]
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * self.up[base][: len(tokens)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of this length."""
        return (self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    least, span = values, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = width - span
    return np.minimum(least[:-rest], least[rest:]) if rest else least


@dataclass(frozen=True)
class RepeatFinder:
    """tokens: turns a text's bytes into one 64-bit hash per token."""

    tokens: Callable[[bytes], np.ndarray]
    length: int

    def blocks(self, batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token arrays of at most BLOCK tokens, with (row, start in the document, from, to) of each part.

        Every open window of the batch lies in one part; without a column `open`, all windows are open.
        """
        arrays, parts, used = [], [], 0
        step = BLOCK - self.length + 1
        for row, text in enumerate(batch["text"]):
            tokens = self.tokens(text)
            count = len(tokens) - self.length + 1
            stretches = [(0, count)] if "open" not in batch else [(x["start"], x["windows"]) for x in batch["open"][row]]
            for begin, windows in stretches:
                for at in range(begin, begin + windows, step):
                    part = tokens[at : min(at + step, begin + windows) + self.length - 1]
                    if used + len(part) > BLOCK:
                        yield np.concatenate(arrays), np.array(parts, np.int64)
                        arrays, parts, used = [], [], 0
                    parts.append((row, at, used, used + len(part)))
                    arrays.append(part)
                    used += len(part)
        if arrays:
            yield np.concatenate(arrays), np.array(parts, np.int64)

    def runs(self, width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Finds runs of windows that share a seed, with the hashes of the seed and of the whole run.

        width: the number of places that a seed can take in a window.
        """
        place = np.uint64(BLOCK - 1)

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
                for tokens, parts in self.blocks(batch):
                    row, begin, left, right = parts.T
                    first, second = Hashes(tokens, FIRST), Hashes(tokens, SECOND)
                    seeds = mixed(first.every(self.length - width + 1))
                    # The place in the low bits finds the seed again and settles ties for the leftmost.
                    ranked = (seeds & ~place) | np.arange(len(seeds), dtype=np.uint64)
                    chosen = (sliding_least(ranked, width) & place).astype(np.int64)
                    stop = right - self.length + 1
                    is_head = np.ones(len(chosen) + 1, bool)
                    is_head[1:-1] = chosen[1:] != chosen[:-1]
                    is_head[left] = is_head[stop] = True
                    heads = np.flatnonzero(is_head)
                    heads, until = heads[:-1], heads[1:]
                    part = np.searchsorted(left, heads, "right") - 1
                    inside = heads < stop[part]
                    heads, until, part = heads[inside], until[inside], part[inside]
                    seed_at = chosen[heads]
                    shape = ((seed_at - heads) * BLOCK + (until - heads)).astype(np.uint64)
                    yield pd.DataFrame(
                        {
                            "doc_id": ids[row[part]],
                            "version": versions[row[part]],
                            "start": heads - left[part] + begin[part],
                            "windows": until - heads,
                            "seed": seeds[seed_at].view(np.int64),
                            "run": mixed(second.of(heads, until + self.length - 1) + mixed(shape)).view(np.int64),
                        }
                    )

        return find

    def spans(self, docs: DataFrame) -> DataFrame:
        """doc_id, version and spans (start, end in tokens; `joined` unites them) of documents with repeats.

        docs: doc_id, version (of the text, for rows that share a doc_id) and text as bytes.
        """
        width, texts, found = self.length // 2 + 1, docs, []
        while True:
            runs = stored(texts.mapInPandas(self.runs(width), RUN_SCHEMA))
            # Seeds and groups are stored, so that Spark can split large partitions in the joins with them.
            seeds = stored(runs.groupBy("seed").count().where("count > 1").select("seed"))
            shared = stored(runs.join(seeds, "seed", "left_semi"))
            groups = stored(
                shared.groupBy("seed", "run").agg(
                    F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "start", "windows")).alias("one")
                )
            )
            repeated = shared.join(groups.where("n > 1").select("seed", "run"), ["seed", "run"], "left_semi")
            end = F.col("start") + F.col("windows") - 1 + self.length
            found.append(repeated.select("doc_id", "version", "start", end.alias("end")))
            if width == 1:
                break
            # One run stands for all that are equal to it; seeds with a single kind of run are decided.
            various = groups.groupBy("seed").count().where("count > 1").select("seed")
            undecided = (
                groups.join(various, "seed", "left_semi")
                .groupBy("one.doc_id", "one.version")
                .agg(F.collect_list(F.struct("one.start", "one.windows")).alias("open"))
            )
            texts = stored(
                texts.join(undecided, same(texts, undecided, "doc_id", "version"))
                .select(texts["doc_id"], texts["version"], "text", undecided["open"])
                .dropDuplicates(["doc_id", "version"])
            )
            width = max(1, width // FINER)
        return (
            reduce(DataFrame.unionByName, found)
            .groupBy("doc_id", "version")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )


def joined(spans: np.ndarray) -> np.ndarray:
    """Spans (start, end), one a row, sorted, and those that touch or overlap made one."""
    spans = spans[np.lexsort(spans.T[::-1])]
    reach = np.maximum.accumulate(spans[:, 1])
    is_head = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    last = np.append(np.flatnonzero(is_head)[1:], len(spans)) - 1
    return np.column_stack((spans[is_head, 0], reach[last]))


def versioned(docs: DataFrame) -> DataFrame:
    """doc_id, version and text of documents, as `RepeatFinder.spans` takes them."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), text_bytes().alias("text")
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """doc (the row), text as bytes and spans, null where nothing repeats."""
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version")
    )
    return rows.join(spans, same(rows, spans, "doc_id", "version"), "left").select(
        "doc", text_bytes("doc.text").alias("text"), "spans"
    )
