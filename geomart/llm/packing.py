"""Packs documents into as few training sequences of fixed capacity as best-fit finds.

Only documents above the capacity are cut. At most two items of over a third of the capacity fit in a
sequence, so those are matched first: the longest with the longest partner that still fits. Smaller
items then go, longest first, where they leave the least room.

The plan needs only how many items there are of each length, which is bounded by the capacity, however
many documents there are. Each item finds its place in the plan from its rank among the items of its
length.

Null or empty text is a document of the end token alone. Repeated rows are packed one by one.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import numbered

#: Ranks of the byte-level vocabulary; it gives the ids of the JSON file beside it several times faster.
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: How that vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts may hold this token, whose id follows those of the vocabulary.
END_OF_TEXT = "<|endoftext|>"

#: Pieces returned to Spark at a time.
PIECES_AT_ONCE = 1_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenized(docs: DataFrame, capacity: int = 2048, ranks_file: str | None = None, end_id: int = 0) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids (little-endian, 4 bytes each).

    All pieces but the first are full. ranks_file: the vocabulary, by default the byte-level one in the
    folder that the variable TOKENIZER_DIR names.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = encoding(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        columns, rows = ["doc_id", "piece", "start", "length", "ids"], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*vocabulary.encode(text, allowed_special="all"), end_id], "<u4")
                edges = [0, *range(len(ids) % capacity or min(len(ids), capacity), len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, ids[a:b].tobytes()))
                if len(rows) >= PIECES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


class Plan:
    """Where items go, as stretches: items of one length that fill like sequences in turn.

    stretches: (length, first rank, items per sequence, first sequence, offset there).
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.rank = dict.fromkeys(counts, 0)
        self.stretches: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.gaps: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), sorted
        lengths = sorted(counts, reverse=True)
        self.match([n for n in lengths if 3 * n > capacity])
        for length in lengths:
            if 3 * length <= capacity:
                self.fill(length)

    def put(self, length: int, each: int, first: int, sequences: int, offset: int) -> None:
        self.stretches.append((length, self.rank[length], each, first, offset))
        self.rank[length] += each * sequences
        self.left[length] -= each * sequences

    def open(self, sequences: int, room: int) -> int:
        first, self.sequences = self.sequences, self.sequences + sequences
        if room and sequences:
            insort(self.gaps, (room, first, sequences))
        return first

    def match(self, lengths: list[int]) -> None:
        rising = lengths[::-1]
        for length in lengths:
            at = len(rising) - 1
            while self.left[length]:
                while at >= 0 and (rising[at] + length > self.capacity or not self.left[rising[at]]):
                    at -= 1
                if at < 0:
                    n = self.left[length]
                    self.put(length, 1, self.open(n, self.capacity - length), n, 0)
                    break
                partner = rising[at]
                if partner == length:
                    if n := self.left[length] // 2:
                        self.put(length, 2, self.open(n, self.capacity - 2 * length), n, 0)
                    at -= 1
                    continue
                n = min(self.left[length], self.left[partner])
                first = self.open(n, self.capacity - length - partner)
                self.put(length, 1, first, n, 0)
                self.put(partner, 1, first, n, length)

    def fill(self, length: int) -> None:
        while n := self.left[length]:
            at = bisect_left(self.gaps, (length,))
            if at == len(self.gaps):
                each = self.capacity // length
                self.open(-(-n // each), self.capacity)
                continue
            room, first, sequences = self.gaps.pop(at)
            each = min(room // length, n)
            used = min(sequences, n // each)
            self.put(length, each, first, used, self.capacity - room)
            if rest := room - each * length:
                insort(self.gaps, (rest, first, used))
            if used < sequences:
                insort(self.gaps, (room, first + used, sequences - used))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with sequence_id and offset, each sequence filled from 0 without gaps.

    pieces: doc_id, piece and length (1 to capacity), and any columns to carry along.
    """
    placed = numbered(pieces, "length", "doc_id", "piece")
    counts = {r["length"]: r["n"] for r in placed.groupBy("length").agg(F.count("*").alias("n")).collect()}
    lengths = sorted(counts)
    before = dict(zip(lengths, np.cumsum([0, *(counts[n] for n in lengths)]).tolist()))
    rows = [(before[n] + rank, n, each, first, offset) for n, rank, each, first, offset in Plan(counts, capacity).stretches]
    start, length, each, first, offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(position: pd.Series) -> pd.DataFrame:
        position = position.to_numpy()
        at = np.searchsorted(start, position, "right") - 1
        turn, within = np.divmod(position - start[at], each[at])
        return pd.DataFrame({"sequence_id": first[at] + turn, "offset": offset[at] + within * length[at]})

    return placed.withColumn("_place", place("position")).select(*pieces.columns, "_place.*")
