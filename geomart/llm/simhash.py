"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits; a bit is 1 if over half of the document's shingle hashes have it. Two
documents are linked if their fingerprints differ in at most `radius` bits, and documents that
links connect form a component.

Fingerprints within the radius agree on some of the bit blocks they are cut into, so each choice of
agreeing blocks deals them out into buckets. Each bucket is a shard with its own BK-tree: a child
hangs on its parent under their Hamming distance, and a search follows only the edges that the
triangle inequality leaves open.

Null or empty text: fingerprint 0, linked like any other. Repeated rows: each gets its row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import LOWER, stored, text_bytes

BITS = 64
SEED = 42

#: Fingerprints that one BK-tree holds at most; larger buckets become several trees.
TREE_SIZE = 20_000

#: Mean bucket size aimed at when choosing how many blocks must agree.
BUCKET_SIZE = 1_000

#: Fingerprint and tree node pairs that a search compares at a time.
PAIRS_AT_ONCE = 2_000_000

#: Shingles whose bits are counted at a time.
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of the lower-cased text's word shingles, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1)[min(shingle_words, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])]
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, version (of the text) and fingerprint (its 64 bits as a long) of every document."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(x, shingle_words) for x in batch["text"]], np.uint64)
            yield batch[["doc_id", "version"]].assign(fingerprint=prints.view(np.int64))

    rows = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("version"), text_bytes().alias("text"))
    return rows.mapInPandas(compute, "doc_id long, version int, fingerprint long")


def block_masks(count: int, radius: int) -> list[int]:
    """Bit masks of which one at least is free of differences between prints within the radius."""
    blocks = radius + 1
    while count / 2 ** (BITS * (blocks - radius) // blocks) > BUCKET_SIZE and comb(blocks + 1, radius) <= 100:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the sets of a and b; label leads each item to the least of its set."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (further := label[label]).tobytes() != label.tobytes():
            label = further


class BKForest:
    """One BK-tree for each run of equal keys; children are found by parent and distance."""

    def __init__(self, keys: np.ndarray, prints: np.ndarray):
        self.prints = prints
        n = len(prints)
        left = np.arange(n)
        _, group = np.unique(keys, return_inverse=True)
        codes, nodes = [], []
        self.root = np.empty(n, np.int64)
        first_level = True
        while len(left):
            order = np.argsort(group, kind="stable")
            left, group = left[order], group[order]
            is_head = np.concatenate(([True], group[1:] != group[:-1]))
            heads = left[is_head]
            parent = heads[np.cumsum(is_head) - 1]
            if first_level:
                self.root[left] = parent
                first_level = False
            else:
                codes.append(group[is_head])
                nodes.append(heads)
            left, parent = left[~is_head], parent[~is_head]
            group = parent * (BITS + 1) + np.bitwise_count(prints[left] ^ prints[parent])
        codes = np.concatenate(codes) if codes else np.empty(0, np.int64)
        nodes = np.concatenate(nodes) if nodes else np.empty(0, np.int64)
        order = np.argsort(codes)
        self.edges, self.children = codes[order], nodes[order]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of items and earlier items of the same tree within the radius, in batches."""
        stack = [(np.arange(len(self.prints)), self.root)]
        while stack:
            item, node = stack.pop()
            if len(item) > PAIRS_AT_ONCE:
                half = len(item) // 2
                stack += [(item[half:], node[half:]), (item[:half], node[:half])]
                continue
            earlier = node < item  # all below a later node are later too
            item, node = item[earlier], node[earlier]
            if not len(item):
                continue
            distance = np.bitwise_count(self.prints[item] ^ self.prints[node]).astype(np.int64)
            hit = distance <= radius
            yield item[hit], node[hit]
            at = node * (BITS + 1)
            low = np.searchsorted(self.edges, at + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, at + np.minimum(distance + radius, BITS), "right")
            width = high - low
            step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            stack.append((np.repeat(item, width), self.children[np.repeat(low, width) + step]))


def linked(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each item the first item that links connect it to among those with its key."""
    label = np.arange(len(prints))
    for a, b in BKForest(keys, prints).near(radius):
        label = merge(label, a, b)
    return label


def bucket_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b), a > b, that connect whatever prints lie within the radius of each other.

    prints: fingerprint and node, one row for each fingerprint. A bucket yields at most one link for
    each member.
    """
    masks = block_masks(prints.count(), radius)
    keys = F.explode(
        F.array(
            *(
                F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bits"))
                for i, m in enumerate(masks)
            )
        )
    )
    dealt = prints.select("node", "fingerprint", keys.alias("k")).select("node", "fingerprint", "k.*")
    large = dealt.groupBy("mask", "bits").agg(F.count("*").alias("n")).where(F.col("n") > TREE_SIZE)
    trees = F.coalesce(F.ceil(F.col("n") / (TREE_SIZE // 2)), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    # A large bucket is cut into parts, and each pair of parts shares a tree.
    cells = (
        dealt.join(large, ["mask", "bits"], "left")
        .withColumn("trees", trees)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        .select(
            F.xxhash64("mask", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            "node",
            "fingerprint",
        )
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def links() -> pd.DataFrame:
            rows = pd.concat(waiting, ignore_index=True).sort_values(["cell", "node"])
            node = rows["node"].to_numpy()
            first = linked(rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), radius)
            moved = first != np.arange(len(first))
            return pd.DataFrame({"a": node[moved], "b": node[first[moved]]})

        for batch in batches:
            last = batch["cell"] == batch["cell"].iloc[-1] if len(batch) else None
            if last is not None and sum(map(len, waiting)) + len(batch) > 4 * TREE_SIZE and not last.all():
                waiting.append(batch[~last])
                yield links()
                waiting, batch = [], batch[last]
            waiting.append(batch)
        if waiting:
            yield links()

    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInPandas(search, "a long, b long")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """node and component (the least node connected to it) of every node in the links (a, b).

    Alternates two steps until nothing changes: hang every larger neighbour of a node on the node's
    least neighbour, then every smaller one. Each is a grouped minimum and a join, so a node with very
    many neighbours never meets them in one task.
    """

    def hang(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least, "a")

    def state(pairs: DataFrame) -> tuple:
        mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
        return tuple(pairs.agg(F.count("*"), F.sum(mixed)).first())

    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = state(pairs)
    while before[0]:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            hang(both)
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        small = hang(large)
        pairs = stored(
            small.select("a", F.col("least").alias("b"))
            .union(small.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
        )
        after = state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that links lead to."""
    prints = stored(fingerprints(docs, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    found = components(bucket_links(stored(distinct), radius))
    named = distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The documents, with only the one of smallest doc_id left of each group that links connect.

    Different texts that share a doc_id, or have none, are documents of their own; of equal rows one stays.
    """
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.select(F.col("fingerprint").alias("node"), "fingerprint").distinct())
    groups = components(bucket_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version")).alias("first")
    kept = (
        prints.join(groups, "fingerprint", "left")
        .groupBy(F.coalesce("component", "fingerprint"))
        .agg(first)
        .select(F.col("first.doc_id").alias("_id"), F.col("first.version").alias("_version"))
    )
    rows = docs.withColumn("_text", F.hash("text"))
    match = rows["doc_id"].cast("long").eqNullSafe(kept["_id"]) & (rows["_text"] == kept["_version"])
    return rows.join(kept, match, "left_semi").dropDuplicates(["doc_id", "_text"]).select(*docs.columns)
