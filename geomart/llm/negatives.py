"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Every vector is rotated at random and stored as the signs of its components, one bit each, with its length
along the code and across it. A query is stored as a few bit planes, so that counting common bits estimates
its inner product with every code. What the estimate leaves open is bounded by the Cauchy-Schwarz inequality
for the parts across the code, which gives each row an interval that surely holds its score. Only rows whose
interval reaches the range in question are scored exactly, in integers.

Rows with a null label, or a vector that `vectors.integer_vectors` leaves out, take no part. An anchor without
positives, and a positive without negatives in its range, give no rows. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import stored
from geomart.llm.vectors import against_all, exact_type, first_rows, highest, unpacked

#: Bits for each component of a query.
PLANES = 4

#: Room for rounding in the intervals, as a share of the product of both lengths.
SLACK = 1e-6


@lru_cache(2)
def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))[0]


def bits(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    octets = np.packbits(signs, axis=-1)
    octets = np.pad(octets, [(0, 0)] * (octets.ndim - 1) + [(0, -octets.shape[-1] % 8)])
    return octets.view(np.uint64)


def with_codes(vectors: DataFrame) -> DataFrame:
    """Adds `code` (the signs of the rotated vector), `along` (the vector's length along it) and `across`."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                turned = unpacked(batch["packed"]).astype(np.float64)
                turned = turned @ rotation(turned.shape[1]) if turned.size else turned
                along = np.abs(turned).sum(axis=1) / np.sqrt(max(1, turned.shape[1]))
                across = np.sqrt(np.maximum((turned**2).sum(axis=1) - along**2, 0))
                codes = [code.tobytes() for code in bits(turned >= 0)]
                yield batch.assign(code=codes, along=along, across=across)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(encode, f"{schema}, code binary, along double, across double")


class Index:
    """Coded rows whose scores with a query can be bounded, and computed for a few."""

    def __init__(self, rows: pd.DataFrame, number: type):
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.vectors = unpacked(rows["packed"]).astype(number)
        self.codes = np.frombuffer(b"".join(rows["code"]), np.uint64).reshape(len(rows), -1)
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        self.along, self.across = rows["along"].to_numpy(), rows["across"].to_numpy()

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each row can have."""
        width = max(1, len(query))
        turned = query.astype(np.float64) @ rotation(width) if len(query) else np.zeros(1)
        low = turned.min()
        step = (turned.max() - low) / (2**PLANES - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.int64)
        planes = bits((levels >> np.arange(PLANES)[:, None] & 1).astype(bool))
        common = sum(
            np.bitwise_count(self.codes & plane).sum(axis=1, dtype=np.int64) << i for i, plane in enumerate(planes)
        )
        rounded = low + step * levels
        on_code = (2 * (low * self.ones + step * common) - rounded.sum()) / np.sqrt(width)
        error = np.linalg.norm(turned - rounded)
        length = np.linalg.norm(turned)
        off_code = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(on_code) - error, 0) ** 2, 0))
        spread = self.along * error + self.across * off_code + SLACK * length * np.hypot(self.along, self.across)
        return self.along * on_code - spread, self.along * on_code + spread

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] @ query).astype(np.int64)


def worth_scoring(low: np.ndarray, high: np.ndarray, sure: np.ndarray, count: int) -> np.ndarray:
    """Rows that may be among the `count` highest, when the rows in `sure` certainly count."""
    floors = low[sure]
    return high >= np.partition(floors, -count)[-count] if len(floors) >= count else np.ones(len(low), bool)


def positives(anchors: DataFrame, rows: DataFrame, count: int) -> DataFrame:
    """anchor_id, positive_id and positive_score: each anchor's highest other rows of its label."""

    def search(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(found):
            wanted = unpacked(asked["packed"])
            number = exact_type(wanted, unpacked(found["packed"]))
            index = Index(found, number)
            for own, label, query in zip(asked["vec_id"], asked["label"], wanted.astype(number)):
                low, high = index.intervals(query)
                same = np.flatnonzero((index.labels == label) & (index.ids != own))
                same = same[worth_scoring(low[same], high[same], np.ones(len(same), bool), count)]
                scores = index.scores(query, same)
                out += [(own, index.ids[same[i]], scores[i]) for i in highest(scores, index.ids[same], count)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    found = against_all(anchors, rows, search, "anchor_id long, positive_id long, positive_score long")
    return first_rows(found, count, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")]).drop("rank")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    n_positives: int = 5,
    n_negatives: int = 10,
    least: int = 30,
    most: int = 90,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    vectors: from `vectors.integer_vectors`, with label; is_anchor: the condition that an anchor meets. A negative
    has another label than the anchor and between `least` and `most` percent of the positive's score; the highest
    come first, ties by smaller vec_id. Rows that share an id count as one, the one of least label and vector.
    """
    one_each = vectors.where("label is not null").groupBy("vec_id").agg(F.min(F.struct("label", "packed")).alias("row"))
    rows = stored(with_codes(one_each.select("vec_id", "row.*")))
    anchors = stored(rows.where(is_anchor))
    pairs = stored(positives(anchors, rows, n_positives))
    listed = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = stored(anchors.join(listed, anchors["vec_id"] == listed["anchor_id"]).drop("anchor_id"))

    def search(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(found):
            wanted = unpacked(asked["packed"])
            number = exact_type(wanted, unpacked(found["packed"]))
            index = Index(found, number)
            for own, label, query, pairs in zip(
                asked["vec_id"], asked["label"], wanted.astype(number), asked["positives"]
            ):
                low, high = index.intervals(query)
                other = np.flatnonzero(index.labels != label)
                low, high = low[other], high[other]
                ranges, chosen = [], np.zeros(len(other), bool)
                for pair in pairs:
                    score = int(pair["positive_score"])
                    bottom, top = -(-least * score // 100), most * score // 100
                    ranges.append((pair["positive_id"], score, bottom, top))
                    able = (high >= bottom) & (low <= top)
                    chosen |= able & worth_scoring(low, high, (low >= bottom) & (high <= top), n_negatives)
                other = other[chosen]
                scores, ids = index.scores(query, other), index.ids[other]
                for positive, score, bottom, top in ranges:
                    inside = np.flatnonzero((scores >= bottom) & (scores <= top))
                    best = inside[highest(scores[inside], ids[inside], n_negatives)]
                    out += [(own, positive, score, ids[i], scores[i]) for i in best]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = against_all(
        with_positives,
        rows,
        search,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = [F.desc("negative_score"), F.asc("negative_id")]
    return first_rows(found, n_negatives, ["anchor_id", "positive_id"], order).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
