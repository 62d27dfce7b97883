"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed byte n-grams of its letters, scaled to length one. Each
language has a few centroids, found by clustering its labelled texts, so that one language may have
several kinds of text. The nearest centroid by cosine names the language; a text farther from it than
nearly all its training texts is marked as rejected.

Null text and text without a letter: `und`, score 0. Languages are what the labels hold; null labels
are not learned from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import sample_of_each

SIZE = 1 << 12
NOT_LETTERS = re.compile(r"[\W\d_]+")
FACTORS = np.array([2654435761, 40503, 2246822519], np.uint32)

#: Characters counted at a time.
CHARS_AT_ONCE = 1 << 20

UNKNOWN = "und"

#: Texts are rejected below this share of the cosine that nearly all training texts reach.
SLACK = 0.9


def counts(text: str) -> np.ndarray | None:
    """How often each hashed run of one to three bytes occurs; nothing without a letter."""
    total = np.zeros(SIZE, np.int64)
    any_letter = False
    for at in range(0, len(text), CHARS_AT_ONCE):
        letters = NOT_LETTERS.sub(" ", text[at : at + CHARS_AT_ONCE].lower())
        any_letter = any_letter or any(map(str.isalpha, letters))
        codes = np.frombuffer(f" {letters} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        hashed = np.zeros(len(codes), np.uint32)
        for n, factor in enumerate(FACTORS):
            if len(codes) > n:
                hashed = hashed[: len(codes) - n] * np.uint32(31) + (codes[n:] + np.uint32(1)) * factor
                total += np.bincount((hashed ^ (hashed >> 15)) * np.uint32(2654435761) >> np.uint32(20), minlength=SIZE)
    return total if any_letter else None


@dataclass
class Centroids:
    weights: np.ndarray
    centers: np.ndarray
    languages: np.ndarray
    reach: np.ndarray  # for each centroid, the least cosine that is not rejected

    def vectors(self, found: np.ndarray) -> np.ndarray:
        weighted = np.sqrt(found) * self.weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def nearest(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosine = self.vectors(found) @ self.centers.T
        best = cosine.argmax(axis=1)
        return best, cosine[np.arange(len(best)), best].clip(0, 1)


def clusters(vectors: np.ndarray, count: int, steps: int = 10) -> np.ndarray:
    """Centroids of length one by k-means on cosine, started from texts far apart."""
    centers = vectors[:1]
    while len(centers) < min(count, len(vectors)):
        farthest = (vectors @ centers.T).max(axis=1).argmin()
        centers = np.vstack([centers, vectors[farthest]])
    for _ in range(steps):
        own = (vectors @ centers.T).argmax(axis=1)
        sums = np.array([vectors[own == k].sum(axis=0) if (own == k).any() else centers[k] for k in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers


def learn(labelled: DataFrame, per_language: int = 400, centroids: int = 4, most_chars: int = 20_000) -> Centroids | None:
    """Fits centroids on about `per_language` texts of each language, none above `most_chars`.

    labelled: text and lang.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.length("text").between(1, most_chars))
    texts, languages = [], []
    # Copies of a text are all chosen or none; one of them is enough to learn from.
    sample = sample_of_each(usable, "lang", "text", per_language).select("lang", "text").distinct()
    for name, text in sorted(sample.collect()):
        if (found := counts(text)) is not None:
            texts.append(found)
            languages.append(name)
    if not texts:
        return None
    found, languages = np.array(texts), np.array(languages)
    weights = np.log((1 + len(found)) / (1 + (found > 0).sum(axis=0))) + 0.1
    model = Centroids(weights, np.empty((0, SIZE)), np.empty(0, str), np.empty(0))
    vectors = model.vectors(found)
    parts = [(name, clusters(vectors[languages == name], centroids)) for name in sorted(set(languages))]
    model.centers = np.vstack([c for _, c in parts])
    model.languages = np.concatenate([[name] * len(c) for name, c in parts])
    best, cosine = model.nearest(found)
    least = [np.quantile(cosine[best == k], 0.005) if (best == k).any() else 1.0 for k in range(len(model.centers))]
    model.reach = SLACK * np.array(least)
    return model


def identify(docs: DataFrame, model: Centroids | None) -> DataFrame:
    """doc_id, lang_pred, score (cosine to the nearest centroid) and rejected of every document."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                found = [counts(x) if x and model else None for x in part["text"]]
                known = np.array([x is not None for x in found])
                names, scores = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                rejected = np.ones(len(part), bool)
                if known.any():
                    best, cosine = model.nearest(np.array([x for x in found if x is not None]))
                    names[known], scores[known] = model.languages[best], cosine
                    rejected[known] = cosine < model.reach[best]
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": names, "score": scores, "rejected": rejected})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, rejected boolean"
    )
