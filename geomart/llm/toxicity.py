"""Toxicity scores by a small convolutional network over words, trained here with numpy.

Words become hashed embeddings; filters of one to three words slide over the text, the strongest
answer of each filter anywhere in the text counts, and a logistic unit weighs those answers. What
score means "toxic" differs between languages, so the threshold is calibrated for each on training
rows that the weights never saw; scores are stretched so that every threshold lies at 0.5. A text's
language for this is judged by its own function words.

Null or empty text is scored as text without known words. Without labels of both kinds every score
is 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import LOWER, WordTable, sample_of_each, text_bytes

BUCKETS = 1 << 18
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 16
PAD = max(WIDTHS) - 1

#: Common function words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that",
    "de": "der die und das den von zu ist",
    "fr": "le les et des une du est pour",
    "es": "el los y las del una por para",
}

MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())

#: Training texts that a word must occur in to get an embedding of its own.
LEAST_TEXTS = 4

#: Words scored at a time.
WORDS_AT_ONCE = 200_000


def bucket(word: bytes) -> int:
    core = word.strip(MARKS)
    return zlib.crc32(core) % BUCKETS if core else 0


@dataclass
class Network:
    known: np.ndarray  # of each bucket, its row in the embeddings; 0 for all rare words
    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.full(len(FUNCTION_WORDS) + 1, 0.5))

    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, self.bias, self.weights, self.offset]

    def answers(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest answer in each text, and the answers everywhere.

        ids: the texts' words, each text followed by PAD zeros and all ended by PAD more.
        """
        strongest, everywhere = [], []
        count = len(ids) - PAD
        for width, filters in zip(WIDTHS, self.filters):
            found = sum((self.embeddings @ filters[k])[ids[k : k + count]] for k in range(width))
            everywhere.append(found)
            strongest.append(np.maximum.reduceat(found, starts))
        return np.hstack(strongest) + self.bias, everywhere

    def raw(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        strongest, _ = self.answers(ids, starts)
        return 1 / (1 + np.exp(-(np.maximum(strongest, 0) @ self.weights + self.offset)))


def padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    gap = np.zeros(PAD, np.int64)
    starts = np.cumsum([0, *(len(x) + PAD for x in texts[:-1])])
    return np.concatenate([y for x in texts for y in (x, gap)] + [gap]), starts


def gradients(net: Network, ids: np.ndarray, starts: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    strongest, everywhere = net.answers(ids, starts)
    active = np.maximum(strongest, 0)
    error = (1 / (1 + np.exp(-(active @ net.weights + net.offset))) - truth) * weight / len(truth)
    back = error[:, None] * net.weights * (strongest > 0)
    to_embeddings, to_filters = np.zeros_like(net.embeddings), []
    stops = np.append(starts[1:], len(ids) - PAD)
    for k, (width, filters, found) in enumerate(zip(WIDTHS, net.filters, everywhere)):
        share = back[:, k * FILTERS : (k + 1) * FILTERS]
        at = np.array([a + found[a:b].argmax(axis=0) for a, b in zip(starts, stops)])
        change = np.empty_like(filters)
        for j in range(width):
            words = ids[at + j]
            change[j] = np.einsum("tfd,tf->df", net.embeddings[words], share)
            np.add.at(to_embeddings, words, share[:, :, None] * filters[j].T[None])
        to_filters.append(change)
    return [to_embeddings, *to_filters, back.sum(axis=0), active.T @ error, np.array([error.sum()])]


def fit(net: Network, texts: list[np.ndarray], truth: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Adam on batches of 32 texts; both classes weigh the same. A step touches only the batch's words."""
    weight = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    means = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            batch = order[at : at + 32]
            ids, starts = padded([texts[i] for i in batch])
            words, ids = np.unique(ids, return_inverse=True)
            changes = gradients(replace(net, embeddings=net.embeddings[words]), ids, starts, truth[batch], weight[batch])
            step += 1
            for k, (p, (m, v), g) in enumerate(zip(net.parameters(), means, changes)):
                own = slice(None) if k else words
                g = g + 1e-4 * p[own]
                m[own] += 0.1 * (g - m[own])
                v[own] += 0.01 * (g * g - v[own])
                p[own] -= 0.01 * (m[own] / (1 - 0.9**step)) / (np.sqrt(v[own] / (1 - 0.99**step)) + 1e-8)


def language_of(buckets: list[np.ndarray]) -> np.ndarray:
    """Of each text, the language with most function words: 1, 2, ... as listed; 0 for none."""
    table = np.zeros(BUCKETS, np.int64)
    for k, words in enumerate(FUNCTION_WORDS.values(), 1):
        table[[bucket(w.encode()) for w in words.split()]] = k
    found = np.array([np.bincount(table[x], minlength=len(FUNCTION_WORDS) + 1) for x in buckets])
    found[:, 0] = 0
    return found.argmax(axis=1)


def best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """The middle of the gap in the scores that gives the best F1."""
    order = np.argsort(-scores)
    hits = np.cumsum(truth[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + truth.sum())
    k = int(f1.argmax())
    after = scores[order[k + 1]] if k + 1 < len(order) else 0.0
    return float(np.clip((scores[order[k]] + after) / 2, 0.01, 0.99))


def learn(
    docs: DataFrame, labels: DataFrame, per_class: int = 4_000, most_chars: int = 10_000, epochs: int = 8
) -> Network | None:
    """Trains on about `per_class` labelled texts of each kind, none above `most_chars`.

    docs: doc_id and text. labels: doc_id and toxic (0 or 1).
    """
    # The sample is small whatever the labels' number, so the texts need no shuffle to find theirs.
    sample = sample_of_each(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "toxic", "doc_id", per_class)
    rows = docs.select("doc_id", "text").where(F.length("text").between(1, most_chars)).join(F.broadcast(sample), "doc_id")
    texts, truth = [], []
    for label, text in sorted(rows.select("toxic", text_bytes().alias("text")).collect()):
        texts.append(np.array([bucket(w) for w in bytes(text).translate(LOWER).split()], np.int64))
        truth.append(label)
    truth = np.array(truth, float)
    if len(set(truth)) < 2:
        return None
    rng = np.random.default_rng(7)
    often = np.bincount(np.concatenate([np.unique(x) for x in texts]), minlength=BUCKETS) >= LEAST_TEXTS
    often[0] = False
    known = np.where(often, np.cumsum(often), 0)
    held = rng.random(len(texts)) < 0.25
    net = Network(
        known,
        rng.normal(0, 0.1, (known.max() + 1, DIMENSIONS)),
        [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS),
        rng.normal(0, 0.3, len(WIDTHS) * FILTERS),
        np.zeros(1),
    )
    ids = [known[x] for x in texts]
    fit(net, [x for x, h in zip(ids, held) if not h], truth[~held], epochs, rng)
    calibrate(net, [x for x, h in zip(texts, held) if h], truth[held])
    return net


def calibrate(net: Network, texts: list[np.ndarray], truth: np.ndarray, least: int = 10) -> None:
    """Sets each language's threshold, or the common one where it has fewer than `least` toxic texts.

    With fewer than that in all languages together, the thresholds stay as they are.
    """
    if truth.sum() < least:
        return
    scores = net.raw(*padded([net.known[x] for x in texts]))
    net.thresholds[:] = best_threshold(scores, truth)
    languages = language_of(texts)
    for k in range(len(net.thresholds)):
        own = languages == k
        if truth[own].sum() >= least:
            net.thresholds[k] = best_threshold(scores[own], truth[own])


def score(docs: DataFrame, net: Network | None) -> DataFrame:
    """doc_id, version (of the text) and score of every document; toxic from 0.5."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable(bucket)

        def scores(texts: list[np.ndarray]) -> np.ndarray:
            if net is None:
                return np.zeros(len(texts))
            raw, limit = net.raw(*padded([net.known[x] for x in texts])), net.thresholds[language_of(texts)]
            return np.where(raw < limit, 0.5 * raw / limit, 0.5 + 0.5 * (raw - limit) / (1 - limit))

        for batch in batches:
            texts, found, waiting = [], [], 0
            for text in batch["text"]:
                words = text.translate(LOWER).split()
                texts.append(np.fromiter(map(table.__getitem__, words), np.int64, len(words)))
                waiting += len(words)
                if waiting >= WORDS_AT_ONCE:
                    found.append(scores(texts))
                    texts, waiting = [], 0
            if texts:
                found.append(scores(texts))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "version": batch["version"], "score": np.concatenate(found or [np.empty(0)])}
            )

    return docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("version"), text_bytes().alias("text")).mapInPandas(
        predict, "doc_id long, version int, score double"
    )


def without_toxic(docs: DataFrame, net: Network | None) -> DataFrame:
    """The documents that score below 0.5."""
    bad = score(docs, net).where("score >= 0.5").select("doc_id", F.col("version").alias("_version")).distinct()
    match = docs["doc_id"].eqNullSafe(bad["doc_id"]) & (F.hash(docs["text"]) == bad["_version"])
    return docs.join(bad, match, "left_anti")
