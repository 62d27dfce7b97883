"""Finds licence notices in texts, also misspelt ones.

A notice with at most k edits, cut into k + 1 pieces, still holds one piece unchanged. So the exact
pieces are looked up first, and only around a hit does a search with bounded errors check the whole
notice and measure its edits and span. The words that tell a licence from others must stand there as they are.

Null or empty text: no words and no notices. Repeated rows each get their row.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import text_bytes

#: Phrases that name a licence when their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Short notices, in words, and their labels. Words in capitals, and numbers, tell a licence from others: edits may not
#: touch them.
NOTICES = {
    "released under the MIT license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the ISC license": "isc",
    "licensed under the APACHE license version 2": "apache-2",
    "licensed under CC BY NC": "cc-by-nc",
    "licensed under CC BY SA": "cc-by-sa",
    "licensed under CC BY ND": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "released under the GPL license": "gpl",
    "GNU general public license": "gpl",
    "GNU lesser general public license": "lgpl",
    "GNU affero general public license": "agpl",
    "released under the BSD license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "MOZILLA public license": "mpl",
}

#: Characters of a notice for each edit allowed.
CHARS_PER_EDIT = 10

#: Every ASCII character but letters and digits parts words; capitals become small.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

SPAN = "struct<label: string, first_word: long, last_word: long, edits: int, similarity: double>"
SCHEMA = f"doc_id long, n_words long, phrases array<{SPAN}>, notices array<{SPAN}>"


class NoticeSearch:
    def __init__(self, notices: dict[str, str]):
        self.notices, seeds = [], {}
        for text, label in notices.items():
            telling = {w.lower() for w in text.split() if w.isupper() or w.isdigit()}
            text = text.lower().encode().decode("latin-1")  # texts are searched as bytes, one character each
            edits = len(text) // CHARS_PER_EDIT
            pattern = regex.compile(rf"(?b)\b(?:{regex.escape(text)}){{e<={edits}}}\b")
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(text[a:b], []).append((len(self.notices), a))
            self.notices.append((text, label, edits, pattern, telling))
        self.seeds = ahocorasick.Automaton()
        for piece, places in seeds.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str, int, float]]:
        """(from, to, label, edits, similarity) of each notice."""
        around: dict[int, list[list[int]]] = {}
        for end, (size, places) in self.seeds.iter(text):
            for notice, offset in places:
                length, edits = len(self.notices[notice][0]), self.notices[notice][2]
                start = max(0, end + 1 - size - offset - edits - 1)
                stop = end + 1 - size - offset + length + edits + 1
                spans = around.setdefault(notice, [])
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(stop, spans[-1][1])
                else:
                    spans.append([start, stop])
        found = []
        for notice, spans in around.items():
            whole, label, _, pattern, telling = self.notices[notice]
            for start, stop in spans:
                for m in pattern.finditer(text, start, stop):
                    if telling <= set(m[0].split()):
                        edits = sum(m.fuzzy_counts)
                        found.append((m.start(), m.end(), label, edits, 1 - edits / len(whole)))
        return sorted(found)


def scan(docs: DataFrame, notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """doc_id, n_words, and the spans in words of exact phrases and of notices with few edits."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fuzzy = NoticeSearch(notices)
        exact = [(f" {p} ".encode(), p.count(" "), label) for p, label in phrases.items()]
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch["doc_id"], batch["text"]):
                text = b" %b " % b" ".join(raw.translate(NORMAL).split())
                stated = []
                for phrase, more, label in exact:
                    at = text.find(phrase)
                    while at >= 0:
                        word = text.count(b" ", 0, at)
                        stated.append((label, word, word + more, 0, 1.0))
                        at = text.find(phrase, at + 1)
                close = [
                    (label, text.count(b" ", 0, a + 1) - 1, text.count(b" ", 0, b) - 1, edits, similarity)
                    for a, b, label, edits, similarity in fuzzy.find(text.decode("latin-1"))
                ]
                rows.append((doc_id, max(0, text.count(b" ") - 1) if text.strip() else 0, sorted(stated), close))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "phrases", "notices"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInPandas(search, SCHEMA)
