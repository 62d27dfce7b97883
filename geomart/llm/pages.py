"""Main text of web pages, by their markup and by comparison with the neighbouring page of the site.

Markup tells most of a page's frame: menus, headers, footers, forms and the like. An element that looks like
frame but holds the main article, or most of the text of a page without one, counts as text. What markup doesn't tell
shows when pages of one host are compared: each page is paired with the one whose URL path comes next
to its own and whose lines differ, their lines are aligned by longest common subsequence, and lines that
both share go, unless they stand inside an article that the page marks as such. A neighbour that shares
most of a page's paragraphs is a near copy and tells nothing about the frame; then the one on the other
side counts, and if that is one too, only the markup.

Only hashes of lines travel for the comparison. Null or empty pages give an empty text; a page alone on
its host, or with an unreadable URL, is judged by its markup; repeated rows each get their row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomart.llm.common import numbered, stored

#: Elements whose content is never text.
CODE = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "math", "head", "title"}

#: Elements that frame a page.
FRAME = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "header"}

#: Elements that frame a page unless they hold most of its text.
WRAPPERS = {"form", "header"}

#: Elements whose end tag may be missing: the next of the group ends one, unless a new container lies between.
ENDED_BY = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(["tr"], ({"tr", "td", "th"}, {"table"})),
}

#: Elements that begin a new block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)

#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())

#: Words in a class, id or role that mark an element as part of the frame.
FRAME_WORDS = set(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent gdpr notice popup modal nav "
    "navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead comment comments disqus respond "
    "replies share sharing social newsletter subscribe signup related recommended widget pagination pager".split()
)

#: Those of them that mark what readers wrote.
COMMENT_WORDS = {"comment", "comments", "disqus", "respond", "replies"}

#: Lines of so many words are paragraphs.
PARAGRAPH = 10

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|"""
    r"""<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>""",
    re.S,
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)


@dataclass
class Part:
    """An element that may belong to the page's frame, or an article."""

    article: bool
    wrapper: bool = False  # keeps its text if it is most of the page's
    comments: bool = False
    within: tuple[int, ...] = ()  # the parts around it
    words: int = 0


def frame_part(name: str, rest: str, in_article: bool) -> Part | None:
    if name in FRAME and not (name == "header" and in_article):
        return Part(False, name in WRAPPERS)
    if name in ("html", "body", "h1", "h2", "h3", "h4", "h5", "h6") or not rest:
        return None
    words = {w for m in NAMED.findall(rest) for w in re.split(r"[^a-z]+", m.lower())}
    if not words & FRAME_WORDS and not HIDDEN.search(rest):
        return None
    return Part(False, not HIDDEN.search(rest), bool(words & COMMENT_WORDS))


def frame_of(parts: list[Part], paragraphs: int) -> set[int]:
    """The parts that frame the page: those that hold neither its main article nor, without one, most of its text.

    paragraphs: words in all paragraphs of the page.
    """
    articles = [i for i, p in enumerate(parts) if p.article]
    if articles:

        def rank(i: int) -> tuple:
            around = [parts[k] for k in parts[i].within if not parts[k].article]
            return not any(p.comments for p in around), not around, parts[i].words

        spared = set(parts[max(articles, key=rank)].within)
    else:
        spared = {i for i, p in enumerate(parts) if p.wrapper and not p.comments and 2 * p.words > paragraphs}
    return {i for i, p in enumerate(parts) if not p.article and i not in spared}


def lines_of(html: str) -> list[tuple[str, bool, bool]]:
    """Every block of visible text, whether it belongs to the frame and whether it lies in an article."""
    lines: list[tuple[str, list[int]]] = []
    text: list[str] = []
    parts: list[Part] = []
    opened: list[tuple[str, int | None]] = []  # elements not yet ended, and their part
    paragraphs = at = 0

    def close() -> None:
        nonlocal paragraphs
        if line := " ".join(unescape("".join(text)).split()):
            within = [part for _, part in opened if part is not None]
            lines.append((line, within))
            if (words := len(line.split())) >= PARAGRAPH:
                paragraphs += words
                for part in within:
                    parts[part].words += words
        text.clear()

    def end(names: set[str], container: set[str]) -> None:
        """Ends the innermost element of these names, if it lies in the innermost container."""
        for i in range(len(opened) - 1, -1, -1):
            if opened[i][0] in names:
                del opened[i:]
                return
            if opened[i][0] in container:
                return

    while m := TAG.search(html, at):
        text.append(html[at : m.start()])
        at = m.end()
        if not m["name"]:
            continue
        name, ends = m["name"].lower(), bool(m["end"])
        if name in CODE and not ends:
            if not m["rest"].endswith("/"):
                stop = re.compile(rf"</{re.escape(name)}\s*>" + r"|(?=<body\b)" * (name == "head"), re.I).search(html, at)
                at = stop.end() if stop else len(html) if name in ("script", "style") else at
            continue
        if name in BLOCKS:
            close()
            if opened and opened[-1][0] == "p":
                opened.pop()
        elif name == "br":
            text.append(" ")
        if ends:
            end({name}, set())
        elif name not in EMPTY:
            if name in ENDED_BY:
                end(*ENDED_BY[name])
            within = tuple(part for _, part in opened if part is not None)
            found = frame_part(name, m["rest"], any(parts[i].article for i in within))
            if name in ("article", "main") and not (found and found.comments):
                found = Part(True)
            if found:
                found.within = within
                parts.append(found)
            if found or name in BLOCKS:
                opened.append((name, len(parts) - 1 if found else None))
    text.append(html[at:])
    close()
    frame = frame_of(parts, paragraphs)
    return [(line, not frame.isdisjoint(w), any(parts[i].article for i in w)) for line, w in lines]


def common(a: list[int], b: list[int]) -> list[int]:
    """Indices in a of a longest common subsequence of a and b."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    rows = [full]  # a zero bit i in row j: one more line is shared once a[i] is included
    for x in b:
        row = rows[-1]
        same = row & places.get(x, 0)
        rows.append(((row + same) | (row - same)) & full)
    found, i, j = [], len(a) - 1, len(b)
    while i >= 0 and j > 0:
        if rows[j] >> i & 1:
            i -= 1
        elif not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.append(i)
            i, j = i - 1, j - 1
    return found[::-1]


@F.pandas_udf(T.ArrayType(T.LongType()))
def line_hashes(html: pd.Series) -> pd.Series:
    return html.map(lambda x: [xxhash.xxh64_intdigest(line) - (1 << 63) for line, _, _ in lines_of(x)])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def shared_lines(own: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([common(list(a), list(b)) if a is not None and b is not None else None for a, b in zip(own, other)])


@F.pandas_udf(T.StructType().add("text", "string").add("places", T.ArrayType(T.IntegerType())))
def visible(html: pd.Series) -> pd.DataFrame:
    """The lines outside the frame, with their places among all lines; ~place for those in an article."""
    texts, places = [], []
    for page in html:
        lines = [(i, line, article) for i, (line, frame, article) in enumerate(lines_of(page)) if not frame]
        texts.append("\n\n".join(line for _, line, _ in lines))
        places.append([~i if article else i for i, _, article in lines])
    return pd.DataFrame({"text": pd.Series(texts, dtype=object), "places": pd.Series(places, dtype=object)})


def framing(lines: list[str], places: list[int], neighbours: list) -> set[int]:
    """The places of the lines shared with the first neighbour that is no near copy."""
    words = {i: n for i, line in zip(places, lines) if (n := len(line.split())) >= PARAGRAPH}
    marked = any(i < 0 for i in places)
    for shared in neighbours:
        if shared is not None:
            gone = set(np.asarray(shared).tolist())
            if marked or not words or 2 * sum(n for i, n in words.items() if i in gone) <= sum(words.values()):
                return gone
    return set()


@F.pandas_udf(T.StringType())
def main_text(texts: pd.Series, places: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
    """Lines in an article stay, others only if the neighbour lacks them."""

    def text(own: str, at: np.ndarray, *neighbours) -> str:
        lines, at = own.split("\n\n"), at.tolist()
        gone = framing(lines, at, neighbours)
        return "\n\n".join(line for i, line in zip(at, lines) if i not in gone)

    return pd.Series([text(*row) for row in zip(texts, places, before, after)], dtype=object)


def neighbour_lines(pages: DataFrame) -> DataFrame:
    """page_id, version and the indices of the lines that each page shares with those before and after it.

    Pages stand in the order of URL paths on their host; those with equal lines stand there once.
    """
    url = F.coalesce("url", F.lit(""))
    every = stored(
        pages.select(
            F.regexp_extract(url, r"^\w+://([^/?#]*)", 1).alias("host"),
            F.regexp_extract(url, r"^\w+://[^/?#]*([^?#]*)", 1).alias("path"),
            F.col("page_id").cast("long").alias("page_id"),
            F.hash("html").alias("version"),
            line_hashes(F.coalesce("html", F.lit(""))).alias("lines"),
        )
        .where("host <> ''")
        .withColumn("digest", F.xxhash64("lines"))
    )
    distinct = every.groupBy("host", "digest").agg(
        F.min(F.struct("path", "page_id", "version")).alias("first"), F.first("lines").alias("lines")
    )
    lines = stored(numbered(distinct.select("host", "digest", "lines", "first.*"), "host", "path", "page_id", "version"))
    before = lines.select((F.col("position") + 1).alias("position"), F.col("host").alias("h1"), F.col("lines").alias("l1"))
    after = lines.select((F.col("position") - 1).alias("position"), F.col("host").alias("h2"), F.col("lines").alias("l2"))
    shared = (
        lines.join(before, "position", "left")
        .join(after, "position", "left")
        .select(
            "host",
            "digest",
            shared_lines("lines", F.when(F.col("h1") == F.col("host"), F.col("l1"))).alias("before"),
            shared_lines("lines", F.when(F.col("h2") == F.col("host"), F.col("l2"))).alias("after"),
        )
        .where("before is not null or after is not null")
    )
    return (
        every.select("page_id", "version", "host", "digest")
        .join(shared, ["host", "digest"])
        .select("page_id", "version", "before", "after")
        .dropDuplicates(["page_id", "version"])
    )


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; blocks are parted by an empty line."""
    shared = neighbour_lines(pages)
    # Only the visible lines meet their neighbours', not the whole pages.
    lines = visible(F.coalesce("html", F.lit(""))).alias("lines")
    rows = pages.select("page_id", "url", F.hash("html").alias("_version"), lines)
    match = rows["page_id"].eqNullSafe(shared["page_id"]) & (rows["_version"] == shared["version"])
    text = main_text("lines.text", "lines.places", "before", "after").alias("text")
    return rows.join(shared, match, "left").select(rows["page_id"], "url", text)
