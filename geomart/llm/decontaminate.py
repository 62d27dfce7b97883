"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, units and names (runs of capitalised words inside a sentence)
become typed placeholders. Windows of template words are joined by hash with those of the benchmark.
Windows that follow each other in both texts are added up, also where words were put in, left out or
swapped between them. Together they must fill the placeholders consistently: what is one value in the
question is one value in the document. An item counts as found if they hold most of its words, or if many
of them come in a row that no other item has: instructions that several items share prove nothing on their own.

Items shorter than a window, and those whose windows are all mostly placeholders, are found where all
their words occur as they are. Null or empty texts hold and match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import LOWER, WordTable, stored, text_bytes
from geomart.llm.repeats import BLOCK, FIRST, Hashes, mixed

UNITS = set(
    b"mm cm m km inch inches foot feet mile miles g kg mg lb pounds ounces l ml liters litres gallons s sec "
    b"seconds minutes hours days weeks months years percent dollars euros cents degrees mph kmh".split()
)

#: Flags in the low bits of a word's code.
CAPITAL, ENDS, NUMBER, UNIT, PAUSE = 1, 2, 4, 8, 16
FLAGS = 31

#: The hashes that stand for placeholders.
NUMBER_HASH, UNIT_HASH, NAME_HASH = (xxhash.xxh64_intdigest(x) for x in ("<number>", "<unit>", "<name>"))

SENTENCE_ENDS = frozenset(b".!?:")

NOT_WORD = bytes(b for b in range(128) if not chr(b).isalnum())

#: Benchmark windows that are searched at a time; more take further passes.
INDEX_SIZE = 4_000_000

WINDOWS = "at long, hash long, slots array<long>"


def code(word: bytes) -> int:
    """A word's hash without case and punctuation, and its flags; 0 if it has no letter or digit."""
    core = word.translate(None, NOT_WORD)
    if not core:
        return 0
    small = core.translate(LOWER)
    ends = len(core) < len(word) and not SENTENCE_ENDS.isdisjoint(word)
    flags = CAPITAL * (65 <= core[0] <= 90) + ENDS * ends + NUMBER * small.isdigit() + PAUSE * (word[-1] in NOT_WORD)
    return xxhash.xxh64_intdigest(small) & ~FLAGS | flags | UNIT * (small in UNITS)


def word_codes(text: bytes, codes_of: WordTable) -> np.ndarray:
    words = text.split()
    codes = np.fromiter(map(codes_of.__getitem__, words), np.uint64, len(words))
    return codes[codes != 0]


def template_windows(text: bytes, size: int, codes_of: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window of template words, each word's value where it fills a slot, and whether a
    window has enough words of its own."""
    codes = word_codes(text, codes_of)
    if len(codes) < size:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool)
    flags, values = codes & np.uint64(FLAGS), codes & ~np.uint64(FLAGS)
    inside = np.concatenate(([False], flags[:-1] & np.uint64(ENDS) == 0))
    number, unit = flags & np.uint64(NUMBER) != 0, flags & np.uint64(UNIT) != 0
    name = (flags & np.uint64(CAPITAL) != 0) & inside & ~number & ~unit
    template = np.select([number, unit, name], [np.uint64(NUMBER_HASH), np.uint64(UNIT_HASH), np.uint64(NAME_HASH)], values)
    slot = number | unit | name
    # Names of several words are one placeholder, whose value is that of all its words in order.
    goes_on = np.concatenate(([False], name[1:] & name[:-1] & (flags[:-1] & np.uint64(PAUSE) == 0)))
    if goes_on.any():
        heads = np.flatnonzero(~goes_on)
        place = np.arange(len(values)) - heads[np.cumsum(~goes_on) - 1]
        values = np.add.reduceat(np.where(goes_on, mixed(values + place.astype(np.uint64)), values), heads)
        template, slot = template[heads], slot[heads]
        if len(template) < size:
            return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool)
    filled = np.concatenate(([0], np.cumsum(slot)))
    step = BLOCK - size + 1
    hashes = [mixed(Hashes(template[a : a + BLOCK], FIRST).every(size)) for a in range(0, len(template) - size + 1, step)]
    return np.concatenate(hashes), np.where(slot, values, 0), 2 * (filled[size:] - filled[:-size]) <= size


def windows_of(table: DataFrame, key: str, size: int, wanted: np.ndarray | None = None) -> DataFrame:
    """Template windows of every text: the key, place, hash and slot values; only wanted hashes if given."""
    sent = None if wanted is None else table.sparkSession.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes_of = WordTable(code)
        if sent is not None:
            # A table by the highest bits rules out nearly all windows before the exact search.
            maybe = np.zeros(1 << 22, bool)
            maybe[sent.value >> np.uint64(42)] = True
        for batch in batches:
            rows = []
            for name, text in zip(batch["key"], batch["text"]):
                hashes, values, good = template_windows(text, size, codes_of)
                if sent is not None and len(hashes):
                    good = good & maybe[hashes >> np.uint64(42)]
                at = np.flatnonzero(good)
                if sent is not None and len(at):
                    near = np.searchsorted(sent.value, hashes[at]).clip(max=len(sent.value) - 1)
                    at = at[sent.value[near] == hashes[at]]
                signed = values.view(np.int64)
                rows += [(name, int(i), int(hashes[i].view(np.int64)), signed[i : i + size]) for i in at]
            yield pd.DataFrame(rows, columns=["key", "at", "hash", "slots"])

    return table.select(F.col(key).cast("long").alias("key"), text_bytes().alias("text")).mapInPandas(
        find, f"key long, {WINDOWS}"
    )


def best_match(
    at: np.ndarray,
    place: np.ndarray,
    own: np.ndarray,
    asked: np.ndarray,
    filled: np.ndarray,
    words: int,
    least_share: float,
    least_run: int,
) -> tuple[float, bool] | None:
    """Share of an item's words found in a document and whether slots were filled anew; none if not found.

    at, place: where each common window starts in the item and in the document. own: whether no other item has it.
    asked, filled: the slot values of its words in both.
    """
    size = asked.shape[1]
    shift = place - at
    order = np.lexsort((at, shift))
    at, shift, special, asked, filled = at[order], shift[order], own[order], asked[order], filled[order]
    edges = np.flatnonzero(np.concatenate(([True], (np.diff(shift) != 0) | (np.diff(at) != 1), [True])))
    runs = [(int(at[a] + shift[a]), int(at[a]), int(at[b - 1]) + size, int(a), int(b)) for a, b in zip(edges, edges[1:])]
    runs.sort()
    # Copies that follow each other are farther apart than this.
    reach = max(size, words // 2)
    found, before = [], []
    for j, (there, start, stop, *_) in enumerate(runs):
        best, link = (stop - start, 0), None
        for i in range(j - 1, -1, -1):
            there_i, start_i, stop_i, *_ = runs[i]
            if there - there_i > words + reach:
                break
            apart = abs((there - start) - (there_i - start_i))
            if start_i < start and stop_i < stop and there_i < there and apart <= reach:
                best, link = max((best, link), ((found[i][0] + stop - max(start, stop_i), -apart), i), key=lambda x: x[0])
        found.append(best)
        before.append(link)
    matches = []
    for last in set(range(len(runs))) - set(before):
        chain = [last]
        while before[chain[-1]] is not None:
            chain.append(before[chain[-1]])
        pairs, told, longest = set(), 0, 0
        for _, start, stop, a, b in (runs[i] for i in reversed(chain)):
            new = max(0, told - start)  # words that the run before it has told already
            own = np.concatenate((asked[a], asked[a + 1 : b, -1]))[new:].tolist()
            other = np.concatenate((filled[a], filled[a + 1 : b, -1]))[new:].tolist()
            pairs.update(zip(own, other))
            told, longest = stop, max(longest, int(special[a:b].sum()))
        share = found[last][0] / words
        if len(pairs) == len({x for x, _ in pairs}) and (share >= least_share or longest >= least_run):
            matches.append((share, any(x != y for x, y in pairs)))
    return (max(x for x, _ in matches), min(y for _, y in matches)) if matches else None


def whole_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id and item_id where all words of an item occur in a document one after another.

    items: key and text. Each length among them costs a pass over a document's hashes.
    """

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes_of = WordTable(code)
        for batch in batches:
            words = [word_codes(text, codes_of) & ~np.uint64(FLAGS) for text in batch["text"]]
            rows = [
                (key, len(x), int(mixed(Hashes(x, FIRST).every(len(x))).view(np.int64)[0]))
                for key, x in zip(batch["key"], words)
                if 0 < len(x) <= BLOCK
            ]
            yield pd.DataFrame(rows, columns=["key", "words", "hash"])

    wholes = stored(items.mapInPandas(whole, "key long, words long, hash long"))
    passes = -(-wholes.count() // INDEX_SIZE)
    found = None
    for k in range(passes):
        part = wholes.where(F.pmod("hash", F.lit(passes)) == k).select("words", "hash").distinct().toPandas()
        wanted = docs.sparkSession.sparkContext.broadcast({int(n): np.sort(x.to_numpy()) for n, x in part.groupby("words")["hash"]})

        def search(batches: Iterator[pd.DataFrame], wanted=wanted) -> Iterator[pd.DataFrame]:
            codes_of = WordTable(code)
            for batch in batches:
                rows = set()
                for key, text in zip(batch["key"], batch["text"]):
                    words = word_codes(text, codes_of) & ~np.uint64(FLAGS)
                    for n, hashes in wanted.value.items():
                        for a in range(0, len(words) - n + 1, BLOCK - n + 1):
                            own = mixed(Hashes(words[a : a + BLOCK], FIRST).every(n)).view(np.int64)
                            rows.update((key, n, x) for x in np.intersect1d(own, hashes).tolist())
                yield pd.DataFrame(list(rows), columns=["doc_id", "words", "hash"])

        texts = docs.select(F.col("doc_id").cast("long").alias("key"), text_bytes().alias("text"))
        hits = stored(texts.mapInPandas(search, "doc_id long, words long, hash long"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "doc_id long, words long, hash long")
    return found.join(wholes, ["words", "hash"]).select("doc_id", F.col("key").alias("item_id")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.7, least_run: int = 8) -> DataFrame:
    """doc_id, item_id, share of the item's words found, and whether slots were filled anew.

    docs: doc_id and text. benchmark: item_id and text. least_share: the share of an item's words that
    common windows must hold. least_run: so many common windows of the item's own in a row are enough
    below that share.
    """
    items = stored(windows_of(benchmark, "item_id", window))
    total = items.select("hash").distinct().count()
    passes = -(-total // INDEX_SIZE)
    hits = None
    for k in range(passes):
        rows = items.select("hash").distinct().where(F.pmod("hash", F.lit(passes)) == k).toPandas()
        wanted = np.sort(rows["hash"].to_numpy().astype(np.int64).view(np.uint64))
        part = stored(windows_of(docs, "doc_id", window, wanted))
        hits = part if hits is None else hits.unionByName(part)
    if hits is None:
        hits = items.limit(0)
    # Copies of an item count as one.
    texts = items.groupBy("key").agg(F.xxhash64(F.sort_array(F.collect_set("hash"))).alias("text"))
    owners = items.join(texts, "key").groupBy("hash").agg((F.countDistinct("text") == 1).alias("own"))
    items = stored(items.join(owners, "hash"))
    told = F.explode(F.sequence("at", F.col("at") + window - 1))
    sizes = items.select("key", told.alias("word")).groupBy("key").agg(F.countDistinct("word").alias("words"))
    asked, filled = F.col("i.slots").alias("asked"), F.col("d.slots").alias("filled")
    common = (
        hits.alias("d")
        .join(items.alias("i"), F.col("d.hash") == F.col("i.hash"))
        .groupBy(F.col("d.key").alias("doc_id"), F.col("i.key").alias("item_id"))
        .agg(F.collect_set(F.struct("i.at", F.col("d.at").alias("place"), "i.own", asked, filled)).alias("x"))
        .join(sizes.withColumnRenamed("key", "item_id"), "item_id")
        .where(F.size("x") >= F.least(F.col("words") * least_share / window, F.lit(least_run)))
        .select("doc_id", "item_id", "words", "x.at", "x.place", "x.own", F.flatten("x.asked").alias("asked"), F.flatten("x.filled").alias("filled"))
    )

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                slots = r.asked.reshape(-1, window), r.filled.reshape(-1, window)
                if best := best_match(r.at, r.place, r.own, *slots, r.words, least_share, least_run):
                    rows.append((r.doc_id, r.item_id, *best))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "share", "changed"])

    found = common.mapInPandas(match, "doc_id long, item_id long, share double, changed boolean")
    texts = benchmark.select(F.col("item_id").cast("long").alias("key"), text_bytes().alias("text"))
    without = stored(texts.join(sizes, "key", "left_anti"))
    if without.isEmpty():
        return found
    return found.unionByName(whole_copies(docs, without).select("*", F.lit(1.0).alias("share"), F.lit(False).alias("changed")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
