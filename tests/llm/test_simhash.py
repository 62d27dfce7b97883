import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from geomart.llm import simhash
from llm.documents import COLUMNS, odd_documents


def plain_fingerprint(text, n=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """prints: list of (doc_id, fingerprint)"""
    least = {p: p for p in {p for _, p in prints}}
    names = {p: min(d for d, q in prints if q == p) for p in least}
    changed = True
    while changed:
        changed = False
        for a in least:
            for b in least:
                if (a ^ b).bit_count() <= radius and names[a] != names[b]:
                    names[a] = names[b] = min(names[a], names[b])
                    changed = True
    return {d: names[p] for d, p in prints}


def test_groups_match_brute_force(spark):
    rows = odd_documents()
    found = simhash.near_duplicates(spark.createDataFrame(rows, COLUMNS).repartition(4)).collect()
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    assert sorted((r.doc_id, r.fingerprint % 2**64) for r in found) == sorted(prints)
    groups = plain_components(prints, 4)
    assert {r.doc_id: r.component_id for r in found} == groups
    assert len(set(groups.values())) < len(groups)


def test_hash_equals_the_one_of_spark(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("äb c"))).first()
    assert row[0] % 2**64 == xxhash.xxh64_intdigest("äb c".encode(), 42)


def near_prints(rng, groups, size):
    """Chains of fingerprints, each a few bits from one before it."""
    prints = set()
    for _ in range(groups):
        chain = [rng.getrandbits(64)]
        while len(chain) < size:
            chain.append(rng.choice(chain) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
        prints.update(chain)
    return sorted(prints, key=lambda _: rng.random())


def test_links_connect_all_within_the_radius_also_when_buckets_are_split(spark, monkeypatch):
    prints = near_prints(random.Random(4), 12, 25)
    rows = list(enumerate(prints))
    df = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in rows], "node long, fingerprint long")
    expected = plain_components(rows, 4)
    for size in (20_000, 8):
        monkeypatch.setattr(simhash, "TREE_SIZE", size)
        found = {r.node: r.component for r in simhash.components(simhash.bucket_links(df, 4)).collect()}
        assert {i: found.get(i, i) for i, _ in rows} == expected


def test_tree_search_finds_every_pair(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    prints = np.array(near_prints(random.Random(5), 6, 20), np.uint64)
    keys = np.arange(len(prints)) % 2
    found = {(a, b) for x, y in simhash.BKForest(keys, prints).near(4) for a, b in zip(x.tolist(), y.tolist())}
    assert found == {
        (a, b)
        for a in range(len(prints))
        for b in range(a)
        if keys[a] == keys[b] and int(prints[a] ^ prints[b]).bit_count() <= 4
    }


def test_more_documents_ask_for_longer_keys_that_still_cover_every_pair():
    rng = random.Random(6)
    for count in (10, 10**8, 10**10):
        masks = simhash.block_masks(count, 4)
        for _ in range(200):
            apart = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not apart & m for m in masks)
    assert len(simhash.block_masks(10**10, 4)) > len(simhash.block_masks(10, 4))


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(odd_documents(), COLUMNS)
    kept = simhash.keep_one_of_each(docs)
    groups = simhash.near_duplicates(docs).select("component_id").distinct().count()
    assert kept.columns == docs.columns
    assert kept.count() == groups
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_documents_that_share_an_id_or_have_none_stay_if_their_texts_differ(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4]), (7, texts[2])]
    kept = simhash.keep_one_of_each(spark.createDataFrame([(*r, *[None] * 4) for r in rows], COLUMNS)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, text) for i, text in rows[:5])
