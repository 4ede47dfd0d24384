"""Fingerprints and groups against brute force."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from plateflow.functions.graph import connected_components
from plateflow.llm.simhash import fingerprint, keep_one_of_each_group, near_duplicates, near_fingerprints


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        x, y = sorted((top(a), top(b)))
        parent[y] = x
    return {n: top(n) for n in nodes}


def test_fingerprints_equal_brute_force():
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "ÀB cD", "a b c", "a b c d e " * 50, "x y z\x1cw v"]
    texts += [" ".join(rng.choice("abcdef") for _ in range(rng.randrange(40))) for _ in range(200)]
    assert all(fingerprint(t and t.encode()) == brute_print(t) for t in texts)


def test_grid_finds_every_near_pair(spark):
    rng = random.Random(6)
    prints = {0, 2 ** 64 - 1, 1, 3, 7}
    for _ in range(60):
        p = rng.getrandbits(64)
        prints |= {p} | {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < .3) << rng.randrange(64) for _ in range(5)}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    want = {tuple(sorted((signed(a), signed(b)))) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    got = near_fingerprints(df).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_documents_get_their_group(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choice("abcdefghijklmnop") * 2 for _ in range(150)) for _ in range(25)]
    texts = [None, "", "  "] + base + [b.replace("aa bb", "aa zz", 1) for b in base] + [b + " qq" for b in base] + base[:5]
    docs = spark.createDataFrame([(i + 10, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {i + 10: brute_print(t) for i, t in enumerate(texts)}
    want = groups(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(500, 400), (300, 500), (7, 7), (2, 1)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = groups({n for link in links for n in link}, links)
    assert {r.node: r.component for r in got} == {n: c for n, c in want.items() if n != c}


def test_repeated_rows_and_ids_lose_no_text(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (3, b), (None, b), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit(9))
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a, 9), (2, b, 9), (None, b, 9), (None, a, 9)], key=str)
