"""Suffix arrays and repeated passages against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plateflow.llm import substring_dedup
from plateflow.llm.suffix_array import common_prefixes, suffix_array


def test_suffix_arrays_equal_a_plain_sort():
    rng = random.Random(1)
    texts = [b"", b"a", b"aaaaaaaa", b"abababab", b"mississippi", b"ba" * 20 + b"c"]
    texts += [bytes(rng.choice(b"abc" if i % 2 else b"ab\x00") + 1 for _ in range(rng.randrange(300))) for i in range(300)]
    for t in texts:
        t = np.frombuffer(t + b"\0", np.uint8)
        if (t[:-1] == 0).any():
            continue
        raw = t.tobytes()
        array = suffix_array(t)
        assert array.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:]), raw
        shared = common_prefixes(t, array, 20)
        for k in range(1, len(raw)):
            a, b = raw[array[k]:], raw[array[k - 1]:]
            n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[k] == min(n, 20)


def expected(docs):
    """Plain reading of the rule."""
    first = {}
    for d, t in docs:
        t = (t or "").encode()
        for i in range(len(t) - 49):
            first[t[i:i + 50]] = min(first.get(t[i:i + 50], d), d)
    rows = []
    for d, t in docs:
        t = (t or "").encode()
        gone = [False] * len(t)
        for i in range(len(t) - 49):
            if first[t[i:i + 50]] < d:
                gone[i:i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((d, len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("shard_bytes", [5_000, 16 << 20])
def test_repeats_equal_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", 9_000)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6)))
    base = [" ".join(word() for _ in range(rng.randrange(2, 120))) for _ in range(40)]
    passages = [b[10:10 + rng.randrange(45, 130)] for b in base]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 400, "x" * 51, "é" * 200] + base + base[:6]
    texts += [rng.choice(base)[:rng.randrange(200)] + rng.choice(passages) + word() + rng.choice(passages) for _ in range(60)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    docs = list(zip(order, texts))
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, n_spans int").repartition(3)
    assert sorted(tuple(r) for r in substring_dedup.summarise_repeats(df).collect()) == expected(docs)


def test_cleaned_documents_and_empty_tables(spark):
    line = "this made-up licence text is repeated in very many of the documents here, word for word. "
    docs = spark.createDataFrame([(1, line + "one", "a"), (2, "two é" + line, "a"), (3, line, "a"), (4, None, "a"), (None, line, "a")],
                                 "doc_id long, text string, starts string").withColumns({"row": F.lit(1), "cut": F.lit(True), "ends": F.lit(2)})
    got = {r.doc_id: r.text for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == {1: line + "one", 2: "two é", 4: None, None: line}
    assert substring_dedup.remove_repeats(docs).columns == docs.columns
    assert substring_dedup.summarise_repeats(docs.limit(0)).count() == 0


def found_in_one_shard(docs):
    """Bytes (document, position) that go, without Spark."""
    rows = [r for b in substring_dedup._deal([d for d, _ in docs], [t.encode() for _, t in docs], 1) for r in b.to_pylist()]
    ranges = zip(*(c.tolist() for c in substring_dedup.repeated_ranges([r["pieces"] for r in rows])))
    return {(d, i) for d, a, b in ranges for i in range(a, b)}


def test_phrases_repeated_at_short_distance():
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    for _ in range(300):
        phrase, end = " for the " + word(rng.randrange(4, 9)) + ",", word(rng.randrange(15, 50))
        docs = [(1, word(40) + phrase * rng.randrange(1, 5) + end), (2, word(40) + phrase * rng.randrange(1, 5) + end + word(20))]
        earlier = {docs[0][1][i:i + 50] for i in range(len(docs[0][1]) - 49)}
        text = docs[1][1]
        assert found_in_one_shard(docs) == {(2, j) for i in range(len(text) - 49) if text[i:i + 50] in earlier for j in range(i, i + 50)}


def test_common_passages_are_spread(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    passage, copy = word(300), word(700)
    docs = [(i, copy if i % 3 == 0 else word(200) + passage + word(200)) for i in range(900)]
    rng.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert sorted(tuple(r) for r in substring_dedup.summarise_repeats(df).collect()) == expected(docs)

    def largest(common):
        """Pieces that meet by one gram."""
        grams = Counter()
        for batch in substring_dedup._deal([d for d, _ in docs], [t.encode() for _, t in docs], 1, common, {}):
            for blob in batch.column("pieces").drop_null().to_pylist():
                _, _, count, offset, text = substring_dedup._unpack(blob, ["<i8", "<i4", "u1", "u1", "u1"])
                at = np.cumsum(count.astype(int) + 49) - count - 49 + offset
                grams.update(text[a:a + 12].tobytes() for a in at.tolist())
        return max(grams.values())

    assert largest(None) >= 600
    assert largest(substring_dedup.common_grams(df, 700 * len(docs))) < 100
