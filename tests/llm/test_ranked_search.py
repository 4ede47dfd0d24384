"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plateflow.llm import ranked_search
from plateflow.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, top):
    held = {d: terms(t) for d, t in docs}
    n, total = sum(map(bool, held.values())), sum(map(len, held.values()))
    holders, rows = Counter(t for words in held.values() for t in set(words)), []
    for item, text in items:
        scores = []
        for d, words in held.items():
            m = 50 + (50 * len(words) * n // total if total else 0)
            score = 0
            for term in set(terms(text)) & set(words):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                score += weight * (1_000_000_000 * words.count(term) // (1000 * words.count(term) + 20 * m))
            if score:
                scores.append((-score, d))
        rows += [(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def made_up_tables(seed=1, n=600):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["É", "Straße", "x-y", "A", " z", "9"]
    text = lambda n: " ".join(words[int(len(words) * rng.random() ** 4)] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(n)] + [(1000, None), (1001, ""), (1002, "--- ?"), (1003, text(5000))]
    docs += [(2000 + i, docs[3][1]) for i in range(80)]  # copies tie
    items = [(i, text(rng.randrange(1, 30))) for i in range(12)] + [(50, docs[3][1]), (51, None), (52, "unheard of"), (53, "w0")]
    rng.shuffle(docs)
    return docs, items


@pytest.mark.parametrize("query_bytes", [4 << 20, 600])
def test_ranks_equal_a_plain_scoring(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    docs, items = made_up_tables()
    df = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").repartition(3)
    found = rank_documents(df, spark.createDataFrame(items + items[:1], "item_id long, text string"), top=20)
    assert sorted(map(tuple, found.collect())) == expected(docs, items, 20)


@pytest.mark.parametrize("span,block,short", [(8, 100, 0.1), (32, 64, 0), (16, 1000, 0.02), (64, 300, 1)])
def test_spans_and_blocks_lose_nothing(monkeypatch, span, block, short):
    for name, value in (("SPAN", span), ("BLOCK_DOCUMENTS", block), ("SHORT", short)):
        monkeypatch.setattr(ranked_search, name, value)
    docs, items = made_up_tables(span, 400)
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*docs)], ["doc_id", "text"])
    vocabulary = {t.encode(): i for i, t in enumerate(sorted({t for _, text in items for t in terms(text)}))}
    rows = [row for part in ranked_search.index_blocks(iter([batch]), vocabulary) for row in part.to_pylist()]
    held = {d: terms(t) for d, t in docs}
    n = sum(map(bool, held.values()))
    weights = {i: ranked_search.term_weight(n, sum(t.decode() in w for w in held.values())) for t, i in vocabulary.items()}
    blocks = [ranked_search.Block(row, ranked_search.Statistics(n, sum(map(len, held.values())), weights)) for row in rows]
    got = []
    for item, text in items:
        results = ranked_search.Results(7, np.zeros(0, np.int64), np.zeros(0, np.int64))
        for part in blocks:
            ranked_search.search_block(part, [vocabulary[t.encode()] for t in set(terms(text))], results)
        got += [(item, rank, d, s) for rank, (d, s) in enumerate(zip(results.doc_ids.tolist(), results.scores.tolist()), 1)]
    assert sorted(got) == expected(docs, items, 7)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(some.limit(0), items).count() == 0 == rank_documents(some, items.limit(0)).count()
    assert rank_documents(some, items).count() == 1
