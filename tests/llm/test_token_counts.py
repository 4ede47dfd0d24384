"""Token counts and packed ids against the vocabulary's own library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from plateflow.llm.packing import Packer, TokenIds, pack_documents
from plateflow.llm.token_counts import TokenCounter, count_tokens, default_vocabulary

# Made-up texts with odd spaces, scripts, digits, contractions and special strings.
TEXTS = ["", " ", "  ", "a", " a", "a  b", "a   b ", "it's we'll  I'VE", "x\n\n y\t z \n", "tab\t\tend\t", "12 345,6 ½Ⅲ",
         "<|endoftext|>", "a<|endoftext|> <|endoftext|>b", "naïve Straße 你好 \U0001f600\U0001f600", "a b   c　d", "\x1c \x1d a",
         "_under_ __x", "a" * 5000, "ab " * 3000, "\n" * 50 + " q", "don't 's 't", "é ‍​", "\u0085 x \u0085"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def random_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choice([" ", " ", "\n", "\t", "a", "the", "é", "1", "'s", ".", " ", "Zu", "_", "你", "<|endoftext|>"])
                    for _ in range(rng.randrange(40))) for _ in range(n)]


def test_counts_and_ids_equal_the_library(library):
    counter, ids = TokenCounter(default_vocabulary()), TokenIds(default_vocabulary())
    for text in TEXTS + random_texts(3000):
        want = library.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(want), repr(text)
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == want, repr(text)


def test_count_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "a " * 600, 5), (3, "é", 5)], "doc_id long, text string, n_tokens int")
    rows = [tuple(r) for r in count_tokens(docs).collect()]
    assert rows[:2] == [(1, 0, 0, False), (2, 0, 0, False)] and rows[2][3] and rows[3][1] == 2
    assert count_tokens(docs.limit(0)).count() == 0


def check_windows(pieces, capacity, want):
    """Windows are gapless and full or a power of two; pieces rebuild ``want``."""
    windows, docs = defaultdict(list), defaultdict(list)
    for doc_id, start, length, crc, doc_tokens, sequence, offset, ids in pieces:
        assert length == len(ids) // 4 > 0 and crc == zlib.crc32(ids) and doc_tokens == len(want[doc_id]) // 4
        windows[sequence].append((offset, length))
        docs[doc_id].append((start, ids))
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == capacity or end & (end - 1) == 0 and end < capacity
    assert {d: b"".join(i for _, i in sorted(p)) for d, p in docs.items()} == want
    return len(windows)


@pytest.mark.parametrize("most_open", [2, 1024])
def test_packer_keeps_every_token_once(most_open):
    rng = random.Random(3)
    want = {i: np.arange(rng.choice([1, 5, 63, 64, 65, rng.randrange(1, 300)]), dtype="<u4").tobytes() for i in range(2000)}
    packer = Packer(64, most_open=most_open)
    pieces = [p for i, ids in want.items() for p in packer.place(i, ids)] + list(packer.close())
    n = check_windows(pieces, 64, want)
    assert n <= sum(map(len, want.values())) // 4 / 64 + 6


def test_pack_rows(spark, library):
    texts = {1: None, 2: "", 3: "the end " * 3000, 4: "a<|endoftext|>b", 5: "x"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int").coalesce(1)
    want = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in texts.items()}
    check_windows([(*r[:-1], bytes(r[-1])) for r in pack_documents(docs).collect()], 2048, want)
    assert pack_documents(docs.limit(0)).count() == 0
    assert "ids" not in pack_documents(docs, with_ids=False).columns
    assert os.path.exists(default_vocabulary())
