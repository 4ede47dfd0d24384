"""Token counts of whole texts under a byte-level byte-pair vocabulary.

Only the number of tokens is wanted, so no token is ever looked up: a word
starts as one symbol per byte, each merge of two neighbours removes one
symbol, and what is left is the count.  Merges are taken from a heap of
adjacent pairs, lowest rank first, over a doubly linked list of symbols, so a
word of n bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import re
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space with white space on both sides, or before it at the end: there,
# cutting at the space could split a run that is one word.
UNSAFE_SPACE = re.compile(r"\s (?:\s|\Z)")
LONG_TEXT = 1 << 22  # characters; longer texts are matched word by word
REMEMBERED = 500_000  # words whose result a task remembers


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary file:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Memory(dict):
    """Results by word, computed when first asked for; it starts afresh when full."""

    def __init__(self, compute, most: int = REMEMBERED):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def pieces(text: str):
    """Parts of ``text`` that can be tokenised one by one: cut before single
    spaces where that splits no word, else at every word."""
    if UNSAFE_SPACE.search(text):
        return WORD.findall(text) if len(text) < LONG_TEXT else (m.group() for m in WORD.finditer(text))
    first, *rest = text.split(" ")
    return [*([first] if first else []), *[" " + part for part in rest]]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after all merges: symbols at the start minus merges."""
    n = len(symbols)
    parts, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
    heapify(heap)
    merges = 0
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if parts[i] is None or j >= n or ranks.get((parts[i], parts[j])) != rank:
            continue  # one of the two has been merged meanwhile
        parts[i] += parts[j]
        parts[j] = None
        after[i] = k = after[j]
        merges += 1
        if k < n:
            before[k] = i
            if (r := ranks.get((parts[i], parts[k]))) is not None:
                heappush(heap, (r, i))
        if (h := before[i]) >= 0 and (r := ranks.get((parts[h], parts[i]))) is not None:
            heappush(heap, (r, h))
    return n - merges


class TokenCounter:
    """Counts tokens as the vocabulary's own library does, without begin, end
    or other added tokens; special strings inside a text count as one token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        merges = stored["model"]["merges"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.symbols = byte_symbols()
        special = [t["content"] for t in stored.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.words = Memory(lambda w: merged_length([self.symbols[b] for b in w.encode()], self.ranks))
        self.parts = Memory(lambda p: sum(map(self.words.__getitem__, WORD.findall(p))))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        cut = self.special.split(text) if self.special else [text]
        return len(cut) - 1 + sum(sum(map(self.parts.__getitem__, pieces(t))) for t in cut if t)


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: str | Column, vocabulary: str | None = None) -> Column:
    """Number of tokens of a text column; 0 for NULL and empty texts."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(path)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """UTF-8 length and token count of every document, and whether the count is
    above ``limit``.  Repeated rows each give a row; an empty table gives none."""
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count("text", vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
