"""Packing of tokenised documents into training windows of a fixed length.

A document's full windows stand by themselves; what is left of it is placed
online.  The task keeps, for every fill level, the windows that are filled up
to it, and puts the piece where the sum of the squared numbers of partially
filled windows grows least.  That keeps all levels in stock, so that later
pieces find a window they fill exactly.  Windows still open at the end of a
task are cut up to fill each other, and the last tokens go to windows whose
lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .token_counts import WORD, Memory, byte_symbols, default_vocabulary, pieces

CAPACITY = 2048
END_OF_DOCUMENT = 1
MOST_OPEN = 1024  # partially filled windows a task holds before it closes them
ROWS_PER_BATCH = 20_000

COLUMNS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                     ("offset", pa.int64()), ("ids", pa.binary())])


class TokenIds:
    """Token ids of a text as little-endian 32-bit integers, as the
    vocabulary's own library gives them without added begin or end tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items()
                 if all(c in byte_of for c in token)}
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in stored.get("added_tokens", [])}
        for content in self.special:
            ranks.pop(content.encode(), None)
        self.ranks = ranks
        encode = tiktoken.Encoding("words", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.parts = Memory(lambda part: np.array(encode(part), "<u4").tobytes(), 300_000)
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None

    def bytes_by_id(self) -> dict[int, bytes]:
        """UTF-8 bytes that each id stands for, special ones included."""
        special = {int.from_bytes(i, "little"): content.encode() for content, i in self.special.items()}
        return {i: token for token, i in self.ranks.items()} | special

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        found = self.cut.split(text) if self.cut else [text]
        return b"".join([self.special[t] if i % 2 else b"".join(map(self.parts.__getitem__, pieces(t)))
                         for i, t in enumerate(found) if t])


@lru_cache(maxsize=2)
def _token_ids(path: str) -> TokenIds:
    return TokenIds(path)


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) of one task's documents.

    ``place`` and ``close`` yield rows in the order of ``COLUMNS`` as soon as
    a window is full.
    """

    def __init__(self, capacity: int = CAPACITY, first_sequence: int = 0, most_open: int = MOST_OPEN):
        self.capacity, self.sequence, self.most_open = capacity, first_sequence, most_open
        self.counts = np.zeros(capacity + 1, dtype=np.int64)  # open windows by fill level
        self.levels: list[list[list]] = [[] for _ in range(capacity + 1)]
        self.open = 0

    def _emit(self, window: list) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in window:
            yield doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, self.sequence, offset, ids
            offset += len(ids) // 4
        self.sequence += 1

    def _best_level(self, size: int) -> int:
        """Fill level whose use adds least to the sum of squared counts; 0 opens
        a new window.  Equal levels: the fullest."""
        levels = np.flatnonzero(self.counts[1:self.capacity - size + 1]) + 1
        added = 2 * self.counts[levels + size] - 2 * self.counts[levels] + 2
        added[levels + size == self.capacity] = 1 - 2 * self.counts[self.capacity - size]  # full windows don't count
        if not len(levels) or added.min() > 2 * self.counts[size] + 1:
            return 0
        return int(levels[::-1][np.argmin(added[::-1])])

    def place(self, doc_id, ids: bytes) -> Iterator[tuple]:
        total, full = len(ids) // 4, self.capacity * 4
        for at in range(0, len(ids) - full + 1, full):
            yield from self._emit([(doc_id, at // 4, ids[at:at + full], total)])
        start = total - total % self.capacity
        size = total - start
        if not size:
            return
        level = self._best_level(size)
        window = self.levels[level].pop() if level else []
        self.counts[level] -= level > 0
        self.open -= level > 0
        window.append((doc_id, start, ids[start * 4:], total))
        if level + size == self.capacity:
            yield from self._emit(window)
            return
        self.levels[level + size].append(window)
        self.counts[level + size] += 1
        self.open += 1
        if self.open > self.most_open:
            yield from self.close(last=False)

    def close(self, last: bool = True) -> Iterator[tuple]:
        """Fill the open windows with each other's pieces.  The rest, less than
        one window, stays open unless it is the ``last``; then it is cut into
        windows whose lengths are powers of two."""
        held = [piece for level in reversed(self.levels) for window in level for piece in window]
        self.levels, self.open = [[] for _ in range(self.capacity + 1)], 0
        self.counts[:] = 0
        tokens = sum(len(p[2]) for p in held) // 4
        lengths = [self.capacity] * (tokens // self.capacity)
        rest = tokens % self.capacity
        if last:
            lengths += [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        held.reverse()
        for length in lengths:
            window, room = [], length
            while room:
                doc_id, start, ids, total = held.pop()
                window.append((doc_id, start, ids[:room * 4], total))
                if len(ids) > room * 4:
                    held.append((doc_id, start + room, ids[room * 4:], total))
                room -= len(window[-1][2]) // 4
            yield from self._emit(window)
        if held:
            self.levels[rest].append(held[::-1])
            self.counts[rest] = self.open = 1


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                   with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their place in the windows.

    A document is its token ids followed by ``END_OF_DOCUMENT``; a NULL or
    empty text is that id alone.  ``start`` counts the document's ids before
    the piece, ``offset`` the ids before it in its window.  Every task packs
    its own documents, so windows never wait for another task.  ``ids`` holds
    the piece's token ids as little-endian 32-bit integers unless
    ``with_ids`` is off.  Repeated rows are packed each; an empty table gives
    no rows; other columns of ``docs`` are not used.
    """
    path = vocabulary or default_vocabulary()
    schema = COLUMNS if with_ids else pa.schema(list(COLUMNS)[:-1])
    end = np.uint32(END_OF_DOCUMENT).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _token_ids(path).encode
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)

        def rows():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield from packer.place(doc_id, encode(text.as_py()) + end)
            yield from packer.close()

        yield from _batches(rows(), schema)

    columns = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, columns + (", ids binary" if with_ids else ""))
