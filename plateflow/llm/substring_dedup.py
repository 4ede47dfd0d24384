"""Removal of passages that an earlier document already has.

Every byte covered by a ``LENGTH``-byte string that also starts in a document
with a smaller id is removed.  Suffix arrays find the equal strings, one per
shard of text.  Which strings meet in a shard is decided by their contents:
a string belongs to the smallest hash among its short grams, so equal strings
from all documents meet, and neighbouring strings mostly stay together in one
piece of text.

Grams that many documents have decide only where a string has no other, so
text around a common passage is spread by what differs.  What is left inside
the passage are equal pieces, of which a task passes on the earliest only.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .suffix_array import common_prefixes, suffix_array, words_at

LENGTH = 50
GRAM = 12
PIECE_STARTS = 128  # strings in one piece, at most
SHARD_BYTES = 4 << 20  # document text per shard, on average
BATCH_BYTES = 6 << 20  # text a task cuts into pieces at a time
CUT_BYTES = 1 << 18
ARRAY_BYTES = 1 << 20  # text per suffix array, unless one gram has more
SAMPLE_BYTES = 2 << 20  # text searched for common grams, or SAMPLE_SHARE of all if that is more
SAMPLE_SHARE = 1 / 8192
COMMON_IN = 8  # documents of the sample that have a common gram
MOST_COMMON = 100_000
COMMON_BITS = 20  # leading bits of a hash by which common grams are known
SEEN_PIECES = 100_000  # pieces of common grams a task remembers

_SHARD = pa.schema([("shard", pa.int64()), ("pieces", pa.binary()), ("known", pa.binary())])
_RANGES = pa.schema([("doc_id", pa.int64()), ("from", pa.int64()), ("to", pa.int64())])


def gram_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on, but the last few."""
    with np.errstate(over="ignore"):
        mixed = words[:-4] * np.uint64(0x9E3779B97F4A7C15) ^ (words[4:] + np.uint64(0x7F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(0xD6E8FEB86659FD93)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if size < width else values


def cut_pieces(texts: list[bytes], common: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Pieces of all strings of ``LENGTH`` bytes in ``texts``: document number,
    start in the document, number of strings, offset of the deciding gram, its
    hash, start in the joined text, and the joined text.  The hash has its top
    bit set for grams in ``common`` (by their leading bits)."""
    text = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    if len(text) - 8 < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6)) + (text,)
    hashes = gram_hashes(words_at(text))
    if common is not None:
        hashes = hashes >> np.uint64(1) | common[hashes >> np.uint64(64 - COMMON_BITS)].astype(np.uint64) << np.uint64(63)
    least = _sliding_min(hashes, LENGTH - GRAM + 1)[:len(text) - 8 - LENGTH + 1]
    inside = np.zeros(len(least) + 1, np.int8)
    long = sizes >= LENGTH
    np.add.at(inside, begins[long], 1)
    np.add.at(inside, (begins + sizes - LENGTH + 1)[long], -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    breaks = np.ones(len(least), bool)
    breaks[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    breaks[begins[long]] = True
    starts = np.flatnonzero(breaks)
    counts = np.diff(starts, append=len(least))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    # Runs of one gram in repetitive text are cut to a bounded length.
    parts = -(-counts // PIECE_STARTS)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, counts = np.repeat(starts, parts) + nth * PIECE_STARTS, np.repeat(counts, parts) - nth * PIECE_STARTS
    counts = np.minimum(counts, PIECE_STARTS)
    keys, offsets, open_ = least[starts], np.zeros(len(starts), np.int64), np.arange(len(starts))
    for offset in range(LENGTH - GRAM + 1):
        found = hashes[starts[open_] + offset] == keys[open_]
        offsets[open_[found]] = offset
        open_ = open_[~found]
    doc = np.searchsorted(begins, starts, side="right") - 1
    return doc, starts - begins[doc], counts, offsets, keys, starts, text


def gather(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given stretches of ``text`` one after the other."""
    if not len(starts):
        return np.zeros(0, text.dtype)
    step = np.ones(sizes.sum(), np.int64)
    step[0] = starts[0]
    step[np.cumsum(sizes)[:-1]] = starts[1:] - (starts + sizes - 1)[:-1]
    return text[np.cumsum(step)]


def _pack(columns: list[np.ndarray]) -> bytes:
    raw = [c.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=5).compress(struct.pack(f"<{len(raw)}q", *map(len, raw)) + b"".join(raw))


def _unpack(blob: bytes, kinds: list[str]) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(blob)
    sizes, at, columns = struct.unpack_from(f"<{len(kinds)}q", raw), 8 * len(kinds), []
    for kind, size in zip(kinds, sizes):
        columns.append(np.frombuffer(raw, kind, size // np.dtype(kind).itemsize, at))
        at += size
    return columns


def _is_known(owners: np.ndarray, starts: np.ndarray, sizes: np.ndarray, text: bytes, seen: dict[bytes, int]) -> np.ndarray:
    """Whether a piece equals one of an earlier document in ``seen``, which
    takes up the others."""
    known = np.zeros(len(owners), bool)
    for i, (owner, start, size) in enumerate(zip(owners.tolist(), starts.tolist(), sizes.tolist())):
        piece = text[start:start + size]
        known[i] = seen.get(piece, owner) < owner
        if not known[i]:
            if len(seen) >= SEEN_PIECES:
                seen.clear()
            seen[piece] = owner
    return known


def _deal(ids: list[int], texts: list[bytes], shards: int, common: np.ndarray | None = None,
          seen: dict[bytes, int] | None = None) -> Iterator[pa.RecordBatch]:
    """Pieces of some documents, packed by shard, and the ranges (doc_id, from,
    to) that are known to go by pieces in ``seen``."""
    held, ranges, a, size = [], [], 0, 0
    for b, text in enumerate(texts, 1):  # cut in blocks that fit the processor's cache
        size += len(text)
        if size > CUT_BYTES or b == len(texts):
            doc, start, count, offset, key, at, joined = cut_pieces(texts[a:b], common)
            if common is not None:
                often = np.flatnonzero(key >> np.uint64(63))
                owner, length = np.array(ids[a:b], np.int64)[doc[often]], count[often] + LENGTH - 1
                known = _is_known(owner, at[often], length, joined.tobytes(), seen)
                ranges.append((owner[known], start[often][known], (start[often] + length)[known]))
                left = np.ones(len(doc), bool)
                left[often[known]] = False
                doc, start, count, offset, key, at = (c[left] for c in (doc, start, count, offset, key, at))
            order = np.argsort(key % np.uint64(shards), kind="stable")
            lengths = count[order] + LENGTH - 1
            shard = (key[order] % np.uint64(shards)).astype(np.int64)
            text_of = gather(joined, at[order], lengths)
            cuts = np.concatenate([[0], np.cumsum(lengths)])
            heads = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
            parts = [np.array(ids[a:b], np.int64)[doc[order]], start[order].astype(np.int32),
                     count[order].astype(np.uint8), offset[order].astype(np.uint8)]
            held += [(int(shard[i]), *(p[i:j] for p in parts), text_of[cuts[i]:cuts[j]])
                     for i, j in zip(heads[:-1].tolist(), heads[1:].tolist())]
            a, size = b, 0
    held.sort(key=lambda piece: piece[0])
    rows = []
    for shard, pieces in groupby(held, key=lambda piece: piece[0]):
        owner, *rest = (np.concatenate(c) for c in list(zip(*pieces))[1:])
        rows.append((shard, _pack([np.diff(owner, prepend=0), *rest]), None))
    if any(len(r[0]) for r in ranges):
        rows.append((ids[0] % shards, None, _pack([np.concatenate(c).astype(np.int64) for c in zip(*ranges)])))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SHARD)], schema=_SHARD)


def first_owners(text: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each string of ``LENGTH`` bytes in the pieces (``sizes`` bytes each,
    every piece after the other in ``text``), the smallest owner of an equal one."""
    ends = np.cumsum(sizes)
    joined = np.insert(text + 1, ends, 0).astype(np.uint8)  # no UTF-8 byte is 255
    piece = np.repeat(np.arange(len(sizes)), sizes + 1)
    left = np.repeat(ends + np.arange(len(sizes)), sizes + 1) - np.arange(len(joined))
    array = suffix_array(joined, LENGTH)
    array = array[left[array] >= LENGTH]
    fresh = np.flatnonzero(common_prefixes(joined, array, LENGTH) < LENGTH)
    least = np.minimum.reduceat(owners[piece[array]], fresh)
    first = np.empty(len(joined), np.int64)
    first[array] = np.repeat(least, np.diff(fresh, append=len(array)))
    return first[left >= LENGTH]


def _hash_bytes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` bytes (over 8) from each start on."""
    mixed = np.zeros(len(starts), np.uint64)
    with np.errstate(over="ignore"):
        for at in [*range(0, length - 8, 8), length - 8]:
            word = np.zeros(len(starts), np.uint64)
            for k in range(8):
                word |= text.take(starts + (at + k), mode="clip").astype(np.uint64) << np.uint64(8 * k)
            mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
    return mixed


def _is_shared(keys: np.ndarray, ids: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Whether a valid row's key is also that of a valid row of another id."""
    rows = np.flatnonzero(valid)
    shared = np.zeros(len(keys), bool)
    if len(rows):
        rows = rows[np.argsort(keys[rows], kind="stable")]
        heads = np.flatnonzero(np.concatenate([[True], keys[rows][1:] != keys[rows][:-1]]))
        several = np.minimum.reduceat(ids[rows], heads) < np.maximum.reduceat(ids[rows], heads)
        shared[rows] = np.repeat(several, np.diff(heads, append=len(rows)))
    return shared


def repeated_ranges(blobs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges (doc_id, from, to) of one shard that an earlier document has."""
    columns = [_unpack(b, ["<i8", "<i4", "u1", "u1", "u1"]) for b in blobs]
    ids = np.concatenate([np.cumsum(c[0]) for c in columns])
    start, count, offset, text = (np.concatenate([c[i] for c in columns]) for i in (1, 2, 3, 4))
    start, count, offset = start.astype(np.int64), count.astype(np.int64), offset.astype(np.int64)
    del columns
    size = count + LENGTH - 1
    at = np.cumsum(size) - size
    gram = at + offset
    key = _hash_bytes(text, gram, GRAM)
    # Of an equal string around the gram, at least half lies on one side of it.
    side = (LENGTH - GRAM + 1) // 2
    shared = _is_shared(_hash_bytes(text, gram, GRAM + side), ids, size - offset >= GRAM + side)
    shared |= _is_shared(_hash_bytes(text, gram - side, GRAM + side), ids, offset >= side)
    # Where a gram recurs, some strings of a piece hold only a later place of it
    # than the one judged above, so all pieces with that gram stay.
    shared |= np.isin(key, key[count - 1 > offset])
    order = np.flatnonzero(shared)
    order = order[np.argsort(key[order], kind="stable")]
    lengths = np.diff(np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]])), append=len(order))
    found: list[tuple[np.ndarray, ...]] = []
    ends = np.cumsum(lengths)
    done = 0
    while done < len(order):  # whole groups of one gram, about ARRAY_BYTES at a time
        total = np.cumsum(size[order[done:]])
        stop = ends[min(np.searchsorted(ends, done + np.searchsorted(total, ARRAY_BYTES), side="right"), len(ends) - 1)]
        take = order[done:stop]
        done = stop
        # Equal pieces are sorted once, under their smallest owner.
        codes: dict[bytes, int] = {}
        raw = gather(text, at[take], size[take]).tobytes()
        cuts = np.cumsum(size[take]).tolist()
        which = np.array([codes.setdefault(raw[a:b], len(codes)) for a, b in zip([0, *cuts[:-1]], cuts)])
        owners = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(owners, which, ids[take])
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        first = first_owners(np.frombuffer(b"".join(codes), np.uint8), sizes, owners)
        strings = sizes - LENGTH + 1
        n = count[take]
        owner = gather(first, (np.cumsum(strings) - strings)[which], n)
        piece = np.repeat(np.arange(len(take)), n)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        hit = owner < ids[take][piece]
        edge = np.flatnonzero(np.diff(np.where(hit, piece, -1), prepend=-1, append=-1))
        a, b = edge[:-1], edge[1:]
        a, b = a[hit[a]], b[hit[a]]
        found.append((ids[take][piece[a]], start[take][piece[a]] + nth[a], start[take][piece[a]] + nth[b - 1] + LENGTH))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(c) for c in zip(*found))


def common_grams(docs: DataFrame, size: int) -> np.ndarray:
    """Leading bits of the hashes of grams that many documents have, as flags.
    They come from a sample; they decide where strings meet, not what is found."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                text = text.as_py()
                hashes = np.unique(gram_hashes(words_at(np.frombuffer(text, np.uint8)))[:len(text) - GRAM + 1])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["gram"])

    every = int(size // max(SAMPLE_BYTES, size * SAMPLE_SHARE)) + 1
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")
    counts = sample.mapInArrow(grams, "gram bigint").groupBy("gram").count().where(F.col("count") >= COMMON_IN)
    found = counts.orderBy(F.desc("count"), "gram").limit(MOST_COMMON).select("gram").toArrow().column("gram").to_numpy()
    common = np.zeros(1 << COMMON_BITS, bool)
    common[found.astype(np.int64).view(np.uint64) >> np.uint64(64 - COMMON_BITS)] = True
    return common


def earlier_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, from, to) of the texts that occur in a document with
    a smaller id; ranges of one document may overlap."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    long = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        (F.octet_length("text") >= LENGTH) & F.col("doc_id").isNotNull())
    flags = np.packbits(common_grams(long, size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = np.unpackbits(flags).astype(bool), {}
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1])
                if held > BATCH_BYTES:
                    yield from _deal(ids, texts, shards, common, seen)
                    ids, texts, held = [], [], 0
        yield from _deal(ids, texts, shards, common, seen)

    def search(shard: pa.Table) -> pa.Table:
        pieces, known = (shard.column(c).drop_null().to_pylist() for c in ("pieces", "known"))
        found = [_unpack(blob, ["<i8"] * 3) for blob in known] + ([repeated_ranges(pieces)] if pieces else [])
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], schema=_RANGES)

    return (long.mapInArrow(deal, "shard bigint, pieces binary, known binary").groupBy("shard")
            .applyInArrow(search, "doc_id bigint, `from` bigint, `to` bigint"))


def remove_ranges(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of ``text`` and the number of separate removed stretches.
    Ranges that overlap or touch are one stretch."""
    kept, at, spans, end = [], 0, 0, -1
    for a, b in sorted(ranges):
        if a > end:
            spans += 1
        if a > at:
            kept.append(text[at:a])
        at = end = max(at, end, b)
    kept.append(text[at:])
    return b"".join(kept), spans


@F.arrow_udf(T.BinaryType())
def packed(text: pa.Array) -> pa.Array:
    """Texts compressed well, for the way through a shuffle."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([pack(t.as_py()) if t.is_valid else None for t in text.cast(pa.binary())], pa.binary())


def _unpacked(column: pa.Array) -> Iterator[bytes | None]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(t.as_py()) if t.is_valid else None for t in column)


@F.arrow_udf(T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept_sha256", T.StringType())]))
def removal_summary(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = []
    for t, a, b in zip(_unpacked(text), starts.to_pylist(), ends.to_pylist()):
        kept, spans = remove_ranges(t or b"", list(zip(a or (), b or ())))
        rows.append((len(t or b"") - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    columns = list(zip(*rows)) or [()] * 3
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["n_removed", "n_spans", "kept_sha256"])


@F.arrow_udf(T.StringType())
def text_left(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """The kept text; a character that lost some of its bytes goes as a whole."""
    return pa.array([t and (remove_ranges(t, list(zip(a, b)))[0] if a else t).decode("utf-8", "ignore")
                     for t, a, b in zip(_unpacked(text), starts.to_pylist(), ends.to_pylist())], pa.string())


def _with_ranges(docs: DataFrame) -> DataFrame:
    """``row`` (all columns but the text), packed ``text``, and the starts and
    ends of the ranges that go, NULL if there are none."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), packed("text").alias("text"))
    ranges = earlier_ranges(docs).groupBy("doc_id").agg(F.collect_list("from").alias("starts"), F.collect_list("to").alias("ends"))
    return rows.join(ranges, F.col("row.doc_id") == F.col("doc_id"), "left")


def summarise_repeats(docs: DataFrame) -> DataFrame:
    """Bytes, removed bytes, removed stretches and SHA-256 of the rest for every
    document.  A NULL text is empty, shorter texts than ``LENGTH`` and documents
    without an id lose nothing.  Repeated rows each give a row; rows with one
    id are one document, so what is removed from one goes from all; an empty
    table gives no rows."""
    found = _with_ranges(docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")))
    return found.select("row.*", removal_summary("text", "starts", "ends").alias("found")).select("doc_id", "n_bytes", "found.*")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that earlier documents have.

    Other columns stay as they are, but ``n_chars`` follows the text if there
    is one.  Documents of which nothing is left are dropped."""
    found = _with_ranges(docs)
    # Taken as not deterministic, it runs once, not again for the filter.
    left = found.select("row", text_left.asNondeterministic()("text", "starts", "ends").alias("text"), F.col("starts").isNotNull().alias("cut"))
    columns = {c: F.col("text") if c == "text" else F.col("row")[c] for c in docs.columns}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("cut"), length).otherwise(columns["n_chars"])
    return left.where(~F.col("cut") | (F.trim("text") != "")).select(*[value.alias(name) for name, value in columns.items()])
