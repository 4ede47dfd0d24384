"""Best documents for each of a set of texts, ranked by their common terms.

Documents are indexed in blocks: for every term of the queries, the documents
of the block that hold it and how often.  A query meets a block in two steps.
Its short lists are summed term by term into accumulators; these then count
as one more list, with its own bound, beside the long ones.  All lists are
read together in document order, a span of documents at a time.  A span, or a
document in it, is skipped when the bounds of the lists that may hold it stay
under the score of the query's worst result so far, so most of the long lists
is never added up.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpointed, shuffle_partitions

TOP = 50
BLOCK_DOCUMENTS = 16_384
BLOCK_BYTES = 64 << 20  # text of a block, about
SPAN = 2048  # documents scored together
SHORT = 1 / 32  # a list is short if it has no more than this share of its block
QUERY_BYTES = 4 << 20  # text of the queries answered in one pass, about

# ASCII letters (in lower case) and digits stay, and all bytes of other
# characters; the rest separates terms.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

_INDEX = pa.schema([("doc_ids", pa.binary()), ("lengths", pa.binary()), ("terms", pa.list_(pa.int32())),
                    ("sizes", pa.list_(pa.int32())), ("docs", pa.binary()), ("counts", pa.binary())])
_FOUND = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, ASCII in lower case."""
    return text.translate(_TERM_BYTES).split()


def _index_row(doc_ids: array, lengths: array, sizes: array, terms: array, counts: array) -> pa.RecordBatch:
    term = np.frombuffer(terms, np.int32)
    order = np.argsort(term, kind="stable")
    found, held = np.unique(term, return_counts=True)
    docs = np.repeat(np.arange(len(sizes), dtype=np.int32), np.frombuffer(sizes, np.int32))[order]
    row = [[doc_ids.tobytes()], [lengths.tobytes()], [found], [held.astype(np.int32)], [docs.tobytes()],
           [np.frombuffer(counts, np.int32)[order].tobytes()]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, _INDEX)], schema=_INDEX)


def index_blocks(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Rows of the index for batches of documents (id, text)."""
    held, size = [array(kind) for kind in "qqiii"], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = text.as_py() or b""
            words = terms_of(text)
            found = Counter(map(vocabulary.get, words))
            found.pop(None, None)
            for column, values in zip(held, ([doc_id], [len(words)], [len(found)], found.keys(), found.values())):
                column.extend(values)
            size += len(text)
            if size > BLOCK_BYTES or len(held[0]) == BLOCK_DOCUMENTS:
                yield _index_row(*held)
                held, size = [array(kind) for kind in "qqiii"], 0
    if held[0]:
        yield _index_row(*held)


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Posting lists of the terms in ``vocabulary``, one row for each block of
    documents: ids and numbers of terms by document; then, term by term, the
    documents (places in the block) and how often they hold it."""
    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(lambda batches: index_blocks(batches, vocabulary),
                        "doc_ids binary, lengths binary, terms array<int>, sizes array<int>, docs binary, counts binary"))


@dataclass
class Statistics:
    """Documents with at least one term, all their terms, and the weight of each query term."""

    documents: int
    terms: int
    weights: dict[int, int]


def term_weight(documents: int, held: int) -> int:
    """Weight of a term that ``held`` of the documents have; rarer ones weigh more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))


def collect_statistics(index: DataFrame) -> Statistics:
    """Totals over all blocks; one number for each query term reaches the driver."""
    @F.arrow_udf("documents bigint, terms bigint")
    def totals(lengths: pa.Array) -> pa.Array:
        read = [np.frombuffer(row.as_py(), np.int64) for row in lengths]
        return pa.StructArray.from_arrays([pa.array([int((r > 0).sum()) for r in read], pa.int64()),
                                           pa.array([int(r.sum()) for r in read], pa.int64())], ["documents", "terms"])

    n, total = index.select(totals("lengths").alias("t")).agg(F.sum("t.documents"), F.sum("t.terms")).first()
    held = (index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("p"))
            .groupBy("p.terms").agg(F.sum("p.sizes").alias("held")).collect())
    return Statistics(n or 0, total or 0, {r.terms: term_weight(n, r.held) for r in held})


class PostingList:
    """Documents in order with their scores, and the best score in each span."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray, spans: int):
        self.docs, self.scores = docs, scores
        self.cuts = np.searchsorted(docs, np.arange(spans + 1) * SPAN)
        self.tops = np.zeros(spans, np.int64)
        some = np.flatnonzero(np.diff(self.cuts))
        if len(some):
            self.tops[some] = np.maximum.reduceat(scores, self.cuts[some])


class Block:
    """One row of the index, with scores in place of counts."""

    def __init__(self, row: dict, statistics: Statistics):
        self.doc_ids, lengths = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
        self.spans = -(-len(self.doc_ids) // SPAN)
        # Longer documents need a term more often for the same score.
        damping = 50 + 50 * lengths * statistics.documents // max(statistics.terms, 1)
        docs, counts = np.frombuffer(row["docs"], np.int32), np.frombuffer(row["counts"], np.int32).astype(np.int64)
        scores = 1_000_000_000 * counts // (1000 * counts + 20 * damping[docs])
        cuts = np.cumsum([0, *row["sizes"]]).tolist()
        self.lists = {term: PostingList(docs[a:b], scores[a:b] * statistics.weights[term], self.spans)
                      for term, a, b in zip(row["terms"], cuts, cuts[1:])}


@dataclass
class Results:
    """The best documents found so far for one query, best first."""

    most: int
    scores: np.ndarray
    doc_ids: np.ndarray

    def least(self) -> int:
        """Score that a further document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids, scores = np.concatenate([self.doc_ids, doc_ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((doc_ids, -scores))[:self.most]
        self.doc_ids, self.scores = doc_ids[order], scores[order]


def summed(lists: list[PostingList], documents: int, spans: int) -> PostingList:
    """The accumulators of some lists, as one list."""
    sums = np.zeros(documents, np.int64)
    for part in lists:
        sums[part.docs] += part.scores
    docs = np.flatnonzero(sums)
    return PostingList(docs, sums[docs], spans)


def search_block(block: Block, terms: list[int], results: Results) -> None:
    """Add the best documents of a block for the query with these terms."""
    lists = [block.lists[t] for t in terms if t in block.lists]
    size = len(block.doc_ids)
    short = summed([part for part in lists if len(part.docs) <= SHORT * size], size, block.spans)
    lists = [short] + [part for part in lists if len(part.docs) > SHORT * size]
    # That many documents reach this score by their short lists alone.
    least = int(np.partition(short.scores, -results.most)[-results.most]) if len(short.docs) >= results.most else 1
    tops = np.array([part.tops for part in lists])
    for span in np.flatnonzero(tops.sum(0) >= max(least, results.least())).tolist():
        least = max(least, results.least())
        order = np.argsort(-tops[:, span], kind="stable").tolist()
        # Most that a document can gain from a list and those after it.
        rest = np.cumsum(tops[order[::-1], span])[::-1].tolist() + [0]
        if rest[0] < least:
            continue
        sums, docs = np.zeros(SPAN, np.int64), None
        for nth, i in enumerate(order):
            part, a, b = lists[i], lists[i].cuts[span], lists[i].cuts[span + 1]
            if rest[nth] >= least:  # documents that only these lists hold may still do
                sums[part.docs[a:b] - span * SPAN] += part.scores[a:b]
                continue
            docs = np.flatnonzero(sums) if docs is None else docs
            docs = docs[sums[docs] + rest[nth] >= least]
            if not len(docs) or a == b:
                break
            at = np.minimum(np.searchsorted(part.docs[a:b], docs + span * SPAN), b - a - 1) + a
            held = part.docs[at] == docs + span * SPAN
            sums[docs[held]] += part.scores[at[held]]
        docs = np.flatnonzero(sums) if docs is None else docs
        docs = docs[sums[docs] >= least]
        if len(docs):
            results.add(block.doc_ids[docs + span * SPAN], sums[docs])


def _answer(docs: DataFrame, queries: list[tuple], top: int, key_type: str) -> DataFrame:
    """Results of one set of queries (key, set of terms)."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
    wanted = [[vocabulary[t] for t in sorted(terms)] for _, terms in queries]
    index = checkpointed(index_documents(docs, vocabulary))
    statistics = collect_statistics(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        results = [Results(top, none, none) for _ in wanted]
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch.slice(row, 1).to_pylist()[0], statistics)
                for terms, found in zip(wanted, results):
                    search_block(block, terms, found)
        sizes = [len(found.doc_ids) for found in results]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(wanted), dtype=np.int32), sizes)),
             pa.array(np.concatenate([found.doc_ids for found in results])),
             pa.array(np.concatenate([found.scores for found in results]))], schema=_FOUND)

    found = index.coalesce(shuffle_partitions(index)).mapInArrow(search, "query int, doc_id bigint, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
    keys = docs.sparkSession.createDataFrame([(i, key) for i, (key, _) in enumerate(queries)], f"query int, item_id {key_type}")
    return ranked.where(F.col("rank") <= top).join(keys, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of every item: item_id, rank, doc_id, score.

    A document gains by every distinct term that it shares with the item: more
    for a rare term, for one it holds often, and in a short document.  Only
    scores above 0 count; equal ones rank by doc_id.  Repeated rows of an item
    are one query, with the terms of all its texts; items without terms and
    documents without an id or text match nothing; repeated documents are
    ranked each.  Items are answered in sets of about ``QUERY_BYTES`` of text,
    with one pass over the documents for each set.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = size // QUERY_BYTES + 1
    key_type, answers = items.schema["item_id"].dataType.simpleString(), []
    for number in range(sets):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == number).select("item_id", "text").distinct().collect()
        queries: dict = {}
        for row in rows:
            queries.setdefault(row.item_id, set()).update(terms_of((row.text or "").encode()))
        if any(queries.values()):
            answers.append(_answer(docs, sorted(queries.items(), key=lambda q: str(q[0])), top, key_type))
    found = answers[0] if answers else docs.sparkSession.createDataFrame([], f"item_id {key_type}, rank int, doc_id bigint, score bigint")
    for more in answers[1:]:
        found = found.unionAll(more)
    return found
