"""Placement on shards: whole, gapless, even, and stable when a shard is added."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from plateflow.llm.sharding import rendezvous_shard, shard_documents, write_shards


def test_slots_are_gapless_and_growth_moves_few(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "repeat('é', cast(id % 5 as int)) text", "'x' shard", "1 slot")
    docs = docs.union(spark.createDataFrame([(7, None, "x", 1), (7, None, "x", 1)], docs.schema))
    rows = shard_documents(docs, [1.0] * 24).collect()
    assert len(rows) == 6002
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += 1
        assert r.grown_shard in (r.shard, 24)
        if r.doc_id != 7:
            text = "é" * (r.doc_id % 5)
            assert r["size"] == len(text.encode()) + 8 and r.text_crc32 == zlib.crc32(text.encode())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 24
    assert max(sizes.values()) < 1.4 * min(sizes.values())
    assert 150 < sum(r.grown_shard == 24 for r in rows) < 350
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1


def test_weights_share_out_the_records(spark):
    rows = spark.range(20_000).select(rendezvous_shard([F.col("id")], [1, 0, 3]).alias("s")).groupBy("s").count().collect()
    counts = {r.s: r["count"] for r in rows}
    assert set(counts) == {0, 2} and 2.7 < counts[2] / counts[0] < 3.3


def test_empty_table_and_written_shards(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "")], "doc_id long, text string")
    assert shard_documents(docs.limit(0), [1.0]).count() == 0
    write_shards(docs, [1.0, 1.0], str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
