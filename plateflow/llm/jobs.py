"""Jobs over a folder of text tables: job(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontamination, html_extraction, packing, quality_classifier, quality_rules, ranked_search, sharding,
               simhash, substring_dedup, token_counts, url_filter, whitening)
from .common import read_table

SHARDS = 24

# Hosts and starts of paths that are allowed or blocked.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the allow and block rules on every page address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it is above 512."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    judged = quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def place_documents_on_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document on equal shards."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), [1.0] * SHARDS)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def pack_training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in windows of 2048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), with_ids=False)


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learnt quality score of every document."""
    return quality_classifier.score_documents(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "labels"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "benchmark"))


def summarise_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages of earlier documents go."""
    return substring_dedup.summarise_repeats(read_table(spark, tables_dir, "documents"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract_main_text(read_table(spark, tables_dir, "pages"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings on their four main components, with equal variance on each."""
    whitened = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
