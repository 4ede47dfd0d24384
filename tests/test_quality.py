"""Integrity checks against DuckDB statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from plateflow.operators import quality
from plateflow.plans import quality_jobs

from .oracle import assert_same

CASES = [
    ("check_constraints", quality.CHECK_CONSTRAINTS_SQL),
    ("check_unique", quality.CHECK_UNIQUE_SQL),
    ("check_references", quality.CHECK_REFERENCES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, mid_dir, name, sql):
    assert_same(getattr(quality_jobs, name)(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(quality_jobs, name)(spark, odd_dir), odd_dir, sql)


def test_audit_lists_every_rule_and_counts_details(spark, odd_dir, tmp_path):
    summary = {(r.table_name, r.check_kind, r.rule): r.violations
               for r in quality_jobs.integrity_audit(spark, odd_dir, str(tmp_path / "audit")).collect()}
    catalog = quality.rule_catalog(spark).collect()
    assert len(summary) == len(catalog)
    detail = quality_jobs.check_constraints(spark, odd_dir)
    for row in detail.groupBy("table_name", "rule").count().collect():
        assert summary[(row.table_name, "constraint", row.rule)] == row["count"]
    dups = quality_jobs.check_unique(spark, odd_dir).groupBy("table_name", "column_name").sum("occurrences")
    for row in dups.collect():
        assert summary[(row.table_name, "unique", row.column_name)] == row[2]


def test_audit_matches_sql(spark, odd_dir, tmp_path):
    assert_same(quality_jobs.integrity_audit(spark, odd_dir, str(tmp_path / "audit")), odd_dir,
                quality.INTEGRITY_AUDIT_SQL)
