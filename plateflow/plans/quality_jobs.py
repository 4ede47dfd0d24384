"""Integrity check jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..session import new_run_dir
from ..sources import versions
from ..sources.schemas import STORED_TABLES
from ..sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: t[name] for name in STORED_TABLES}


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_constraints(_tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_tables(spark, tables_dir))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_references(_tables(spark, tables_dir))


def integrity_audit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the violation details of the three checks and the per-rule
    summary as one version; return the summary read back."""
    tables = _tables(spark, tables_dir)
    details = {"constraint_violations": quality.check_constraints(tables),
               "duplicate_keys": quality.check_unique(tables),
               "orphan_references": quality.check_references(tables)}

    def summarise(folder: str) -> None:
        written = [versions.read_output(spark, folder, name) for name in details]
        quality.integrity_summary(quality.rule_catalog(spark), *written).write.parquet(f"{folder}/summary")

    folder = versions.write_version(spark, output_dir or new_run_dir(spark, "integrity_audit"), details, finish=summarise)
    return versions.read_output(spark, folder, "summary")
