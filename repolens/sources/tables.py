"""Readers for the raw input tables.

Every table is one Parquet dataset named ``<name>.parquet`` in a folder that
the caller names. Readers return lazy DataFrames, so column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.session import configure

TABLES = ("source_files", "search_responses", "archives", "advisories", "dependencies_cve", "result_files",
          "manifest_snapshots")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table from ``base``/``name``.parquet."""
    configure(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def source_files(spark: SparkSession, base: str) -> DataFrame:
    """Collected files: repo, path, size_bytes, content, error, collected_at."""
    return read_table(spark, base, "source_files")


def search_responses(spark: SparkSession, base: str) -> DataFrame:
    """Stored repository-search response pages with their ``items`` hits."""
    return read_table(spark, base, "search_responses")


def archives(spark: SparkSession, base: str) -> DataFrame:
    """Downloaded repository ZIP files: repo, fetched_at, content."""
    return read_table(spark, base, "archives")


def advisories(spark: SparkSession, base: str) -> DataFrame:
    """Advisory feed: one row per (advisory, package, affected version)."""
    return read_table(spark, base, "advisories")


def audit_records(spark: SparkSession, base: str) -> DataFrame:
    """Dependency audit records as read from CSV, every column text."""
    return read_table(spark, base, "dependencies_cve")


def result_files(spark: SparkSession, base: str) -> DataFrame:
    """Files of earlier result folders: folder, name, content, modified_at."""
    return read_table(spark, base, "result_files")


def manifest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Package manifests collected over time: repo, path, content, collected_at."""
    return read_table(spark, base, "manifest_snapshots")
