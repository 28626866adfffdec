"""Snapshot selection over collected source files.

A snapshot is every row of one (repo, collected_at). The current tree of a
repository is its latest snapshot, with exact repeated rows counted once.

Plan shape: the per-repository maximum is a partial+final aggregate over two
columns (one row per repository). The join against it is broadcast
when Spark's size check allows and is otherwise a sort-merge join whose hot
repository partitions AQE splits. Work on the file text happens before that
join, where the file is read, so only small rows cross a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_KEY = ["repo", "path", "collected_at"]


def latest_snapshots(files: DataFrame) -> DataFrame:
    """One row per repository: repo and its greatest collected_at."""
    return files.groupBy("repo").agg(F.max("collected_at").alias("collected_at"))


def spread_partitions(spark) -> int:
    """Partition count for spreading per-file Python work over every core."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 2 * spark.sparkContext.defaultParallelism)


def current_files(files: DataFrame, per_file: Callable[[DataFrame], DataFrame] | None = None,
                  key: list[str] | None = None,
                  python_stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Rows of every repository's latest snapshot, repeats removed.

    ``per_file`` (column expressions) and ``python_stage`` (for example the
    complexity scanner) map each row to a narrower one where the file is read; their
    output must keep the ``key`` columns, by default repo, path and collected_at. Only
    then are older snapshots and repeats dropped, so the text of the files never crosses a
    shuffle. Measuring the older snapshots too costs less than moving all text.
    """
    rows = files
    for stage in (per_file, python_stage):
        rows = stage(rows) if stage is not None else rows
    # An inner join: Spark would move a semi-join below the measuring.
    return rows.join(latest_snapshots(files), ["repo", "collected_at"]).dropDuplicates(key or FILE_KEY)


def snapshot_files(files: DataFrame) -> DataFrame:
    """Every snapshot's files with exact repeats removed (all snapshots kept)."""
    return files.dropDuplicates(FILE_KEY)


def latest_snapshot_files(files: DataFrame) -> DataFrame:
    """The current tree of every repository, one row per (repo, path), all columns."""
    return current_files(files).select("repo", "path", "size_bytes", "content", "error", "collected_at")


def previous_and_latest(files: DataFrame) -> DataFrame:
    """Per repository: after_at (latest collected_at) and before_at (the one before, or null)."""
    # One row per (repo, collected_at): tiny next to the files themselves.
    snaps = files.select("repo", "collected_at").distinct()
    after = snaps.groupBy("repo").agg(F.max("collected_at").alias("after_at"))
    before = (
        snaps.join(after, "repo")
        .where(F.col("collected_at") < F.col("after_at"))
        .groupBy("repo")
        .agg(F.max("collected_at").alias("before_at"))
    )
    return after.join(before, "repo", "left").select("repo", "before_at", "after_at")


# Reference SQL (DuckDB) for the current trees, used by the tests.
LATEST_SNAPSHOT_FILES_SQL = """
WITH latest AS (SELECT repo, max(collected_at) AS collected_at FROM source_files GROUP BY repo)
SELECT DISTINCT ON (f.repo, f.path, f.collected_at) f.repo, f.path, f.size_bytes, f.content, f.error, f.collected_at
FROM source_files f JOIN latest USING (repo, collected_at)
"""
