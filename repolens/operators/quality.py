"""Checks on collected source files: which rows are unreadable, repeated, mis-sized or stale.

Per-row flags are computed where the rows are read; only the key, the flags
and a count cross the shuffle, so file text never moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.text import utf8_length
from repolens.operators.snapshots import FILE_KEY, latest_snapshot_files, latest_snapshots

ISSUES = ("unreadable", "repeated", "size_mismatch", "stale")


def source_file_issues(files: DataFrame) -> DataFrame:
    """One row per distinct source-file row and issue: repo, path, collected_at, issue, copies."""
    flags = files.select(
        *FILE_KEY,
        F.col("content").isNull().alias("unreadable"),
        (F.col("content").isNotNull() & (utf8_length(F.col("content")) != F.col("size_bytes"))).alias("mismatch"),
    )
    rows = flags.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("unreadable").alias("unreadable"),
        F.max("mismatch").alias("mismatch"),
    )
    newest = latest_snapshots(files).withColumnRenamed("collected_at", "_newest")
    j = rows.join(newest, "repo", "left")
    issues = F.filter(F.array(
        F.when(F.col("unreadable"), F.lit("unreadable")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
        F.when(F.col("mismatch"), F.lit("size_mismatch")),
        F.when(F.col("collected_at") < F.col("_newest"), F.lit("stale")),
    ), lambda x: x.isNotNull())
    return j.select(*FILE_KEY, "copies", F.explode(issues).alias("issue")).select(
        "repo", "path", "collected_at", "issue", "copies",
    )


def validate_source_files(files: DataFrame) -> DataFrame:
    """Every problem row of the collected source files, once per issue."""
    return source_file_issues(files)


def quarantine_source_files(files: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean current-tree files and the quarantined rows (with their issues) as Parquet, overwriting.

    Clean files are the current tree's readable files whose size matches
    their text; every row with an issue goes to the quarantine table.
    """
    issues = source_file_issues(files)
    current = latest_snapshot_files(files)
    bad_keys = issues.where(F.col("issue").isin("unreadable", "size_mismatch")).select(*FILE_KEY).distinct()
    clean = current.join(bad_keys, FILE_KEY, "left_anti")
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined = files.join(issues, FILE_KEY, "inner").dropDuplicates(FILE_KEY + ["issue"])
    quarantined.write.mode("overwrite").parquet(quarantine_path)
