"""Jobs that also write their results: files written, persistent tables upserted idempotently."""

import glob
import os

from repolens import jobs


def _out(spark, base, name):
    import hashlib
    tag = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), name, tag)


def test_repo_summary_writes_csv_and_json(spark, small):
    rows = sorted(tuple(r) for r in jobs.repo_summary(spark, small).collect())
    out = _out(spark, small, "repo_summary")
    from_json = spark.read.schema(jobs.repo_summary(spark, small).schema).json(f"{out}/summary_json")
    assert sorted(tuple(r) for r in from_json.collect()) == rows
    csv = spark.read.option("header", True).csv(f"{out}/summary_csv")
    assert csv.columns == ["repo", "stars", "forks", "size_kb", "lines_of_code", "avg_complexity", "dependencies"]
    assert csv.count() == len(rows)


def test_quarantine_tables_are_written(spark, small):
    issues = jobs.validate_source_files(spark, small).count()
    out = _out(spark, small, "validate_source_files")
    assert spark.read.parquet(f"{out}/quarantine").count() >= 1 if issues else True
    clean = spark.read.parquet(f"{out}/clean")
    assert clean.where("content is null").count() == 0
    problems = jobs.validate_audit_records(spark, small).count()
    out = _out(spark, small, "validate_audit_records")
    assert spark.read.parquet(f"{out}/quarantine").count() == problems
    assert glob.glob(f"{out}/clean/*.parquet")
