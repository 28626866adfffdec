"""Inputs that once broke a reader: empty first cells, deep nesting, very long lists, copies of archives."""

from __future__ import annotations

import io
import json
import zipfile

from pyspark.sql import functions as F

from repolens.functions.audit import parse_id_list
from repolens.functions.manifest import manifest_valid, parse_manifest, section_size
from repolens.functions.text import code_lines
from repolens.operators.code_metrics import code_loc
from repolens.sources.archives import distinct_archives

FILE = "folder string, name string, content string, modified_at timestamp"


def _one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


def test_long_lists_of_quoted_ids(spark):
    ids = [f"CVE-2024-{i}" for i in range(100_000)]
    quoted = ", ".join(f"'{i}'" for i in ids)
    assert _one(spark, f"[{quoted}]", parse_id_list) == ids
    assert _one(spark, f"[None, {quoted}, None]", parse_id_list) == ids


def test_manifest_is_one_object_with_real_sections(spark):
    def valid(text):
        return _one(spark, text, lambda c: manifest_valid(c, parse_manifest(c)))

    def size(text):
        return _one(spark, text, lambda c: section_size(parse_manifest(c).getField("dependencies")))

    assert valid('{"name": "a"}') and valid(' {"a": [1, {"b": 2}]}\n')
    assert not any(map(valid, ['{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1', '{"a": 1}}']))
    assert size('{"dependencies": "{\\"x\\": \\"1\\"}"}') == 0
    assert (size('{"dependencies": {"x": "1", "y": "2"}}'), size('{"dependencies": ["x"]}'), size("{}")) == (2, 1, 0)


def test_strings_continued_over_a_line(spark):
    assert _one(spark, 'var s = "abc \\\ndef";\n', code_lines) == 1
    assert _one(spark, "var s = 'abc \\\r\n // x \\\r\n def' + f;\n", code_lines) == 2
    assert _one(spark, 'a = "x";\nb = "y";\n', code_lines) == 2


def test_distinct_archives_survive_shuffled_joins(spark, tmp_path):
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    table = str(tmp_path / "archives")
    rows = spark.range(1000).select(F.concat(F.lit("o/r"), F.col("id")).alias("repo"),
                                    F.lit("2024-01-01").cast("timestamp").alias("fetched_at"),
                                    F.lit(empty.getvalue()).alias("content"))
    rows.unionByName(rows.limit(300)).repartition(7).write.parquet(table)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = spark.read.parquet(table)
        assert distinct_archives(stored).count() == 1000
        picked = stored.join(stored.select("repo").distinct(), "repo", "left_semi")
        assert distinct_archives(picked).count() == 1000
        # source text stays where it is read
        plan = code_loc(spark.createDataFrame(
            [("a/b", "x.js", 1, "a", None, None)],
            "repo string, path string, size_bytes long, content string, error string, collected_at timestamp"))
        moved = [line for line in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "content" in line]
        assert all("Exchange" not in line for line in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
