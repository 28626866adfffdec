"""Line counts, file selection and complexity per file and per repository.

Every metric here is computed on the current tree of each repository
(``snapshots.current_files``). Per-file values are computed right after the
latest-snapshot filter, before any shuffle, so only small rows cross the
network; repository totals are partial+final hash aggregates on ``repo``, which
keeps a repository that holds a large share of all files from stalling a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repolens.functions.manifest import manifest_valid, parse_manifest, section_size
from repolens.functions.text import (
    code_lines,
    has_suffix,
    is_complexity_file,
    is_loc_file,
    is_manifest,
    physical_lines,
    COMPLEXITY_SUFFIXES,
)
from repolens.operators.complexity import FUNCTION_KEY, scan_functions, with_complexity
from repolens.operators.snapshots import FILE_KEY, current_files, latest_snapshots


def _readable_col():
    return F.col("content").isNotNull()


def _path_col():
    return F.col("path")


def _count(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def filter_source_files(files: DataFrame) -> DataFrame:
    """Per repository: files eligible for line counting and for complexity, and unreadable files."""
    per_file = current_files(files, lambda d: d.select(
        *FILE_KEY,
        (_readable_col() & is_loc_file(_path_col())).alias("loc_ok"),
        (_readable_col() & is_complexity_file(_path_col(), F.col("size_bytes"))).alias("cx_ok"),
        (~_readable_col()).alias("unreadable"),
    ))
    return per_file.groupBy("repo").agg(
        _count(F.col("loc_ok")).alias("loc_files"),
        _count(F.col("cx_ok")).alias("complexity_files"),
        _count(F.col("unreadable")).alias("unreadable_files"),
    )


def _loc_rows(files: DataFrame) -> DataFrame:
    js = _readable_col() & is_loc_file(_path_col())
    return current_files(files, lambda d: d.select(
        *FILE_KEY,
        js.alias("is_js"),
        F.when(js, code_lines(F.col("content"))).alias("code_lines"),
        F.when(js, physical_lines(F.col("content"))).alias("physical_lines"),
    ))


def code_loc(files: DataFrame) -> DataFrame:
    """Per repository: code lines over readable .js files of the current tree, and file count."""
    return _loc_rows(files).groupBy("repo").agg(
        F.coalesce(F.sum("code_lines"), F.lit(0)).cast("long").alias("lines_of_code"),
        _count(F.col("is_js")).alias("files"),
    )


def physical_loc(files: DataFrame) -> DataFrame:
    """Per repository: physical lines over readable .js files of the current tree."""
    return _loc_rows(files).groupBy("repo").agg(
        F.coalesce(F.sum("physical_lines"), F.lit(0)).cast("long").alias("physical_lines"),
    )


def function_complexity(files: DataFrame) -> DataFrame:
    """One row per function of eligible current files: repo, path, line, ccn."""
    funcs = current_files(
        files,
        _complexity_input,
        key=["repo", "path", "collected_at", "line", "column"],
        python_stage=lambda d: scan_functions(d, filtered=True),
    )
    return funcs.select("repo", "path", "line", "ccn")


def _complexity_input(d: DataFrame) -> DataFrame:
    eligible = _readable_col() & is_complexity_file(_path_col(), F.col("size_bytes"))
    return d.where(eligible).select(*FILE_KEY, "content")


def avg_complexity(files: DataFrame) -> DataFrame:
    """Per repository: function count and mean complexity over all its functions (0.0 when none)."""
    rows = current_files(files, lambda d: d.select(
        *FILE_KEY,
        F.when(_readable_col() & is_complexity_file(_path_col(), F.col("size_bytes")), F.col("content")).alias("scan_text"),
    ), python_stage=with_complexity)
    return rows.groupBy("repo").agg(
        F.coalesce(F.sum("functions"), F.lit(0)).cast("long").alias("functions"),
        F.coalesce(F.sum("complexity_sum"), F.lit(0)).cast("long").alias("_ccn"),
    ).select(
        "repo", "functions",
        F.when(F.col("functions") > 0, F.col("_ccn") / F.col("functions")).otherwise(F.lit(0.0)).alias("avg_complexity"),
    )


def measure_files(files: DataFrame) -> DataFrame:
    """All per-file measurements of the current trees in one pass.

    Columns: repo, path, collected_at, size_bytes, readable, is_js,
    code_lines, physical_lines, manifest, valid_manifest, dependencies,
    dev_dependencies, functions, complexity_sum. Metric columns are null
    where they do not apply.
    """
    return current_files(files, _content_for_metrics,
                         python_stage=lambda d: with_complexity(measure_native(d)))


def _content_for_metrics(d: DataFrame) -> DataFrame:
    """Narrow rows before the spreading shuffle: text only for files some metric reads."""
    needed = has_suffix(_path_col(), COMPLEXITY_SUFFIXES) | is_manifest(_path_col())
    return d.select(*FILE_KEY, "size_bytes", _readable_col().alias("readable"),
                    F.when(needed, F.col("content")).alias("content"))


def _measure(d: DataFrame, extra_key: tuple[str, ...] = ()) -> DataFrame:
    """Per-file measurements of ``d`` (see ``measure_files``); keeps FILE_KEY and ``extra_key``."""
    return with_complexity(measure_native(d, extra_key))


def measure_native(d: DataFrame, extra_key: tuple[str, ...] = ()) -> DataFrame:
    """The built-in-expression part of ``_measure``; ``scan_text`` carries the text to scan.

    A ``readable`` column, when present, says which rows had text (the text
    itself may have been dropped because no metric reads it).
    """
    content = F.col("content")
    readable = F.col("readable") if "readable" in d.columns else _readable_col()
    js = readable & is_loc_file(_path_col())
    manifest = is_manifest(_path_col())
    parsed = parse_manifest(F.when(manifest, content))
    valid = manifest_valid(content, parsed)
    rows = d.select(
        *FILE_KEY,
        *extra_key,
        "size_bytes",
        readable.alias("readable"),
        js.alias("is_js"),
        F.when(js, code_lines(content)).alias("code_lines"),
        F.when(js, physical_lines(content)).alias("physical_lines"),
        manifest.alias("manifest"),
        F.when(manifest, valid).alias("valid_manifest"),
        F.when(manifest & valid, section_size(parsed.getField("dependencies"))).alias("dependencies"),
        F.when(manifest & valid, section_size(parsed.getField("devDependencies"))).alias("dev_dependencies"),
        F.when(readable & is_complexity_file(_path_col(), F.col("size_bytes")), content).alias("scan_text"),
    )
    return rows


def repo_code_metrics(measured: DataFrame) -> DataFrame:
    """Repository totals from ``measure_files``: one row per repository."""
    return measured.groupBy("repo").agg(
        F.coalesce(F.sum("code_lines"), F.lit(0)).cast("long").alias("lines_of_code"),
        F.coalesce(F.sum("physical_lines"), F.lit(0)).cast("long").alias("physical_lines"),
        F.coalesce(F.sum("functions"), F.lit(0)).cast("long").alias("functions"),
        F.coalesce(F.sum("complexity_sum"), F.lit(0)).cast("long").alias("complexity_sum"),
        F.coalesce(F.sum("dependencies"), F.lit(0)).cast("long").alias("dependencies"),
        F.coalesce(F.sum("dev_dependencies"), F.lit(0)).cast("long").alias("dev_dependencies"),
        _count(F.col("valid_manifest")).alias("manifests"),
        _count(F.col("is_js")).alias("loc_files"),
    ).withColumn(
        "avg_complexity",
        F.when(F.col("functions") > 0, F.col("complexity_sum") / F.col("functions")).otherwise(F.lit(0.0)),
    )


def file_metrics(files: DataFrame) -> DataFrame:
    """Per readable .js/.jsx/.ts/.tsx current file: code and physical lines, functions, complexity sum."""
    eligible = _readable_col() & has_suffix(_path_col(), COMPLEXITY_SUFFIXES)

    def per_file(d: DataFrame) -> DataFrame:
        d = d.where(eligible)
        return d.select(
            "repo", "path", "collected_at", "size_bytes",
            code_lines(F.col("content")).alias("code_lines"),
            physical_lines(F.col("content")).alias("physical_lines"),
            F.when(is_complexity_file(_path_col(), F.col("size_bytes")), F.col("content")).alias("scan_text"),
        )

    return current_files(files, per_file, python_stage=with_complexity).select(
        "repo", "path", "size_bytes", "code_lines", "physical_lines", "functions", "complexity_sum",
    )


def complexity_hotspots(files: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most complex functions of each repository, ranked 1..top.

    A rank filter per repository comes first: Spark plans a partial per-group limit
    (WindowGroupLimit) before the shuffle, so each task sends at most ``top``
    functions per repository and a huge repository never sorts all of its
    functions in one task. Repeated rows have the same dense rank, so they are
    removed from these few functions only.
    """
    rows = scan_functions(_complexity_input(files), filtered=True, top=top).join(latest_snapshots(files), ["repo", "collected_at"])
    by_rank = Window.partitionBy("repo").orderBy(F.col("ccn").desc(), F.col("path").asc(), F.col("line").asc(), F.col("column").asc())
    highest = rows.withColumn("rank", F.dense_rank().over(by_rank)).where(F.col("rank") <= top).drop("rank")
    ranked = highest.dropDuplicates(FUNCTION_KEY).withColumn("rank", F.row_number().over(by_rank))
    return ranked.where(F.col("rank") <= top).select(
        "repo", F.col("rank").cast("int").alias("rank"), "path", "line", "ccn",
    )


def _is_test_path(path) -> F.Column:
    folder_seg = path.rlike(r"(^|/)(test|tests|__tests__)/")
    name = F.substring_index(path, "/", -1)
    return folder_seg | name.endswith(".test.js") | name.endswith(".spec.js")


def test_code_share(files: DataFrame) -> DataFrame:
    """Per repository: code lines in test files, all code lines, and their share."""
    js = _readable_col() & is_loc_file(_path_col())
    rows = current_files(files, lambda d: d.select(
        *FILE_KEY,
        F.when(js, code_lines(F.col("content"))).alias("code_lines"),
        (js & _is_test_path(_path_col())).alias("is_test"),
    ))
    agg = rows.groupBy("repo").agg(
        F.coalesce(F.sum(F.when(F.col("is_test"), F.col("code_lines"))), F.lit(0)).cast("long").alias("test_lines"),
        F.coalesce(F.sum("code_lines"), F.lit(0)).cast("long").alias("total_lines"),
    )
    return agg.withColumn(
        "share", F.when(F.col("total_lines") > 0, F.col("test_lines") / F.col("total_lines")),
    )


def generated_files(files: DataFrame) -> DataFrame:
    """Minified or generated .js files: by name (.min.js) or by very long lines."""
    js = _readable_col() & is_loc_file(_path_col())

    def per_file(d: DataFrame) -> DataFrame:
        d = d.where(js).select(
            *FILE_KEY, "size_bytes",
            physical_lines(F.col("content")).alias("physical_lines"),
            F.length("content").alias("_chars"),
        )
        by_name = _path_col().endswith(".min.js")
        long_lines = (F.col("_chars") >= 1000) & (
            F.col("_chars") / F.greatest(F.lit(1), F.col("physical_lines")) > 300
        )
        return d.where(by_name | long_lines).withColumn(
            "reason", F.when(by_name, F.lit("name")).otherwise(F.lit("long_lines")),
        )

    return current_files(files, per_file).select("repo", "path", "size_bytes", "physical_lines", "reason")


def language_mix(files: DataFrame) -> DataFrame:
    """Per repository and lower-cased file suffix: files, bytes and unreadable files."""
    name = F.substring_index(_path_col(), "/", -1)
    dot = F.locate(".", F.reverse(name))  # 1-based position of the last "." from the end
    has_suffix_ = (dot > 0) & (F.length(name) - dot > 0)
    suffix = F.when(has_suffix_, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    rows = current_files(files, lambda d: d.select(*FILE_KEY, "size_bytes", suffix.alias("suffix"),
                                                   (~_readable_col()).alias("unreadable")))
    return rows.groupBy("repo", "suffix").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
        _count(F.col("unreadable")).alias("unreadable"),
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Contents copied verbatim into two or more repositories, keyed by SHA-256.

    Only the digest and byte size leave the map side; grouping is on the
    64-character digest, with partial aggregation before the shuffle.
    """
    eligible = _readable_col() & has_suffix(_path_col(), COMPLEXITY_SUFFIXES) & (F.length("content") > 0)
    rows = current_files(files, lambda d: d.where(eligible).select(
        *FILE_KEY,
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.octet_length("content").cast("long").alias("size_bytes"),
    ))
    groups = rows.groupBy("sha256").agg(
        F.first("size_bytes").alias("size_bytes"),
        F.count_distinct("repo").alias("repos"),
        F.count_distinct("repo", "path").alias("files"),
    )
    return groups.where(F.col("repos") >= 2)


def approx_loc_percentiles(files: DataFrame) -> DataFrame:
    """Per repository: number of .js files and approximate p50/p90/p99 of code lines per file."""
    js = _readable_col() & is_loc_file(_path_col())
    rows = current_files(files, lambda d: d.where(js).select(*FILE_KEY, code_lines(F.col("content")).alias("code_lines")))
    q = F.percentile_approx("code_lines", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy("repo").agg(F.count(F.lit(1)).alias("files"), q.alias("_q")).select(
        "repo", "files",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# Reference SQL (DuckDB) over the current trees, used by the tests.
_CURRENT_FILES_SQL = """
WITH latest AS (SELECT repo, max(collected_at) AS collected_at FROM source_files GROUP BY repo),
cur AS (SELECT DISTINCT ON (f.repo, f.path, f.collected_at) f.* FROM source_files f JOIN latest USING (repo, collected_at))
"""
FILTER_SOURCE_FILES_SQL = _CURRENT_FILES_SQL + """
SELECT repo,
  count(*) FILTER (WHERE content IS NOT NULL AND suffix(path, '.js'))::BIGINT AS loc_files,
  count(*) FILTER (WHERE content IS NOT NULL AND size_bytes <= 1000000
    AND (suffix(path, '.js') OR suffix(path, '.jsx') OR suffix(path, '.ts') OR suffix(path, '.tsx')))::BIGINT
    AS complexity_files,
  count(*) FILTER (WHERE content IS NULL)::BIGINT AS unreadable_files
FROM cur GROUP BY repo
"""
PHYSICAL_LOC_SQL = _CURRENT_FILES_SQL + """
SELECT repo, coalesce(sum(CASE WHEN content IS NOT NULL AND suffix(path, '.js') THEN
    length(regexp_replace(content, '\\r\\n|\\r|\\n', 'x', 'g')) - length(regexp_replace(content, '\\r\\n|\\r|\\n', '', 'g'))
    + CASE WHEN content <> '' AND NOT (suffix(content, chr(10)) OR suffix(content, chr(13))) THEN 1 ELSE 0 END
  END), 0)::BIGINT AS physical_lines
FROM cur GROUP BY repo
"""
LANGUAGE_MIX_SQL = _CURRENT_FILES_SQL + """
, named AS (SELECT *, regexp_extract(path, '[^/]*$') AS name FROM cur)
SELECT repo,
  CASE WHEN regexp_matches(name, '.\\.') OR regexp_matches(name, '^[^.].*\\.')
       THEN lower(regexp_extract(name, '\\.([^.]*)$', 1)) ELSE '' END AS suffix,
  count(*)::BIGINT AS files, coalesce(sum(size_bytes), 0)::BIGINT AS bytes,
  count(*) FILTER (WHERE content IS NULL)::BIGINT AS unreadable
FROM named GROUP BY ALL
"""
