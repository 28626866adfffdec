"""Package manifests of the current trees and the dependencies they declare.

Manifests are parsed once with Spark's JSON reader in strict mode; all
counting is done with built-in expressions and hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.manifest import (
    manifest_name,
    manifest_valid,
    parse_manifest,
    section_entries,
    section_size,
)
from repolens.functions.text import is_manifest
from repolens.operators.snapshots import FILE_KEY, current_files, snapshot_files


def _manifest_rows(d: DataFrame) -> DataFrame:
    """Manifest files of ``d`` with validity, name and raw sections."""
    d = d.where(is_manifest(F.col("path")))
    parsed = parse_manifest(F.col("content"))
    valid = manifest_valid(F.col("content"), parsed)
    return d.select(
        *FILE_KEY,
        valid.alias("valid"),
        manifest_name(parsed, valid).alias("name"),
        F.when(valid, parsed.getField("dependencies")).alias("deps_json"),
        F.when(valid, parsed.getField("devDependencies")).alias("dev_json"),
    )


def manifests(files: DataFrame) -> DataFrame:
    """Every package.json of the current trees: key, valid, name, raw sections."""
    return current_files(files, _manifest_rows)


def find_manifests(files: DataFrame) -> DataFrame:
    """Every package.json of the current trees with validity, declared name and depth."""
    return manifests(files).select(
        "repo", "path", "valid", "name",
        (F.length("path") - F.length(F.regexp_replace("path", "/", ""))).cast("int").alias("depth"),
    )


def _counts(d: DataFrame) -> DataFrame:
    return _manifest_rows(d).select(
        *FILE_KEY, "valid",
        section_size(F.col("deps_json")).alias("dependencies"),
        section_size(F.col("dev_json")).alias("dev_dependencies"),
    )


def _repo_counts(files: DataFrame) -> DataFrame:
    """Per repository with a current tree: summed section sizes and valid manifests."""
    def per_file(d: DataFrame) -> DataFrame:
        m = is_manifest(F.col("path"))
        parsed = parse_manifest(F.when(m, F.col("content")))
        valid = m & manifest_valid(F.col("content"), parsed)
        return d.select(
            *FILE_KEY,
            valid.alias("valid"),
            F.when(valid, section_size(parsed.getField("dependencies"))).alias("dependencies"),
            F.when(valid, section_size(parsed.getField("devDependencies"))).alias("dev_dependencies"),
        )

    return current_files(files, per_file).groupBy("repo").agg(
        F.coalesce(F.sum("dependencies"), F.lit(0)).cast("long").alias("dependencies"),
        F.coalesce(F.sum("dev_dependencies"), F.lit(0)).cast("long").alias("dev_dependencies"),
        F.sum(F.when(F.col("valid"), 1).otherwise(0)).cast("long").alias("manifests"),
    )


def dependency_count(files: DataFrame) -> DataFrame:
    """Per repository: runtime dependencies summed over its manifests, and valid manifests."""
    return _repo_counts(files).select("repo", "dependencies", "manifests")


def dev_dependency_count(files: DataFrame) -> DataFrame:
    """Per repository: development dependencies summed over its manifests."""
    return _repo_counts(files).select("repo", "dev_dependencies")


def edges_of_manifests(m: DataFrame) -> DataFrame:
    """One row per declared dependency of valid manifests: section, package, spec."""
    valid = m.where(F.col("valid"))
    per_section = valid.select(
        *[c for c in m.columns if c not in ("deps_json", "dev_json")],
        F.array(
            F.struct(F.lit("dependencies").alias("section"), section_entries(F.col("deps_json")).alias("entries")),
            F.struct(F.lit("devDependencies").alias("section"), section_entries(F.col("dev_json")).alias("entries")),
        ).alias("_sections"),
    )
    sections = per_section.select(*[c for c in per_section.columns if c != "_sections"],
                                  F.explode("_sections").alias("_s"))
    entries = sections.select(*[c for c in sections.columns if c != "_s"],
                              F.col("_s.section").alias("section"), F.explode("_s.entries").alias("_e"))
    return entries.select(*[c for c in entries.columns if c != "_e"],
                          F.col("_e.package").alias("package"), F.col("_e.spec").alias("spec"))


def dependency_edges(files: DataFrame) -> DataFrame:
    """Declared dependencies of the current trees: repo, path, section, package, spec."""
    return edges_of_manifests(manifests(files)).select("repo", "path", "section", "package", "spec")


def snapshot_edges(files: DataFrame) -> DataFrame:
    """Declared dependencies of every snapshot (not only the latest), with collected_at."""
    return edges_of_manifests(_manifest_rows(snapshot_files(files))).select(
        "repo", "collected_at", "path", "section", "package", "spec",
    )


def package_popularity(files: DataFrame) -> DataFrame:
    """Per package: repositories, runtime and dev repositories, manifests and distinct specs."""
    e = dependency_edges(files)
    return e.groupBy("package").agg(
        F.count_distinct("repo").alias("repos"),
        F.count_distinct(F.when(F.col("section") == "dependencies", F.col("repo"))).alias("runtime_repos"),
        F.count_distinct(F.when(F.col("section") == "devDependencies", F.col("repo"))).alias("dev_repos"),
        F.count_distinct("repo", "path").alias("manifests"),
        F.count_distinct("spec").alias("specs"),
    )


def _no_node_modules(path) -> F.Column:
    return ~path.rlike(r"(^|/)node_modules(/|$)")


def manifest_name_conflicts(files: DataFrame) -> DataFrame:
    """Package names declared by manifests in two or more repositories (node_modules excluded)."""
    m = find_manifests(files).where(F.col("valid") & F.col("name").isNotNull() & _no_node_modules(F.col("path")))
    g = m.groupBy("name").agg(
        F.count_distinct("repo").alias("repos"),
        F.count_distinct("repo", "path").alias("manifests"),
        F.min("repo").alias("first_repo"),
    )
    return g.where(F.col("repos") >= 2)


def spec_kind(spec) -> F.Column:
    """How a version is specified: exact, caret, tilde, workspace, file, git, any, missing or range."""
    s = F.regexp_replace(spec, r"(?U)^\s+|\s+$", "")
    return (
        F.when(spec.isNull(), F.lit("missing"))
        .when(s.rlike(r"^[=v]?\d+\.\d+\.\d+$"), F.lit("exact"))
        .when(s.rlike(r"^\^\d+\.\d+\.\d+$"), F.lit("caret"))
        .when(s.rlike(r"^~\d+\.\d+\.\d+$"), F.lit("tilde"))
        .when(s.startswith("workspace:"), F.lit("workspace"))
        .when(s.startswith("file:"), F.lit("file"))
        .when(s.startswith("git+"), F.lit("git"))
        .when(s.isin("*", "", "latest"), F.lit("any"))
        .otherwise(F.lit("range"))
    )


def unpinned_dependencies(files: DataFrame) -> DataFrame:
    """Per repository and version-spec kind: number of declared dependencies."""
    e = dependency_edges(files)
    return e.groupBy("repo", spec_kind(F.col("spec")).alias("kind")).agg(F.count(F.lit(1)).alias("edges"))


def workspace_packages(files: DataFrame) -> DataFrame:
    """Monorepos: workspace packages under packages/<x>/ and the internal edges between them."""
    m = manifests(files).where(
        F.col("valid") & F.col("name").isNotNull()
        & F.col("path").rlike(r"(^|/)packages/[^/]+/package\.json$")
        & _no_node_modules(F.col("path"))
    )
    names = m.select("repo", F.col("name").alias("package")).distinct()
    e = edges_of_manifests(m)
    internal = e.join(names, ["repo", "package"], "left_semi").where(F.col("package") != F.col("name"))
    internal_stats = internal.groupBy("repo").agg(
        F.count_distinct("name", "package").alias("internal_edges"),
        F.count_distinct(F.when(F.col("spec").startswith("workspace:"), F.struct("name", "package"))).alias("workspace_specs"),
    )
    ws = names.groupBy("repo").agg(F.count(F.lit(1)).alias("workspace_packages"))
    return ws.join(internal_stats, "repo", "left").select(
        "repo", "workspace_packages",
        F.coalesce("internal_edges", F.lit(0)).cast("long").alias("internal_edges"),
        F.coalesce("workspace_specs", F.lit(0)).cast("long").alias("workspace_specs"),
    )


def approx_package_reach(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per package: approximate distinct repositories (HyperLogLog++) and exact edge count."""
    e = dependency_edges(files)
    return e.groupBy("package").agg(
        F.approx_count_distinct("repo", rsd).alias("approx_repos"),
        F.count(F.lit(1)).alias("exact_manifests"),
    )


def heavy_hitter_packages(files: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` packages declared most often, by number of edges.

    A single hash aggregate with map-side combine counts edges per package;
    only the top rows are taken (TakeOrderedAndProject, no global sort).
    """
    e = dependency_edges(files)
    counts = e.groupBy("package").agg(F.count(F.lit(1)).alias("approx_edges"))
    return counts.orderBy(F.col("approx_edges").desc(), F.col("package").asc()).limit(top)


def lookalike_packages(popularity: DataFrame) -> DataFrame:
    """Package names one typing error away from a more widely used one.

    ``popularity`` holds package and repos. An error is a character inserted, deleted or replaced, or two
    neighbours swapped. Two such names are equal after deleting at most one character of each, so
    names are joined on those shortened forms and then compared in full.
    """
    forms = F.transform(F.sequence(F.lit(0), F.char_length("package")), lambda i: F.concat(
        F.substring("package", F.lit(1), F.greatest(i - 1, F.lit(0))),
        F.when(i == 0, F.col("package")).otherwise(F.substring("package", i + 1, F.char_length("package")))))
    names = popularity.select("package", "repos", F.explode(F.array_distinct(forms)).alias("form"))
    wider = names.select(F.col("package").alias("resembles"), F.col("repos").alias("resembles_repos"), "form")
    pairs = names.join(wider, "form").where(F.col("repos") < F.col("resembles_repos")).drop("form").distinct()
    length = F.char_length("package")
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1))), lambda i: F.concat(
        F.substring("package", F.lit(1), i - 1), F.substring("package", i + 1, F.lit(1)),
        F.substring("package", i, F.lit(1)), F.substring("package", i + 2, length)) == F.col("resembles"))
    return pairs.where((F.levenshtein("package", "resembles") == 1) | swapped).select(
        "package", "resembles", "repos", "resembles_repos")
