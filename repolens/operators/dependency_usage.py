"""Declared packages that no source file imports, and imported ones that no manifest declares.

Each file is read once, where it is stored: a manifest gives the packages it declares, a source file those it
imports. Only these names are shuffled, so neither text nor a join is needed to compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.manifest import manifest_valid, parse_manifest, section_entries
from repolens.functions.modules import add_imported_modules, package_of
from repolens.functions.text import COMPLEXITY_SUFFIXES, has_suffix, is_manifest
from repolens.operators.snapshots import FILE_KEY, current_files


def _names_in_files(files: DataFrame) -> DataFrame:
    """Key of each manifest and source file outside node_modules with the packages it declares and imports."""
    path, content = F.col("path"), F.col("content")
    manifest = is_manifest(path)
    own = files.where((manifest | has_suffix(path, COMPLEXITY_SUFFIXES)) & ~path.rlike("(^|/)node_modules/"))
    parsed = parse_manifest(F.when(manifest, content))
    entries = F.concat(*[section_entries(parsed.getField(section)) for section in ("dependencies", "devDependencies")])
    read = own.select(*FILE_KEY, F.when(~manifest, content).alias("code"), F.when(
        manifest & manifest_valid(content, parsed), F.array_distinct(F.transform(entries, lambda e: e["package"]))).alias("declared"))
    return add_imported_modules(read, "code", "modules").select(
        *FILE_KEY, "declared", F.array_distinct(F.transform("modules", package_of)).alias("imported"))


def dependency_usage(files: DataFrame) -> DataFrame:
    """One row per repository and package that its current tree declares or imports.

    ``declared`` tells whether a manifest declares it in either section, ``files`` how many files import it.
    Installed copies below node_modules count on neither side; built-in modules count unless they have a scheme.
    """
    def as_rows(names: str, declared: bool) -> F.Column:
        return F.transform(F.coalesce(names, F.array().cast("array<string>")),
                           lambda name: F.struct(name.alias("package"), F.lit(declared).alias("declared")))

    names = current_files(files, _names_in_files).select(
        "repo", F.inline(F.concat(as_rows("declared", True), as_rows("imported", False))))
    return names.where(F.col("package").isNotNull()).groupBy("repo", "package").agg(
        F.max("declared").alias("declared"), F.count(F.when(~F.col("declared"), 1)).alias("files"))
