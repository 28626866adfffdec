"""The version that each declared dependency really gets: its nearest installed copy.

A module loader looks for ``node_modules/PACKAGE`` in the folder of the file that asks, then in every folder
above. So each dependency is matched with the copies at all these places by their paths, and the deepest one wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.manifest import STRICT_JSON, manifest_valid, parse_manifest
from repolens.operators.dependencies import _manifest_rows, edges_of_manifests
from repolens.operators.snapshots import current_files

EDGE = ["repo", "path", "section", "package", "spec"]


def _installed_copies(manifests: DataFrame) -> DataFrame:
    """repo, installed_path and version of every manifest of an installed package; the version is null unless it is a valid text."""
    def per_file(d: DataFrame) -> DataFrame:
        content = F.col("content")
        version = F.from_json(content, "version variant", STRICT_JSON).getField("version")
        text = F.when(F.schema_of_variant(version) == "STRING", F.variant_get(version, "$", "string"))
        return d.where(F.col("path").rlike("(^|/)node_modules/.*package[.]json$")).select(
            "repo", "path", "collected_at", F.when(manifest_valid(content, parse_manifest(content)), text).alias("version"))

    return current_files(manifests, per_file).select("repo", F.col("path").alias("installed_path"), "version")


def installed_versions(manifests: DataFrame) -> DataFrame:
    """One row per dependency that the latest manifests declare, with its installed copy and that copy's version.

    Manifests of installed packages count with their runtime dependencies only. Without a copy, ``installed_path`` and
    ``version`` are null; an unreadable copy has no version but still hides those further up.
    """
    edges = edges_of_manifests(current_files(manifests, _manifest_rows)).select(*EDGE).where(
        (F.col("section") == "dependencies") | ~F.col("path").rlike("(^|/)node_modules/"))
    parts = F.split("path", "/")
    folders = F.filter(F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda depth: F.slice(parts, 1, depth)),
                       lambda folder: F.coalesce(F.try_element_at(folder, F.lit(-1)) != "node_modules", F.lit(True)))
    places = edges.select(*EDGE, F.explode(folders).alias("folder")).select(*EDGE, F.size("folder").alias("depth"), F.array_join(
        F.concat("folder", F.array(F.lit("node_modules"), F.col("package"), F.lit("package.json"))), "/").alias("installed_path"))
    copies = _installed_copies(manifests).withColumn("copy", F.struct("installed_path", "version"))
    found = places.join(copies.select("repo", "installed_path", "copy"), ["repo", "installed_path"], "left")
    nearest = found.groupBy(*EDGE).agg(F.max_by("copy", F.when(F.col("copy").isNotNull(), F.col("depth"))).alias("copy"))
    return nearest.select(*EDGE, "copy.installed_path", "copy.version")
