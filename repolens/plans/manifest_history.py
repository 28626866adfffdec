"""Package manifests followed through time: licences, exposure to advisories and how long fixes take.

Manifests are collected more often than source files. A snapshot is all rows of
one (repo, collected_at). Manifest text is parsed where it is read; only declared
packages and licences are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.audit import utrim
from repolens.functions.manifest import STRICT_JSON, manifest_name, manifest_valid, parse_manifest
from repolens.operators.advisories import match_edges
from repolens.operators.dependencies import _manifest_rows, edges_of_manifests
from repolens.operators.search import _newest_key, parse_repo_search

#: A part of a licence expression that starts so, in any case, names a copyleft licence.
COPYLEFT = ("GPL", "LGPL", "AGPL", "MPL", "EPL", "EUPL", "CDDL")
VENDORED = "(^|/)node_modules/"
MICROS_PER_DAY = 86_400_000_000.0


def declared_license(content: Column) -> Column:
    """The licence text of a manifest: a string, or the string ``type`` of an object; null when blank."""
    license_ = F.from_json(content, "license variant", {**STRICT_JSON, "mode": "PERMISSIVE"}).getField("license")
    kind = F.try_variant_get(license_, "$.type", "variant")
    text = F.when(F.schema_of_variant(license_) == "STRING", F.variant_get(license_, "$", "string")).when(
        F.schema_of_variant(kind) == "STRING", F.variant_get(kind, "$", "string"))
    return F.nullif(utrim(text), F.lit(""))


def dependency_license_mix(manifests: DataFrame) -> DataFrame:
    """Per repository and licence of its latest manifests: how many declare it, and which vendored packages do.

    Manifests without a licence are one group with a null licence. Vendored manifests lie below a
    ``node_modules`` folder. Invalid manifests are left out; repeated rows count once.
    """
    parsed = parse_manifest(F.col("content"))
    valid = manifest_valid(F.col("content"), parsed)
    declared = manifests.where(valid).select(
        "repo", "collected_at", "path", F.sha2("content", 256).alias("digest"),
        declared_license(F.col("content")).alias("license"), manifest_name(parsed, valid).alias("name"),
        F.col("path").rlike(VENDORED).alias("vendored"),
    )
    latest = manifests.groupBy("repo").agg(F.max("collected_at").alias("collected_at"))
    rows = declared.join(latest, ["repo", "collected_at"], "left_semi").dropDuplicates(["repo", "path", "digest"])
    return rows.groupBy("repo", "license").agg(
        F.count("*").alias("manifests"),
        F.count(F.when(F.col("vendored"), 1)).alias("vendored"),
        F.array_sort(F.collect_set(F.when(F.col("vendored"), F.col("name")))).alias("vendored_packages"),
    ).withColumn("copyleft", F.col("license").rlike(f"(?i)(^|[^A-Za-z0-9])({'|'.join(COPYLEFT)})"))


def component_inventory(manifests: DataFrame, advisories: DataFrame) -> DataFrame:
    """Every package installed in a repository's latest manifests: version, copies, licences and known advisories.

    Installed packages are the valid manifests with a name below a ``node_modules`` folder. A package without a
    version meets only advisories for every version.
    """
    parsed = parse_manifest(F.col("content"))
    valid = manifest_valid(F.col("content"), parsed)
    version = F.from_json("content", "version variant", STRICT_JSON).getField("version")
    installed = manifests.where(F.col("path").rlike(VENDORED) & valid).select(
        "repo", "collected_at", "path", manifest_name(parsed, valid).alias("package"),
        F.when(F.schema_of_variant(version) == "STRING", F.variant_get(version, "$", "string")).alias("version"),
        declared_license(F.col("content")).alias("license"),
    ).where(F.col("package").isNotNull())
    latest = manifests.groupBy("repo").agg(F.max("collected_at").alias("collected_at"))
    components = installed.join(latest, ["repo", "collected_at"], "left_semi").groupBy("repo", "package", "version").agg(
        F.count_distinct("path").alias("copies"), F.array_sort(F.collect_set("license")).alias("licenses"))
    known = advisories.groupBy("package").agg(F.collect_set(F.struct("advisory_id", "version")).alias("known"))
    meets = F.filter("known", lambda a: a["version"].isNull() | F.coalesce(a["version"] == F.col("version"), F.lit(False)))
    ids = F.array_sort(F.array_distinct(F.transform(meets, lambda a: a["advisory_id"])))
    return components.join(known, "package", "left").select(
        "repo", "package", "version", "copies", "licenses",
        F.coalesce(ids, F.array().cast("array<string>")).alias("advisories"))


def _snapshot_edges(manifests: DataFrame) -> DataFrame:
    """Distinct (repo, collected_at, package, spec) that the manifests of each snapshot declare."""
    return edges_of_manifests(_manifest_rows(manifests)).select("repo", "collected_at", "package", "spec").distinct()


def _matches(edges: DataFrame, advisories: DataFrame) -> DataFrame:
    """Edges with every advisory that names them; published_at is the earliest of the advisory's rows."""
    first = F.min("published_at").over(Window.partitionBy("advisory_id"))
    return match_edges(edges, advisories.withColumn("published_at", first)).select(
        "repo", "collected_at", "package", "advisory_id", "published_at")


def exposure_history(manifests: DataFrame, advisories: DataFrame, responses: DataFrame) -> DataFrame:
    """Per snapshot: declared packages, those with an advisory known at that time, and the stars of that time.

    Advisories and search hits dated after a snapshot never change its row.
    """
    key = ["repo", "collected_at"]
    edges = _snapshot_edges(manifests)
    packages = edges.groupBy(key).agg(F.count_distinct("package").alias("packages"))
    known = _matches(edges, advisories).where(F.col("published_at") <= F.col("collected_at")).groupBy(key).agg(
        F.count_distinct("package").alias("vulnerable_deps"), F.count_distinct("advisory_id").alias("advisories"))
    # snapshots and hits in order of time: each snapshot takes the last hit before it
    hits = parse_repo_search(responses).groupBy("repo", "fetched_at").agg(
        F.max_by(F.struct("stars"), _newest_key()).alias("hit"))
    events = hits.select("repo", F.col("fetched_at").alias("collected_at"), "hit", F.lit(False).alias("snapshot")).unionByName(
        manifests.select(*key).distinct().select(*key, F.lit(None).cast("struct<stars:bigint>").alias("hit"),
                                                 F.lit(True).alias("snapshot")))
    so_far = Window.partitionBy("repo").orderBy("collected_at", "snapshot").rowsBetween(Window.unboundedPreceding, 0)
    snapshots = events.withColumn("hit", F.last("hit", ignorenulls=True).over(so_far)).where("snapshot")
    return snapshots.join(packages, key, "left").join(known, key, "left").select(
        *key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("packages", "vulnerable_deps", "advisories")],
        F.col("hit.stars").alias("stars"))


def advisory_fix_lag(manifests: DataFrame, advisories: DataFrame) -> DataFrame:
    """Per repository and advisory that ever affected it: days from publication to the first snapshot without it.

    The fix is the first snapshot after the first affected one that no longer declares an affected version.
    The lag is negative when the fix came before the publication and null without a fix.
    """
    snapshots = manifests.select("repo", "collected_at").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("repo").orderBy("collected_at")))
    affected = _matches(_snapshot_edges(manifests), advisories).select(
        "repo", "advisory_id", "published_at", "collected_at").distinct().join(snapshots, ["repo", "collected_at"])
    # without a gap, the snapshot number grows as fast as the place among the affected ones
    place = F.row_number().over(Window.partitionBy("repo", "advisory_id").orderBy("number"))
    spans = affected.withColumn("gap", F.col("number") - place).groupBy("repo", "advisory_id", "published_at", "gap").agg(
        F.min("collected_at").alias("affected_at"), F.max("number").alias("last"))
    lags = spans.groupBy("repo", "advisory_id", "published_at").agg(
        F.min("affected_at").alias("affected_at"), (F.min("last") + 1).alias("number"), F.max("last").alias("last"))
    newest = snapshots.groupBy("repo").agg(F.max("number").alias("newest"))
    fixes = snapshots.withColumnRenamed("collected_at", "fixed_at")
    micros = F.unix_micros("fixed_at") - F.unix_micros("published_at")
    return lags.join(fixes, ["repo", "number"], "left").join(newest, "repo").select(
        "repo", "advisory_id", "published_at", "affected_at", "fixed_at",
        (micros / MICROS_PER_DAY).alias("lag_days"), (F.col("last") == F.col("newest")).alias("still_open"))
