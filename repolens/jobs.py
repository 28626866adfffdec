"""Ready-to-run jobs: each reads the input tables from a folder and returns a DataFrame.

Every function takes ``(spark, base)`` where ``base`` is the folder holding
the ``<table>.parquet`` datasets, and returns a lazy DataFrame over the whole
tables. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.operators import advisories as adv
from repolens.operators import audit
from repolens.operators import code_metrics as cm
from repolens.operators import dependencies as dep
from repolens.operators import dependency_usage as usage
from repolens.operators import graph, installed, models, quality, similarity
from repolens.operators import search
from repolens.operators import snapshots, version_ranges
from repolens.plans import collection, dataset, history, manifest_history, report, typed_tables
from repolens.plans.summary import repo_summary as _repo_summary
from repolens.session import checkpoint_root
from repolens.sources import archives as archive_source
from repolens.sources import results
from repolens.sources import tables as t
from repolens.sources.sinks import write_csv, write_json
from repolens.streaming import tables as keyed


def _out(spark: SparkSession, base: str, name: str) -> str:
    """Output folder of a job for one input folder, below the checkpoint folder."""
    import hashlib

    tag = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{name}/{tag}"


# -- current trees and code metrics -------------------------------------------------

def latest_snapshot_files(spark: SparkSession, base: str) -> DataFrame:
    """The current tree of every repository: latest snapshot, repeats removed."""
    return snapshots.latest_snapshot_files(t.source_files(spark, base))


def validate_source_files(spark: SparkSession, base: str) -> DataFrame:
    """Problem rows of the collected source files, once per issue.

    Also writes the clean current-tree files and the quarantined rows as two tables.
    """
    files = t.source_files(spark, base)
    out = _out(spark, base, "validate_source_files")
    quality.quarantine_source_files(files, f"{out}/clean", f"{out}/quarantine")
    return quality.validate_source_files(files)


def filter_source_files(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: files eligible for line counting and for complexity."""
    return cm.filter_source_files(t.source_files(spark, base))


def code_loc(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: code lines over .js files."""
    return cm.code_loc(t.source_files(spark, base))


def physical_loc(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: physical lines over .js files."""
    return cm.physical_loc(t.source_files(spark, base))


def function_complexity(spark: SparkSession, base: str) -> DataFrame:
    """Every function of .js/.jsx/.ts/.tsx files with its cyclomatic complexity."""
    return cm.function_complexity(t.source_files(spark, base))


def avg_complexity(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: mean complexity over all functions."""
    return cm.avg_complexity(t.source_files(spark, base))


def file_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per current source file: code lines, physical lines, functions, complexity."""
    return cm.file_metrics(t.source_files(spark, base))


def complexity_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """The ten most complex functions of each repository."""
    return cm.complexity_hotspots(t.source_files(spark, base))


def test_code_share(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: share of code lines in test files."""
    return cm.test_code_share(t.source_files(spark, base))


def generated_files(spark: SparkSession, base: str) -> DataFrame:
    """Minified or generated JavaScript files."""
    return cm.generated_files(t.source_files(spark, base))


def language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per repository and suffix: files, bytes and unreadable files."""
    return cm.language_mix(t.source_files(spark, base))


def duplicate_files(spark: SparkSession, base: str) -> DataFrame:
    """Source texts copied verbatim into several repositories."""
    return cm.duplicate_files(t.source_files(spark, base))


def approx_loc_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: approximate percentiles of code lines per .js file."""
    return cm.approx_loc_percentiles(t.source_files(spark, base))


# -- manifests and dependencies -----------------------------------------------------

def find_manifests(spark: SparkSession, base: str) -> DataFrame:
    """Every package.json of the current trees with validity and declared name."""
    return dep.find_manifests(t.source_files(spark, base))


def dependency_count(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: declared runtime dependencies."""
    return dep.dependency_count(t.source_files(spark, base))


def dev_dependency_count(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: declared development dependencies."""
    return dep.dev_dependency_count(t.source_files(spark, base))


def dependency_edges(spark: SparkSession, base: str) -> DataFrame:
    """One row per declared dependency of the current trees."""
    return dep.dependency_edges(t.source_files(spark, base))


def dependency_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per repository and package: whether a manifest declares it and how many files import it."""
    return usage.dependency_usage(t.source_files(spark, base))


def package_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Per package: how many repositories and manifests declare it."""
    return dep.package_popularity(t.source_files(spark, base))


def lookalike_packages(spark: SparkSession, base: str) -> DataFrame:
    """Declared package names that look like a misspelt, more widely used one."""
    return dep.lookalike_packages(dep.package_popularity(t.source_files(spark, base)))


def manifest_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Package names declared in more than one repository."""
    return dep.manifest_name_conflicts(t.source_files(spark, base))


def unpinned_dependencies(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: how dependency versions are specified."""
    return dep.unpinned_dependencies(t.source_files(spark, base))


def workspace_packages(spark: SparkSession, base: str) -> DataFrame:
    """Monorepo workspace packages and their internal edges."""
    return dep.workspace_packages(t.source_files(spark, base))


def approx_package_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per package: approximate distinct repositories declaring it."""
    return dep.approx_package_reach(t.source_files(spark, base))


def heavy_hitter_packages(spark: SparkSession, base: str) -> DataFrame:
    """The 100 packages declared most often."""
    return dep.heavy_hitter_packages(t.source_files(spark, base))


# -- search responses ---------------------------------------------------------------

def parse_repo_search(spark: SparkSession, base: str) -> DataFrame:
    """One descriptor row per search hit."""
    return search.parse_repo_search(t.search_responses(spark, base))


def latest_repos(spark: SparkSession, base: str) -> DataFrame:
    """The repository table: newest descriptor per repository, merged into a persistent table by repo."""
    hits = search.parse_repo_search(t.search_responses(spark, base))
    return keyed.merge_batch(search.repo_partials(hits), search.merge_repos, "all", _out(spark, base, "repos"))


def top_repos(spark: SparkSession, base: str) -> DataFrame:
    """The five most-starred JavaScript repositories."""
    return search.top_repos(search.latest_repos(t.search_responses(spark, base)))


def top_repos_per_language(spark: SparkSession, base: str) -> DataFrame:
    """The ten most-starred repositories of each language."""
    return search.top_repos_per_language(search.latest_repos(t.search_responses(spark, base)))


def star_history_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly star and fork series per repository."""
    return search.star_history_weekly(t.search_responses(spark, base))


def star_growth(spark: SparkSession, base: str) -> DataFrame:
    """Stars gained per repository between first and last sighting."""
    return search.star_growth(t.search_responses(spark, base))


# -- summary, dataset and history ---------------------------------------------------

def repo_summary(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per repository: popularity, code lines, mean complexity, dependencies.

    The rows are also written as CSV with a header and as JSON records.
    """
    checkpoint_root(spark)
    rows = _repo_summary(t.source_files(spark, base), t.search_responses(spark, base)).checkpoint(eager=True)
    out = _out(spark, base, "repo_summary")
    write_csv(rows, f"{out}/summary_csv")
    write_json(rows, f"{out}/summary_json")
    return rows


def snapshot_delta(spark: SparkSession, base: str) -> DataFrame:
    """Metric changes between each repository's previous and latest snapshot."""
    return history.snapshot_delta(t.source_files(spark, base))


def dependency_drift(spark: SparkSession, base: str) -> DataFrame:
    """Dependencies added, removed or re-specified between the two newest snapshots."""
    return history.dependency_drift(t.source_files(spark, base))


def migration_effect(spark: SparkSession, base: str) -> DataFrame:
    """Mean changes in size, complexity and vulnerable packages with and without a dropped dependency."""
    return history.migration_effect(t.source_files(spark, base), t.advisories(spark, base))


def scope_to_path(spark: SparkSession, base: str) -> DataFrame:
    """Current files restricted to each repository's audited folder."""
    return dataset.scope_to_path(t.source_files(spark, base), t.audit_records(spark, base))


def _dataset(spark: SparkSession, base: str) -> DataFrame:
    return dataset.repo_dataset(t.source_files(spark, base), t.search_responses(spark, base),
                                t.advisories(spark, base), t.audit_records(spark, base))


def repo_dataset(spark: SparkSession, base: str) -> DataFrame:
    """The analysis record per (repository, audited folder); also written as JSON records."""
    checkpoint_root(spark)
    rows = _dataset(spark, base).checkpoint(eager=True)
    dataset.write_dataset(rows, f"{_out(spark, base, 'repo_dataset')}/json")
    return rows


def rq1_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Correlations between dependency counts and advisory exposure."""
    exposure = dataset.scoped_exposure(t.source_files(spark, base), t.advisories(spark, base), t.audit_records(spark, base))
    stars = search.latest_repos(t.search_responses(spark, base)).select("repo", "stars")
    return dataset.rq1_exposure(exposure.join(stars, "repo", "left"))


def rq2_size_complexity(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: summed size and complexity figures of its dataset rows."""
    return dataset.rq2_size_complexity(_dataset(spark, base))


def riskiest_repos(spark: SparkSession, base: str) -> DataFrame:
    """The 50 repositories with the most vulnerable declared dependencies."""
    return dataset.riskiest_repos(t.source_files(spark, base), t.search_responses(spark, base),
                                  t.advisories(spark, base))


# -- advisories ---------------------------------------------------------------------

def advisory_match(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: vulnerable declared packages and matched advisory ids."""
    return adv.advisory_match(t.source_files(spark, base), t.advisories(spark, base))


def advisory_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per advisory: exposed repositories and manifests."""
    return adv.advisory_exposure(t.source_files(spark, base), t.advisories(spark, base))


def severity_by_repo(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: matched advisories by severity."""
    return adv.severity_by_repo(t.source_files(spark, base), t.advisories(spark, base))


def advisory_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One clean record per advisory, merged into a persistent table by advisory_id."""
    return keyed.merge_batch(adv.catalog_partials(t.advisories(spark, base)),
                             lambda parts: adv.finish_catalog(adv.merge_catalog(parts)),
                             "all", _out(spark, base, "advisory_catalog"))


# -- manifest snapshots -------------------------------------------------------------

def dependency_license_mix(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each repository's latest manifests declare, copyleft ones flagged."""
    return manifest_history.dependency_license_mix(t.manifest_snapshots(spark, base))


def component_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Packages installed in each repository, with versions, licences and advisories."""
    return manifest_history.component_inventory(t.manifest_snapshots(spark, base), t.advisories(spark, base))


def exposure_history(spark: SparkSession, base: str) -> DataFrame:
    """Packages, known advisories and stars of each repository at each manifest snapshot."""
    return manifest_history.exposure_history(
        t.manifest_snapshots(spark, base), t.advisories(spark, base), t.search_responses(spark, base))


def version_range_audit(spark: SparkSession, base: str) -> DataFrame:
    """Declared version ranges that admit a release with a known advisory."""
    return version_ranges.version_range_audit(t.manifest_snapshots(spark, base), t.advisories(spark, base))


def installed_versions(spark: SparkSession, base: str) -> DataFrame:
    """The version each declared dependency gets from its nearest installed copy."""
    return installed.installed_versions(t.manifest_snapshots(spark, base))


def advisory_fix_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days from each advisory's publication until an affected repository no longer declares the version."""
    return manifest_history.advisory_fix_lag(t.manifest_snapshots(spark, base), t.advisories(spark, base))


# -- audit records ------------------------------------------------------------------

def parse_cves(spark: SparkSession, base: str) -> DataFrame:
    """Audit records with normalised advisory-id lists."""
    return audit.parse_cves(t.audit_records(spark, base))


def cves_exploded(spark: SparkSession, base: str) -> DataFrame:
    """One row per advisory id per audit record."""
    return audit.cves_exploded(t.audit_records(spark, base))


def vuln_by_repo(spark: SparkSession, base: str) -> DataFrame:
    """Audit records as counts and vulnerable share, most vulnerable first."""
    return audit.vuln_by_repo(t.audit_records(spark, base))


def top_vulnerable(spark: SparkSession, base: str) -> DataFrame:
    """The 50 audit records with the most vulnerable dependencies."""
    return audit.top_vulnerable(t.audit_records(spark, base))


def validate_audit_records(spark: SparkSession, base: str) -> DataFrame:
    """Problems found in audit records; also writes the clean records and the problem rows as two tables."""
    records = t.audit_records(spark, base)
    out = _out(spark, base, "validate_audit_records")
    audit.quarantine_audit_records(records, f"{out}/clean", f"{out}/quarantine")
    return audit.validate_audit_records(records)


def cve_id_quality(spark: SparkSession, base: str) -> DataFrame:
    """Advisory ids of audit records classified as CVE, GHSA or malformed."""
    return audit.cve_id_quality(t.audit_records(spark, base))


# -- earlier result files -----------------------------------------------------------

def scan_csv_tolerant(spark: SparkSession, base: str) -> DataFrame:
    """Cells of every CSV result file in long form."""
    return results.scan_csv_tolerant(t.result_files(spark, base)).drop("_position")


def scan_json_records(spark: SparkSession, base: str) -> DataFrame:
    """Fields of every JSON result file's records in long form."""
    return results.scan_json_records(t.result_files(spark, base)).drop("_position")


def _parsed_results(spark: SparkSession, base: str) -> results.ParsedResults:
    return results.ParsedResults(t.result_files(spark, base))


def load_result_tables(spark: SparkSession, base: str) -> DataFrame:
    """Catalog of the loadable tables of each results folder."""
    return results.load_result_tables(_parsed_results(spark, base)).drop("modified_at", "format")


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Numeric profile of every column of every loaded result table."""
    return report.coerce_numeric(_parsed_results(spark, base))


def resolve_columns(spark: SparkSession, base: str) -> DataFrame:
    """Column roles of every audit-like result table."""
    return report.resolve_columns(_parsed_results(spark, base))


def vulnerability_report(spark: SparkSession, base: str) -> DataFrame:
    """Derived vulnerability tables of each results folder, with their sources and sizes."""
    return report.vulnerability_report(_parsed_results(spark, base))


def _publish(spark: SparkSession, base: str, name: str) -> tuple[DataFrame, DataFrame]:
    return typed_tables.publish_tables(_parsed_results(spark, base), _out(spark, base, name))


def publish_report(spark: SparkSession, base: str) -> DataFrame:
    """Publish every loaded and derived result table; returns the manifest."""
    return _publish(spark, base, "published_report")[0]


def typed_report_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publish every result table with its own typed columns; returns the data dictionary."""
    return _publish(spark, base, "typed_report")[1]


def build_results_report(spark: SparkSession, base: str) -> DataFrame:
    """Whole report job: load, clean, derive and publish with typed columns; returns each table with its columns."""
    return typed_tables.tables_with_columns(*_publish(spark, base, "results_report"))


def result_summary_history(spark: SparkSession, base: str) -> DataFrame:
    """Summary records of every earlier results folder as one typed table."""
    return report.result_summary_history(_parsed_results(spark, base))


# -- archives and collection --------------------------------------------------------

def expand_archives(spark: SparkSession, base: str) -> DataFrame:
    """One row per member file of every stored archive."""
    return archive_source.expand_archives(t.archives(spark, base))


def archive_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Code and dependency metrics of every downloaded archive."""
    return collection.archive_metrics(t.archives(spark, base))


def collect_repo_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The collection job: top five JavaScript repositories measured from their archives.

    The rows are also written as CSV and JSON below the checkpoint folder.
    """
    checkpoint_root(spark)
    rows = collection.collect_repo_metrics(t.search_responses(spark, base), t.archives(spark, base))
    out = _out(spark, base, "collect_repo_metrics")
    rows = rows.checkpoint(eager=True)
    collection.write_collection(rows, f"{out}/summary_csv", f"{out}/summary_json")
    return rows


def collection_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Which repositories are searched, downloaded and collected."""
    return collection.collection_gaps(t.search_responses(spark, base), t.archives(spark, base),
                                      t.source_files(spark, base))


# -- package graph and models -------------------------------------------------------

def dependency_closure(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: size and depth of its dependency tree through the package graph."""
    return graph.dependency_closure(t.source_files(spark, base))


def transitive_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per repository: exposure to advisories through dependencies of dependencies."""
    return graph.transitive_exposure(t.source_files(spark, base), t.advisories(spark, base))


def compromise_impact(spark: SparkSession, base: str) -> DataFrame:
    """Per package, the repositories that a hijacked release would reach."""
    return graph.compromise_impact(t.source_files(spark, base))


def package_rank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of packages in the dependency graph."""
    return graph.package_rank(t.source_files(spark, base))


def vuln_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Regularised logistic model of audit findings from dependency counts."""
    return models.vuln_risk_model(t.audit_records(spark, base))


def complexity_size_regression(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares fit of mean complexity against code size and dependencies."""
    return models.complexity_size_regression(cm.repo_code_metrics(cm.measure_files(t.source_files(spark, base))))


def near_duplicate_files(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of nearly identical source files in different repositories."""
    return similarity.near_duplicate_files(t.source_files(spark, base))
