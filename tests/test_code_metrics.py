"""Repository code metrics against DuckDB SQL and plain-Python restatements."""

from collections import defaultdict

import pytest

import plain_rules as ref
from conftest import assert_same, duck
from repolens.operators import code_metrics as cm
from repolens.operators import dependencies as dep
from repolens.operators import snapshots
from repolens.sources import tables as t

CURRENT = snapshots.LATEST_SNAPSHOT_FILES_SQL


@pytest.fixture(scope="module")
def current(medium):
    return duck(medium, CURRENT)


@pytest.fixture(scope="module")
def files(spark, medium):
    return t.source_files(spark, medium)


def test_latest_snapshot_files(files, medium):
    assert_same(snapshots.latest_snapshot_files(files).collect(), duck(medium, CURRENT))


def test_filter_source_files(files, medium):
    assert_same(cm.filter_source_files(files).collect(), duck(medium, cm.FILTER_SOURCE_FILES_SQL))


def test_physical_loc(files, medium):
    assert_same(cm.physical_loc(files).collect(), duck(medium, cm.PHYSICAL_LOC_SQL))


def test_language_mix(files, medium):
    assert_same(cm.language_mix(files).collect(), duck(medium, cm.LANGUAGE_MIX_SQL))


def test_code_loc_matches_plain_rules(files, current):
    loc, n = defaultdict(int), defaultdict(int)
    for repo, path, size, content, err, at in current:
        loc[repo] += 0
        n[repo] += 0
        if content is not None and path.endswith(".js"):
            loc[repo] += ref.code_lines(content)
            n[repo] += 1
    expected = [(r, loc[r], n[r]) for r in loc]
    assert_same(cm.code_loc(files).collect(), expected)


def test_dependency_counts_match_strict_json(files, current):
    deps, dev, mans = defaultdict(int), defaultdict(int), defaultdict(int)
    for repo, path, size, content, err, at in current:
        deps[repo] += 0
        dev[repo] += 0
        mans[repo] += 0
        if path.split("/")[-1] != "package.json":
            continue
        ok, obj = ref.parse_manifest(content)
        if ok:
            mans[repo] += 1
            deps[repo] += ref.section_size(obj, "dependencies")
            dev[repo] += ref.section_size(obj, "devDependencies")
    assert_same(dep.dependency_count(files).collect(), [(r, deps[r], mans[r]) for r in deps])
    assert_same(dep.dev_dependency_count(files).collect(), [(r, dev[r]) for r in dev])


def test_find_manifests_and_edges(files, current):
    found, edges = [], []
    for repo, path, size, content, err, at in current:
        if path.split("/")[-1] != "package.json":
            continue
        ok, obj = ref.parse_manifest(content)
        name = obj.get("name") if ok and isinstance(obj.get("name"), str) else None
        found.append((repo, path, ok, name, path.count("/")))
        if ok:
            for section in ("dependencies", "devDependencies"):
                for pkg, spec in ref.section_edges(obj, section):
                    edges.append((repo, path, section, pkg, spec))
    assert_same(dep.find_manifests(files).collect(), found)
    assert_same(dep.dependency_edges(files).collect(), edges)


def test_manifest_edge_cases(spark):
    rows = [
        ("r", "package.json", 10, '{"dependencies": {"a": "1", "a": "2"}}', None),
        ("r", "x/package.json", 10, '{"dependencies": ["a", "b", 3]}', None),
        ("r", "y/package.json", 10, '{"dependencies": null}', None),
        ("r", "z/package.json", 10, '{"dependencies": "abc"}', None),
        ("r", "q/package.json", 10, "{'dependencies': {'a': '1'}}", None),
        ("r", "t/package.json", 10, '{"dependencies": {"a": "1"},}', None),
        ("r", "b/package.json", 10, '﻿{"dependencies": {"a": "1"}}', None),
        ("r", "c/Package.json", 10, '{"dependencies": {"a": "1"}}', None),
        ("r", "d/package.json", 10, None, "permission denied"),
    ]
    df = spark.createDataFrame(
        [(a, b, c, d, e, __import__("datetime").datetime(2025, 1, 1)) for a, b, c, d, e in rows],
        "repo string, path string, size_bytes long, content string, error string, collected_at timestamp",
    )
    assert dep.dependency_count(df).collect()[0].dependencies == 1 + 3
    valid = {r.path: r.valid for r in dep.find_manifests(df).collect()}
    assert valid == {"package.json": True, "x/package.json": True, "y/package.json": True, "z/package.json": True,
                     "q/package.json": False, "t/package.json": False, "b/package.json": False,
                     "d/package.json": False}
    edges = sorted((r.path, r.package, r.spec) for r in dep.dependency_edges(df).collect())
    assert edges == [("package.json", "a", "2"), ("x/package.json", "a", None), ("x/package.json", "b", None)]
