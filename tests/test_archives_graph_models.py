"""Archives, package-graph jobs and models against plain-Python computations."""

import datetime as dt
import io
import math
import zipfile
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain_rules as ref
from conftest import assert_same, duck
from repolens.operators import graph, snapshots
from repolens.sources import archives as arc
from repolens.sources import tables as t


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def test_expand_archives_edge_cases(spark):
    import datetime as dt
    at = dt.datetime(2025, 1, 1)
    one_top = _zip([("r-main/", b""), ("r-main/a.js", b"x\n"), ("r-main/_b.js", b"\xff\xfe"),
                    ("r-main/__tests__/c.js", b"")])
    two_top = _zip([("a/x.js", b"1"), ("b/y.js", b"2")])
    rows = [("o/one", at, bytearray(one_top)), ("o/one", at, bytearray(one_top)),
            ("o/two", at, bytearray(two_top)), ("o/bad", at, bytearray(one_top[:40]))]
    df = spark.createDataFrame(rows, "repo string, fetched_at timestamp, content binary")
    got = sorted((r.repo, r.path, r.size_bytes, r.content, r.error is None)
                 for r in arc.expand_archives(df).collect())
    assert got == [
        ("o/bad", None, None, None, False),
        ("o/one", "__tests__/c.js", 0, "", True),
        ("o/one", "_b.js", 2, "��", True),
        ("o/one", "a.js", 2, "x\n", True),
        ("o/two", "a/x.js", 1, "1", True),
        ("o/two", "b/y.js", 1, "2", True),
    ]


def test_expand_archives_matches_zipfile(spark, medium):
    rows = duck(medium, "SELECT DISTINCT repo, fetched_at, content FROM archives")
    want = []
    for repo, at, data in rows:
        try:
            z = zipfile.ZipFile(io.BytesIO(data))
            infos = z.infolist()
        except zipfile.BadZipFile:
            want.append((repo, None))
            continue
        tops = {i.filename.split("/", 1)[0] for i in infos}
        strip = len(tops) == 1 and all("/" in i.filename for i in infos)
        for i in infos:
            if i.is_dir():
                continue
            want.append((repo, i.filename.split("/", 1)[1] if strip else i.filename))
    got = arc.expand_archives(t.archives(spark, medium)).select("repo", "path").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


@pytest.fixture(scope="module")
def package_graph_py(medium):
    current = duck(medium, snapshots.LATEST_SNAPSHOT_FILES_SQL)
    edges = set()
    starts = defaultdict(set)
    declared = defaultdict(set)
    repos = set()
    for repo, path, size, content, err, at in current:
        repos.add(repo)
        if path.split("/")[-1] != "package.json":
            continue
        ok, obj = ref.parse_manifest(content)
        if not ok:
            continue
        name = obj.get("name")
        for section in ("dependencies", "devDependencies"):
            for pkg, spec in ref.section_edges(obj, section):
                declared[repo].add(pkg)
                if section == "dependencies":
                    starts[repo].add(pkg)
                    if isinstance(name, str) and name != pkg:
                        edges.add((name, pkg))
    return repos, edges, starts, declared


def test_dependency_closure(spark, medium, package_graph_py):
    repos, edges, starts, _ = package_graph_py
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    want = []
    for r in repos:
        dist = {p: 0 for p in starts[r]}
        q = deque(starts[r])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        want.append((r, len(starts[r]), len(dist), max(dist.values(), default=0)))
    assert_same(graph.dependency_closure(t.source_files(spark, medium)).collect(), want)


def test_repositories_that_reach_the_same_packages_share_rows(spark):
    repos, at = 2 * graph.SET_SIZE + 76, dt.datetime(2024, 1, 1)
    texts = {0: '{"name": "a", "dependencies": {"b": "1"}}', 1: '{"name": "b", "dependencies": {"c": "1", "a": "1"}}', 2: "{}"}
    files = spark.createDataFrame(
        [(f"r{i}", "package.json", 1, texts.get(i, '{"dependencies": {"a": "1"}}'), None, at) for i in range(repos)],
        "repo string, path string, size_bytes long, content string, error string, collected_at timestamp").coalesce(1)
    assert_same(graph.compromise_impact(files).collect(), [
        ("a", repos - 2, repos - 1, (repos - 1) / repos), ("b", 1, repos - 1, (repos - 1) / repos), ("c", 1, repos - 1, (repos - 1) / repos)])
    closure = {r.repo: (r.direct, r.closure, r.depth) for r in graph.dependency_closure(files).collect()}
    assert closure == {"r0": (1, 3, 1), "r1": (2, 3, 1), "r2": (0, 0, 0), **{f"r{i}": (1, 3, 2) for i in range(3, repos)}}
    _, reached = graph._reached_packages(files)
    assert reached.count() < 50


def test_package_search_leaves_no_shuffle_files(spark, small):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
        return {name for name in files if "/shuffle_" in name}

    before = shuffled()
    graph.dependency_closure(t.source_files(spark, small))
    assert shuffled() <= before


def test_sets_of_repositories_are_searched_for_in_turn(spark, small, monkeypatch):
    files = t.source_files(spark, small)
    want = graph.dependency_closure(files).collect()
    numbered = graph._numbered_repos
    monkeypatch.setattr(graph, "SETS_AT_ONCE", 1)
    monkeypatch.setattr(graph, "_numbered_repos", lambda files: graph._materialize(
        numbered(files).withColumn("block", F.col("block") * 3 + F.col("place") % 3)))
    assert_same(graph.dependency_closure(files).collect(), want)


def test_transitive_exposure(spark, medium, package_graph_py):
    repos, edges, _, declared = package_graph_py
    vulnerable = {r[0] for r in duck(medium, "SELECT DISTINCT package FROM advisories")}
    rev = defaultdict(set)
    for a, b in edges:
        rev[b].add(a)
    depth = {p: 0 for p in vulnerable}
    q = deque(vulnerable)
    while q:
        u = q.popleft()
        for v in rev[u]:
            if v not in depth:
                depth[v] = depth[u] + 1
                q.append(v)
    want = []
    for r in repos:
        ds = [depth[p] for p in declared[r] if p in depth]
        want.append((r, sum(1 for d in ds if d == 0), len(ds), (min(ds) + 1) if ds else None))
    got = graph.transitive_exposure(t.source_files(spark, medium), t.advisories(spark, medium)).collect()
    assert_same(got, want)


def test_pagerank(spark, medium, package_graph_py):
    _, edges, _, _ = package_graph_py
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    rank = {v: 1.0 / n for v in nodes}
    while True:
        dangling = sum(rank[v] for v in nodes if not out[v])
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for u in nodes:
            for v in out[u]:
                new[v] += 0.85 * rank[u] / len(out[u])
        change = sum(abs(new[v] - rank[v]) for v in nodes)
        rank = new
        if change < 1e-10:
            break
    got = {r.package: r.rank for r in graph.package_rank(t.source_files(spark, medium)).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - rank[v]) for v in nodes) < 1e-9
