"""Dependency, advisory and dataset queries against brute-force Python over the current trees."""

import re
from collections import defaultdict

import pytest

import plain_rules as ref
from conftest import assert_same, duck
from repolens.operators import dependencies as dep
from repolens.operators import snapshots
from repolens.sources import tables as t

SEVERITY = {"low": 1, "moderate": 2, "high": 3, "critical": 4}


@pytest.fixture(scope="module")
def tabs(spark, medium):
    return {
        "files": t.source_files(spark, medium),
        "adv": t.advisories(spark, medium),
        "audit": t.audit_records(spark, medium),
        "resp": t.search_responses(spark, medium),
    }


@pytest.fixture(scope="module")
def current(medium):
    return duck(medium, snapshots.LATEST_SNAPSHOT_FILES_SQL)


@pytest.fixture(scope="module")
def edges(current):
    out = []
    for repo, path, size, content, err, at in current:
        if path.split("/")[-1] != "package.json":
            continue
        ok, obj = ref.parse_manifest(content)
        if ok:
            for section in ("dependencies", "devDependencies"):
                for pkg, spec in ref.section_edges(obj, section):
                    out.append((repo, path, section, pkg, spec, obj.get("name") if isinstance(obj.get("name"), str) else None))
    return out


@pytest.fixture(scope="module")
def advisories_rows(medium):
    return sorted(set(duck(medium, "SELECT advisory_id, package, version, severity, published_at FROM advisories")))


def _norm(spec):
    if spec is None:
        return None
    s = spec.strip()
    return s[1:] if s[:1] in ("^", "~", "=", "v") else s


def _matches(edges, advisories_rows):
    by_pkg = defaultdict(list)
    for a in advisories_rows:
        by_pkg[a[1]].append(a)
    for e in edges:
        for a in by_pkg.get(e[3], ()):
            if a[2] is None or a[2] == _norm(e[4]):
                yield e, a


def _scopes(medium, current):
    recs = duck(medium, "SELECT repo, path_usado FROM dependencies_cve")
    scopes = defaultdict(set)
    for repo, p in recs:
        key = re.sub(r"^\s+|\s+$", "", repo)
        scopes[key].add(None if p is None else p.rstrip("/"))
    out = {}
    for r in {c[0] for c in current}:
        out[r] = scopes.get(r) or {None}
    return out


def test_package_tables(tabs, edges):
    e = [x[:5] for x in edges]
    pop = defaultdict(lambda: [set(), set(), set(), set(), set()])
    for repo, path, section, pkg, spec in e:
        p = pop[pkg]
        p[0].add(repo)
        (p[1] if section == "dependencies" else p[2]).add(repo)
        p[3].add((repo, path))
        if spec is not None:
            p[4].add(spec)
    want = [(k, len(v[0]), len(v[1]), len(v[2]), len(v[3]), len(v[4])) for k, v in pop.items()]
    assert_same(dep.package_popularity(tabs["files"]).collect(), want)

    def kind(spec):
        if spec is None:
            return "missing"
        s = spec.strip()
        if re.fullmatch(r"[=v]?\d+\.\d+\.\d+", s):
            return "exact"
        if re.fullmatch(r"\^\d+\.\d+\.\d+", s):
            return "caret"
        if re.fullmatch(r"~\d+\.\d+\.\d+", s):
            return "tilde"
        for prefix, k in (("workspace:", "workspace"), ("file:", "file"), ("git+", "git")):
            if s.startswith(prefix):
                return k
        return "any" if s in ("*", "", "latest") else "range"

    kinds = defaultdict(int)
    for repo, path, section, pkg, spec in e:
        kinds[(repo, kind(spec))] += 1
    assert_same(dep.unpinned_dependencies(tabs["files"]).collect(), [(r, k, n) for (r, k), n in kinds.items()])


def test_manifest_name_conflicts_and_workspaces(tabs, current):
    names = defaultdict(lambda: [set(), set()])
    ws = defaultdict(dict)
    for repo, path, size, content, err, at in current:
        if path.split("/")[-1] != "package.json":
            continue
        ok, obj = ref.parse_manifest(content)
        name = obj.get("name") if ok else None
        if not ok or not isinstance(name, str) or "node_modules" in path.split("/"):
            continue
        names[name][0].add(repo)
        names[name][1].add((repo, path))
        if re.search(r"(^|/)packages/[^/]+/package\.json$", path):
            ws[repo][path] = obj
    want = [(n, len(v[0]), len(v[1]), min(v[0])) for n, v in names.items() if len(v[0]) >= 2]
    assert_same(dep.manifest_name_conflicts(tabs["files"]).collect(), want)
    rows = []
    for repo, mans in ws.items():
        pkg_names = {o["name"] for o in mans.values()}
        internal, wspec = set(), set()
        for path, o in mans.items():
            for section in ("dependencies", "devDependencies"):
                for pkg, spec in ref.section_edges(o, section):
                    if pkg in pkg_names and pkg != o["name"]:
                        internal.add((o["name"], pkg))
                        if spec is not None and spec.startswith("workspace:"):
                            wspec.add((o["name"], pkg))
        rows.append((repo, len(pkg_names), len(internal), len(wspec)))
    assert_same(dep.workspace_packages(tabs["files"]).collect(), rows)
