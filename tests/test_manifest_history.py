"""Licences, exposure and fix lag against plain Python, and tables merged from batches."""

from __future__ import annotations

import json
import re
from collections import defaultdict

from conftest import assert_same
from pyspark.sql import functions as F

from repolens import jobs
from repolens.operators import dependencies, search
from repolens.plans import manifest_history
from repolens.sources import tables as t


def _object(text):
    def reject(_):
        raise ValueError

    try:
        value = json.loads(text or "", parse_constant=reject)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _declared(manifest):
    for section in ("dependencies", "devDependencies"):
        value = manifest.get(section)
        if isinstance(value, dict):
            yield from ((k, v if isinstance(v, str) else None) for k, v in value.items())
        elif isinstance(value, list):
            yield from ((x, None) for x in value if isinstance(x, str))


def _snapshots(rows):
    out = defaultdict(set)
    for r in rows:
        out[r.repo, r.collected_at] |= set(_declared(_object(r.content) or {}))
    return out


def _advisory_rows(rows):
    first, by_package = {}, defaultdict(set)
    for r in rows:
        first[r.advisory_id] = min(first.get(r.advisory_id, r.published_at), r.published_at)
        by_package[r.package].add((r.advisory_id, r.version))
    return first, by_package


def _hits(edges, by_package):
    for package, spec in edges:
        plain = re.sub(r"^[\^~=v]", "", spec.strip()) if spec is not None else None
        for advisory, version in by_package[package]:
            if version is None or version == plain:
                yield package, advisory


def test_exposure_history(spark, small):
    manifests, advisories = t.manifest_snapshots(spark, small), t.advisories(spark, small)
    first, by_package = _advisory_rows(advisories.collect())
    stars = defaultdict(list)
    for h in search.parse_repo_search(t.search_responses(spark, small)).collect():
        stars[h.repo].append(((h.fetched_at, h.response_id, -h.position), h.stars))
    want = []
    for (repo, at), edges in _snapshots(manifests.collect()).items():
        known = [(p, a) for p, a in _hits(edges, by_package) if first[a] <= at]
        seen = [x for x in stars[repo] if x[0][0] <= at]
        want.append((repo, at, len({p for p, _ in edges}), len({p for p, _ in known}), len({a for _, a in known}),
                     max(seen, key=lambda x: x[0])[1] if seen else None))
    assert any(w[3] for w in want) and any(w[5] for w in want)
    assert_same(jobs.exposure_history(spark, small).collect(), want)


def test_advisory_fix_lag(spark, small):
    first, by_package = _advisory_rows(t.advisories(spark, small).collect())
    affected, times = defaultdict(set), defaultdict(list)
    for (repo, at), edges in _snapshots(t.manifest_snapshots(spark, small).collect()).items():
        times[repo].append(at)
        for _, advisory in _hits(edges, by_package):
            affected[repo, advisory].add(at)
    want = []
    for (repo, advisory), ats in affected.items():
        fixed = min((x for x in times[repo] if x > min(ats) and x not in ats), default=None)
        lag = (fixed - first[advisory]).total_seconds() / 86400 if fixed else None
        want.append((repo, advisory, first[advisory], min(ats), fixed, lag, max(times[repo]) in ats))
    assert {w[4] is None for w in want} == {True, False}
    assert_same(jobs.advisory_fix_lag(spark, small).collect(), want)


def test_license_mix_of_the_sample(spark, small):
    rows = set(map(tuple, t.manifest_snapshots(spark, small).select("repo", "path", "content", "collected_at").collect()))
    latest = {}
    for repo, _, _, at in rows:
        latest[repo] = max(at, latest.get(repo, at))
    groups = defaultdict(list)
    for repo, path, content, at in rows:
        if at == latest[repo] and (manifest := _object(content)) is not None:
            text = manifest.get("license")
            text = text.get("type") if isinstance(text, dict) else text
            text = (text.strip() or None) if isinstance(text, str) else None
            groups[repo, text].append((manifest.get("name"), "node_modules" in path.split("/")[:-1]))
    want = [(repo, text, len(found), sum(v for _, v in found), sorted({n for n, v in found if v and isinstance(n, str)}),
             text and any(part.upper().startswith(manifest_history.COPYLEFT) for part in re.split("[^A-Za-z0-9]", text)))
            for (repo, text), found in groups.items()]
    assert_same(jobs.dependency_license_mix(spark, small).collect(), want)


def test_component_inventory(spark, small):
    rows, latest, groups = t.manifest_snapshots(spark, small).collect(), {}, defaultdict(lambda: (set(), set()))
    for r in rows:
        latest[r.repo] = max(r.collected_at, latest.get(r.repo, r.collected_at))
    for r in rows:
        manifest = _object(r.content)
        if r.collected_at == latest[r.repo] and manifest and "node_modules" in r.path.split("/")[:-1]:
            if isinstance(name := manifest.get("name"), str):
                version, text = manifest.get("version"), manifest.get("license")
                paths, licenses = groups[r.repo, name, version if isinstance(version, str) else None]
                paths.add(r.path)
                text = text.get("type") if isinstance(text, dict) else text
                if isinstance(text, str) and text.strip():
                    licenses.add(text.strip())
    _, by_package = _advisory_rows(t.advisories(spark, small).collect())
    want = [(repo, name, version, len(paths), sorted(licenses),
             sorted({a for a, v in by_package[name] if v is None or v == version}))
            for (repo, name, version), (paths, licenses) in groups.items()]
    assert any(w[5] for w in want)
    assert_same(jobs.component_inventory(spark, small).collect(), want)


def test_lookalike_packages(spark):
    names = [("lodash", 9), ("lodahs", 1), ("lodas", 2), ("lodashh", 9), ("1odash", 1), ("ldoahs", 1), ("Lodash", 3),
             ("a", 1), ("b", 2), ("", 1), ("ab", 5), ("ba", 4), ("caf\u00e9", 2), ("cafe", 3), ("\U0001f600x", 1), ("x\U0001f600", 2)]

    def near(p, q):
        if len(p) > len(q):
            p, q = q, p
        if len(p) < len(q):
            return any(q[:i] + q[i + 1 :] == p for i in range(len(q))) and len(q) == len(p) + 1
        wrong = [i for i in range(len(p)) if p[i] != q[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1
                                   and p[wrong[0]] == q[wrong[1]] and p[wrong[1]] == q[wrong[0]])

    want = [(p, q, m, n) for p, m in names for q, n in names if m < n and near(p, q)]
    got = dependencies.lookalike_packages(spark.createDataFrame(names, "package string, repos long"))
    assert_same(got.collect(), want)


def test_license_forms(spark):
    forms = {'"MIT OR GPL-3.0"': ("MIT OR GPL-3.0", True), '" mit "': ("mit", False), '{"type":"lgpl-2.1"}': ("lgpl-2.1", True),
             '{"type":["MPL"]}': (None, None), '["MIT"]': (None, None), '""': (None, None), "null": (None, None),
             '"SIMPL-1"': ("SIMPL-1", False), "3": (None, None)}
    rows = [(str(i), "package.json", '{"license":%s}' % text, None) for i, text in enumerate(forms)]
    df = spark.createDataFrame(rows, "repo string, path string, content string, collected_at timestamp").withColumn(
        "collected_at", F.lit("2024-01-01").cast("timestamp"))
    got = {r.repo: (r.license, r.copyleft) for r in manifest_history.dependency_license_mix(df).collect()}
    assert got == {str(i): want for i, want in enumerate(forms.values())}


def test_compromise_impact_adds_up_to_the_closure(spark, small):
    rows = jobs.compromise_impact(spark, small).collect()
    closure = jobs.dependency_closure(spark, small).collect()
    assert sum(r.reached_repos for r in rows) == sum(r.closure for r in closure) > 0
    assert sum(r.direct_repos for r in rows) == sum(r.direct for r in closure)
    assert all(r.direct_repos <= r.reached_repos and r.share == r.reached_repos / len(closure) for r in rows)
