"""Snapshot history, per-file tables and near-duplicate pairs against brute force."""

import datetime as dt
import hashlib
import re
from collections import defaultdict

import pytest

import plain_rules as ref
from conftest import duck
from repolens.operators import code_metrics as cm
from repolens.sources import tables as t

CODE = (".js", ".jsx", ".ts", ".tsx")


@pytest.fixture(scope="module")
def snapshots_py(medium):
    rows = duck(medium, "SELECT DISTINCT ON (repo, path, collected_at) repo, path, size_bytes, content, collected_at "
                        "FROM source_files")
    by = defaultdict(lambda: defaultdict(list))
    for repo, path, size, content, at in rows:
        by[repo][at].append((path, size, content))
    return by


@pytest.fixture(scope="module")
def current(medium):
    from repolens.operators.snapshots import LATEST_SNAPSHOT_FILES_SQL
    return duck(medium, LATEST_SNAPSHOT_FILES_SQL)


def test_approximate_percentiles_and_reach(spark, medium, current):
    files = t.source_files(spark, medium)
    per_repo = defaultdict(list)
    for repo, path, size, content, err, at in current:
        if content is not None and path.endswith(".js"):
            per_repo[repo].append(ref.code_lines(content))
    got = {r.repo: r for r in cm.approx_loc_percentiles(files).collect()}
    assert set(got) == set(per_repo)
    for repo, vals in per_repo.items():
        vals.sort()
        n = len(vals)
        assert got[repo].files == n
        for q, v in ((0.5, got[repo].p50), (0.9, got[repo].p90), (0.99, got[repo].p99)):
            exact_rank = max(1, -(-q * n // 1))
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol


def _shingles(text):
    toks = [x for x in re.split(r"\s+", text) if x]
    return {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}


def test_a_task_sends_few_functions_of_each_snapshot(spark):
    # made-up sources, one of them collected twice
    text = "\n".join(f"function f{i}(x) {{ {'if (x) x--;' * i} }}" for i in range(30))
    files = spark.createDataFrame([("a", p, len(text), text, dt.datetime(2024, 1, 1)) for p in ("x.js", "x.js", "y.js")],
                                  "repo string, path string, size_bytes long, content string, collected_at timestamp").coalesce(1)
    assert cm.scan_functions(files, top=10).count() <= 20
    got = sorted((r["rank"], r.path, r.line, r.ccn) for r in cm.complexity_hotspots(files).collect())
    assert got == [(k + 1, "xy"[k % 2] + ".js", 30 - k // 2, 30 - k // 2) for k in range(10)]
