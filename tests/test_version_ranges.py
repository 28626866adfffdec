"""Version ranges by the published rules of semantic versions, and the audit against plain loops."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from repolens.functions.semver import version_key
from repolens.operators import version_ranges
from repolens.sources import tables as t

# each version comes before the next one
ORDER = ["0.0.1", "0.1.0", "0.9.9", "1.0.0-0", "1.0.0-2", "1.0.0-10", "1.0.0-1a", "1.0.0-alpha", "1.0.0-alpha.1", "1.0.0-alpha.beta",
         "1.0.0-alpha-1", "1.0.0-beta", "1.0.0-rc.1", "1.0.0", "1.0.1", "1.2.0", "1.10.0", "2.0.0-a", "2.0.0", "10.0.0", "9007199254740991.0.0"]

# spec, versions it admits, versions it does not
RANGES = [
    ("1.2.3", "1.2.3 1.2.3+build", "1.2.4 1.2.3-a"), ("=v1.2.3", "1.2.3", "1.2.2"), (" ^1.2.3 ", "1.2.3 1.9.0", "1.2.2 2.0.0 2.0.0-a 1.3.0-a"),
    ("^0.2.3", "0.2.3 0.2.9", "0.3.0 0.2.2"), ("^0.0.3", "0.0.3", "0.0.4 0.0.2"), ("^0.0", "0.0.0 0.0.9", "0.1.0"), ("^0.x", "0.0.0 0.9.0", "1.0.0"),
    ("^1.2", "1.2.0 1.9.9", "1.1.9 2.0.0"), ("~1.2.3", "1.2.3 1.2.9", "1.3.0 1.2.2"), ("~1.2", "1.2.0 1.2.9", "1.3.0"), ("~1", "1.0.0 1.9.0", "2.0.0"),
    ("~> 1.2.3", "1.2.5", "1.3.0"), ("1.x", "1.0.0 1.99.0", "2.0.0 0.9.0 1.5.0-a"), ("1.2.*", "1.2.0 1.2.77", "1.3.0"), ("1", "1.4.0", "2.0.0"),
    ("", "0.0.0 99.0.0", "1.0.0-a"), ("*", "1.2.3", "1.2.3-rc.1"), ("x", "1.2.3", "1.0.0-0"), (">1.2.3", "1.2.4 2.0.0", "1.2.3 1.2.3-a"),
    (">=1.2.3 <2.0.0", "1.2.3 1.9.9", "2.0.0 1.2.2"), (">= 1.2.3  <  2", "1.2.3 1.9.9", "2.0.0 2.0.0-a"), (">1.2", "1.3.0", "1.2.9"), (">1", "2.0.0", "1.9.9"),
    ("<=1.2", "1.2.9 0.1.0", "1.3.0"), ("<1.2", "1.1.9", "1.2.0 1.2.0-a"), ("<=1.2.3", "1.2.3 0.0.1", "1.2.4"), (">*", "", "1.0.0"), ("<=*", "1.0.0", "1.0.0-a"),
    ("1.2.3 - 2.3.4", "1.2.3 2.3.4", "2.3.5 1.2.2"), ("1.2 - 2", "1.2.0 2.9.9", "3.0.0 1.1.9"), ("1.2.3 - 2.3", "2.3.9", "2.4.0"),
    ("1.2.7 || >=1.2.9 <2.0.0", "1.2.7 1.2.9 1.4.6", "1.2.8 2.0.0"), ("^1 || ", "5.0.0", "5.0.0-a"), (">1.2.3-alpha.3", "1.2.3-alpha.7 1.2.3 3.4.5", "1.2.3-alpha.3 3.4.5-alpha.9"),
    ("^1.2.3-beta.2", "1.2.3-beta.4 1.2.3 1.3.0", "1.2.3-beta.1 1.2.4-beta.2 2.0.0"), ("1.2.3-a || ^3", "1.2.3-a 3.1.0", "3.1.0-a 1.2.3-b"),
    (">=2 <1", "", "1.0.0 2.0.0"), *((bad, "", "1.2.3 0.0.0 4.0.0") for bad in (
        "latest", "workspace:*", "file:../x", "git+https://host/x.git#v1.2.3", "npm:other@1.2.3", "https://host/x.tgz", "1.2.3.4", "01.2.3", "^1.2.3 junk",
        "user/repo", "1.2.3 || latest", "^", ">", "1.2.3-", "next", "1.2.3-01")),
]


def test_keys_sort_as_versions_do(spark):
    table = spark.createDataFrame(enumerate(ORDER), "place int, version string")
    assert [r.place for r in table.orderBy(version_key(F.col("version"))).collect()] == list(range(len(ORDER)))
    odd = spark.createDataFrame([("1.2",), ("v1.2.3",), ("1.2.3 ",), ("",), (None,), ("1.02.3",), ("latest",)], "version string")
    assert odd.where(version_key(F.col("version")).isNotNull()).count() == 0


def test_ranges_admit_what_the_rules_say(spark):
    # made-up packages, one for each range
    manifest = json.dumps({"dependencies": {f"p{i}": spec for i, (spec, *_) in enumerate(RANGES)}})
    manifests = spark.createDataFrame([("a/b", "package.json", manifest)], "repo string, path string, content string").withColumn(
        "collected_at", F.timestamp_seconds(F.lit(0)))
    rows = [(f"A{i}", f"p{i}", v) for i, (_, *both) in enumerate(RANGES) for v in " ".join(both).split()]
    advisories = spark.createDataFrame([*rows, *rows[:9]], "advisory_id string, package string, version string")
    got = {r.package: r.versions for r in version_ranges.version_range_audit(manifests, advisories).collect()}
    for i, (spec, inside, _) in enumerate(RANGES):
        assert got.get(f"p{i}", []) == sorted(inside.split()), spec


def test_audit_of_odd_manifests(spark):
    # made-up manifests and advisories
    at = [F.timestamp_seconds(F.lit(k)) for k in (1, 2)]
    new = '{"dependencies": {"a": "^1.0.0", "b": 7}, "devDependencies": ["a", "c"]}'
    rows = [("r", "package.json", new, 2), ("r", "package.json", new, 2), ("r", "x/package.json", None, 2), ("r", "package.json", '{"dependencies": {"z": "*"}}', 1)]
    manifests = spark.createDataFrame(rows, "repo string, path string, content string, n int").select(
        "repo", "path", "content", F.when(F.col("n") == 1, at[0]).otherwise(at[1]).alias("collected_at"))
    advisories = spark.createDataFrame([("X", "a", "1.2.0"), ("X", "a", "1.1.0"), ("X", "a", None), ("X", "a", "bad"), ("Y", "b", None), ("Y", "b", "1.0.0"),
                                        ("Z", "z", None)], "advisory_id string, package string, version string")
    got = {(r.section, r.package, r.advisory_id, tuple(r.versions)) for r in version_ranges.version_range_audit(manifests, advisories).collect()}
    assert got == {("dependencies", "a", "X", ("1.1.0", "1.2.0")), ("devDependencies", "a", "X", ()), ("dependencies", "b", "Y", ())}
    assert version_ranges.version_range_audit(manifests.limit(0), advisories).count() == 0


@pytest.mark.parametrize("size", ["small", "medium"])
def test_exact_versions_are_found_in_the_tables(spark, request, size):
    base = request.getfixturevalue(size)
    manifests, advisories = t.manifest_snapshots(spark, base), t.advisories(spark, base)
    found = version_ranges.version_range_audit(manifests, advisories)
    edges = version_ranges.edges_of_manifests(version_ranges.current_files(manifests, version_ranges._manifest_rows))
    exact = edges.join(advisories.where(r"version rlike '^[0-9]+\\.[0-9]+\\.[0-9]+$'"), "package").where("spec = version")
    key = ["repo", "path", "section", "package", "advisory_id"]
    assert found.count() == found.select(key).distinct().count() > 0
    assert exact.join(found, key, "left_anti").count() == 0
