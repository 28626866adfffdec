"""DataFrame-level cleaning of result tables."""

from repolens.operators import cleaning


def test_flatten_nested(spark):
    df = spark.read.json(spark.sparkContext.parallelize(['{"a": {"b": {"c": 1}, "d": [1, 2]}, "e": "x"}']))
    flat = cleaning.flatten_nested(df)
    assert sorted(flat.columns) == ["a.b.c", "a.d", "e"]
    row = flat.collect()[0]
    assert (row["a.b.c"], row["a.d"], row["e"]) == (1, [1, 2], "x")


def test_trim_headers_and_duplicates(spark):
    df = spark.createDataFrame([(1, 2, 3)], [" repo ", "deps", "Repo"])
    assert cleaning.trim_headers(df).columns == ["repo", "deps", "Repo_2"]


def test_coerce_numeric_columns(spark):
    df = spark.createDataFrame([("1", "1.5", "1", "x", None), ("2", "2", "x", "y", "NaN")],
                               "a string, b string, c string, d string, e string")
    out = cleaning.coerce_numeric_columns(df)
    types = dict(out.dtypes)
    assert types["a"] == "bigint" and types["b"] == "double" and types["c"] == "string" \
        and types["c__num"] == "double" and types["d"] == "string" and "d__num" not in types
    assert [tuple(r) for r in out.select("a", "b", "c", "c__num").collect()] == [(1, 1.5, "1", 1.0), (2, 2.0, "x", None)]


def test_roles_and_vulnerability_tables(spark):
    audit = spark.createDataFrame(
        [("r1", "5", "3", "['A','B','C']", None), ("r2", "x", "1", "A", "packages/core")],
        "repo string, deps string, vuln string, cve_list string, path_usado string")
    assert cleaning.resolve_roles(audit) == {"repo": "repo", "dependencies": "deps", "vulnerable": "vuln",
                                             "ids": "cve_list"}
    out = cleaning.vulnerability_tables({"dependencies_cve": audit, "summary": audit.select("repo")})
    assert sorted((r.repo, r.cve) for r in out["cves_exploded"].collect()) == [
        ("r1", "A"), ("r1", "B"), ("r1", "C"), ("r2", "A")]
    assert [(r.repo, r.dependencies, r.vulnerable_deps) for r in out["vuln_by_repo"].collect()] == [
        ("r1", 5, 3), ("r2", 0, 1)]
    assert [r.rank for r in out["top_vulnerable"].collect()] == [1, 2]
