"""Audit-record id lists, counts, ratios and checks."""

import pytest
from pyspark.sql import functions as F

from conftest import duck
from repolens.functions.audit import coerce_count, parse_id_array, parse_id_list
from repolens.sources import tables as t

ID_CASES = [
    (None, []), ("", []), ("  ", []), ("nan", []), ("NaN", []), ("[]", []),
    ('["A", " B ", null, ""]', ["A", "B"]), ("[\"'A'\"]", ["'A'"]),
    ("['A', 'B']", ["A", "B"]), ("[A, B]", ["A", "B"]), ("A, B", ["A", "B"]),
    ("['A', None]", ["A"]), ("['A',]", ["A"]), ('"A"', ["A"]), ("A", ["A"]),
    ('["A,B"]', ["A,B"]), ("['A,B', None]", ["A,B"]), ("A,,A", ["A", "A"]), ("A;B", ["A;B"]),
    ("[1, 2]", ["1", "2"]), ("['A', 'B'", ["A", "B"]), (" A ,\tB ", ["A", "B"]),
]


def test_id_list_encodings(spark):
    df = spark.createDataFrame([(c,) for c, _ in ID_CASES], "c string")
    got = [r.l for r in df.select(parse_id_list(F.col("c")).alias("l")).collect()]
    assert got == [e for _, e in ID_CASES]


def test_id_array_input(spark):
    df = spark.createDataFrame([([" A ", None, "", "'B'"],), (["''"],)], "a array<string>")
    got = [r.l for r in df.select(parse_id_array(F.col("a")).alias("l")).collect()]
    assert got == [["A", "B"], [""]]


COUNT_CASES = [("5", 5), ("0", 0), ("-2", -2), ("3.9", 3), ("1e3", 1000), (None, 0), ("abc", 0),
               ("1d", 0), ("inf", 0), (" 7 ", 7), ("-3.9", -3), ("1e400", 0)]


def test_count_cells(spark):
    df = spark.createDataFrame([(c,) for c, _ in COUNT_CASES], "c string")
    got = [r.v for r in df.select(coerce_count(F.col("c")).alias("v")).collect()]
    assert got == [e for _, e in COUNT_CASES]


@pytest.fixture(scope="module")
def records(spark, medium):
    return t.audit_records(spark, medium)


def _plain_id_list(x):
    """The id-list rules restated with json and ast."""
    import ast
    import json

    if x is None or x.strip() == "" or x.strip().lower() == "nan":
        return []
    t = x.strip()
    try:
        v = json.loads(t)
        if isinstance(v, list):
            out = [e if isinstance(e, str) else json.dumps(e) for e in v if e is not None]
            return [e.strip() for e in out if e.strip()]
    except ValueError:
        pass
    try:
        v = ast.literal_eval(t)
        if isinstance(v, list) and all(e is None or isinstance(e, str) for e in v):
            return [e.strip() for e in v if e is not None and e.strip()]
    except (ValueError, SyntaxError):
        pass
    parts = [p.strip() for p in t.strip("[] ").split(",")]
    return [p.strip("'\"") for p in parts if p]


def test_id_lists_of_all_records_match_plain_rules(spark, medium):
    import os

    values = set()
    for base in (medium, os.path.join(os.path.dirname(medium), "sf0.1")):
        values |= {r[0] for r in duck(base, "SELECT cves FROM dependencies_cve")}
    df = spark.createDataFrame([(v,) for v in values], "c string")
    for r in df.select("c", parse_id_list(F.col("c")).alias("l")).collect():
        assert r.l == _plain_id_list(r.c), r.c
