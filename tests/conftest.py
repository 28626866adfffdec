"""Shared fixtures: one local Spark session and the sample table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from repolens.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("source_files", "search_responses", "archives", "advisories", "dependencies_cve", "result_files")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="repolens-test-")
    session = build_session("local[4]", shuffle_partitions=8, driver_memory="6g",
                            extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setCheckpointDir(f"{ckpt}/rdd")
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(DATA_DIR, "sf0.01")


def duck(base: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL over the tables of ``base`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_rows, duck_rows):
    a, b = norm_rows(spark_rows), norm_rows(duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
