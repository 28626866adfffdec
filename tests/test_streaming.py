"""Streaming jobs end equal to their batch counterparts, across batch splits and restarts."""


from pyspark.sql import functions as F
from repolens.operators.search import latest_repos
from repolens.sources import tables as t
from repolens.streaming.search_ingest import search_ingest_stream


def split(df, path, parts):
    """Write df as `parts` files, each a contiguous range of row order."""
    ordered = df.withColumn("_row", F.monotonically_increasing_id())
    ordered.repartitionByRange(parts, "_row").drop("_row").write.parquet(path)
    return path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_search_ingest_survives_restart(spark, medium, tmp_path):
    src = t.search_responses(spark, medium)
    halves = src.randomSplit([0.5, 0.5], seed=1)
    source = str(tmp_path / "src")
    split(halves[0], source, 2)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    search_ingest_stream(spark, source, table, ckpt)
    # New files arrive after a stop; the restarted query resumes from its checkpoint.
    halves[1].write.mode("append").parquet(source)
    out = search_ingest_stream(spark, source, table, ckpt)
    assert rows(out) == rows(latest_repos(src))
