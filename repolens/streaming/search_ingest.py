"""Streaming ingest of search responses into the repository table.

The per-repository merge (newest descriptor by (fetched_at, response_id,
position), sightings, first_seen) is a streaming aggregation whose state
lives in the query's checkpoint, so late or repeated responses and restarts
neither lose nor double count sightings. Each micro-batch emits the updated
repositories (``update`` mode) and upserts them into the persistent table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators.search import HIT_COLUMNS, _newest_key, parse_repo_search
from repolens.streaming import tables

REPO_TABLE_SCHEMA = (
    "repo string, url string, stars bigint, forks bigint, size_kb bigint, updated_at timestamp, "
    "download_url string, language string, fetched_at timestamp, sightings bigint, first_seen timestamp"
)


def repo_updates(responses: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregation of search hits into repository rows."""
    hits = parse_repo_search(responses).where(F.col("repo").isNotNull())
    desc = F.struct(*[F.col(c) for c in HIT_COLUMNS if c != "repo"])
    agg = hits.groupBy("repo").agg(
        F.max_by(desc, _newest_key()).alias("_d"),
        F.count(F.lit(1)).alias("sightings"),
        F.min("fetched_at").alias("first_seen"),
    )
    return agg.select("repo", *[F.col(f"_d.{c}").alias(c) for c in HIT_COLUMNS if c != "repo"],
                      "sightings", "first_seen")


def search_ingest_stream(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Consume every search-response file under ``source_dir`` and return the repository table.

    ``table_root`` holds the maintained table and ``checkpoint`` the query's
    progress and aggregation state; both should be in shared storage.
    """
    schema = spark.read.parquet(source_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    updates = repo_updates(stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.upsert(batch, batch_id, table_root, ["repo"], REPO_TABLE_SCHEMA)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    tables.run_to_completion(writer)
    return tables.read_table(spark, table_root, REPO_TABLE_SCHEMA)
