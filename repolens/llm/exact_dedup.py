"""Exact de-duplication with a separate path for texts that have very many copies.

Texts are compared by the SHA-256 of the text without white space. The
frequent-items sketch of Spark (Misra-Gries counters) names the digests that
may hold a large share of all rows. Their groups are summarised with map-side
aggregation and the few winners are broadcast, so no task receives such a
group; every other digest goes through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.storage import Scratch, addressed, as_stored, text_or_empty, without_rows
from repolens.sources.tables import read_table

#: A digest with more than this share of all rows is surely found frequent; at most 1 / share digests are.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text without spaces, tabs and line breaks."""
    for space in " \t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(""))
    return F.sha2(text, 256)


def label_copies(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per document with the row that stays for its text.

    Of equal texts the one with the most characters stays, then the smallest
    ``doc_id`` (null last), then the first stored row, so exactly one row of
    each group is ``kept``, also among repeated rows. A null text is empty.
    Returns doc_id, keep_id, group_size, kept, text_sha256, file, row.
    """
    rows = scratch.keep(
        addressed(docs.select("doc_id", "text"), scratch, "file", "row").select(
            "doc_id", "file", "row", text_digest(text_or_empty()).alias("text_sha256"),
            F.char_length(text_or_empty()).alias("chars")),
        "digests")
    rank = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")
    found = rows.stat.freqItems(["text_sha256"], FREQUENT_SHARE)
    frequent = found.select(F.explode(found.columns[0]).alias("text_sha256"))
    winners = F.broadcast(
        rows.join(F.broadcast(frequent), "text_sha256", "left_semi")
        .groupBy("text_sha256").agg(F.min(rank).alias("best"), F.count("*").alias("group_size")))
    same_text = Window.partitionBy("text_sha256")
    many = rows.join(winners, "text_sha256")
    few = (rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
           .withColumns({"best": F.min(rank).over(same_text), "group_size": F.count("*").over(same_text)}))
    return many.unionByName(few).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        ((F.col("best.file") == F.col("file")) & (F.col("best.row") == F.col("row"))).alias("kept"),
        "text_sha256", "file", "row")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text; see ``label_copies`` for which stays. All columns are kept."""
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    docs = as_stored(docs, scratch)
    return without_rows(docs, label_copies(docs, scratch).where("not kept"), scratch)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For each document, which row of its group of equal texts stays."""
    return label_copies(read_table(spark, base, "documents"), Scratch(spark, "exact-dedup")).drop("file", "row")
