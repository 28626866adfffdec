"""A reproducible shuffle of a table into shards, computed from row numbers.

Rows are numbered in the order of their ids. A keyed Feistel network permutes
the numbers, and each row's place in the permutation gives its shard and slot,
so any row's place can be computed without moving its text. The network works
on pairs from a square slightly larger than the table; places outside the table
are sent through it again until they fall inside.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.storage import Scratch, text_or_empty
from repolens.sources.tables import read_table

ROUNDS = 6
SHARDS = 8


def permuted(place: Column, side: int, seed: int) -> Column:
    """A keyed permutation of 0 to side * side - 1."""
    pair = F.struct(F.floor(place / F.lit(side)).cast("long").alias("a"), (place % side).alias("b"))
    keys = F.array(*[F.lit(seed * ROUNDS + k).cast("long") for k in range(ROUNDS)])
    return F.aggregate(
        keys, pair,
        lambda p, key: F.struct(p["b"].alias("a"), F.pmod(p["a"] + F.pmod(F.xxhash64(key, p["b"]), F.lit(side)),
                                                          F.lit(side)).cast("long").alias("b")),
        lambda p: p["a"] * side + p["b"])


def shuffled_place(spark: SparkSession, number: Column, rows: int, seed: int) -> Column:
    """The place of row ``number`` in a shuffle of ``rows`` rows.

    Fewer than 2 * sqrt(rows) + 1 places of the square lie outside the table. They
    are walked first, to learn how often the network must be repeated at most.
    """
    side = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    place = permuted(number, side, seed)
    outside = spark.range(rows, side * side).select(F.col("id").alias("place"))
    left = outside.count()
    while left:
        outside = outside.select(permuted(F.col("place"), side, seed).alias("place")).where(F.col("place") >= rows)
        still = outside.count()
        if still == left:  # what is left goes round outside the table, where no row comes from
            break
        place = F.when(place >= rows, permuted(place, side, seed)).otherwise(place)
        left = still
    return place


def numbered(rows: DataFrame, order: list[str], scratch: Scratch) -> tuple[DataFrame, int]:
    """``rows`` with a gapless ``number`` from 0 in the given order, and how many there are.

    Rows are dealt by ranges of the order and numbered within each range; adding
    the sizes of the ranges before gives the number in the whole table. Rows alike
    in all of ``order`` may fall into different ranges.
    """
    sorted_rows = (rows.withColumn("tie", F.monotonically_increasing_id())
                   .repartitionByRange(*order, "tie").sortWithinPartitions(*order, "tie").drop("tie"))
    placed = scratch.keep(sorted_rows.withColumn("at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    joined = placed.join(F.broadcast(starts), part == F.col("part"))
    number = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return joined.withColumn("number", number).drop("at", "part", "start"), placed.count()


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0,
                  scratch: Scratch | None = None) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one at most. The result depends on the rows, the order and the
    seed alone, not on files or partitions. Works on any columns but number, shard, slot, at,
    tie, part, size and start; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    table, count = numbered(rows, order, scratch or Scratch(spark, "sharding"))
    place = shuffled_place(spark, F.col("number"), count, seed)
    return (table.withColumn("place", place)
            .withColumns({"shard": (F.col("place") % shards).cast("int"),
                          "slot": F.floor(F.col("place") / F.lit(shards)).cast("long")})
            .drop("number", "place"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text_or_empty()).cast("long") + 1).alias("bytes"),
        F.crc32(text_or_empty()).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32", "bytes"], SHARDS).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
