"""Finds passages of benchmark items in whole documents.

Every run of 13 item words is a window. A document can only hold a window if it holds
the window's rarest word, so documents are joined with windows on that word alone. Its
place gives the one place where the window can begin; there it must fit between
the document's ends and agree word by word. The documents' words stay where they are read:
the windows are broadcast, in blocks of bounded size with one pass over the documents each.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.storage import Scratch, addressed, as_stored, text_or_empty, without_rows
from repolens.sources.tables import read_table

WINDOW = 13  # words
BLOCK_CHARS = 4_000_000  # characters of benchmark text whose windows are broadcast at once (some 100 MB)
SEPARATORS = r"[\x00-/:-`{-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text and an empty one after them; also before them if the text begins with a separator."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.concat(lower, F.lit(" ")), SEPARATORS)


def windows(items: DataFrame) -> DataFrame:
    """(item_id, run, word, at): all runs of WINDOW words, each with its rarest word and that word's place.

    An item of fewer words is one run, one without words none. Rarity is counted over all items;
    of equally rare words the longest is taken.
    """
    known = items.select(F.col("item_id").cast("string").alias("item_id"),
                         F.filter(words(text_or_empty()), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    runs = known.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WINDOW + 1)),
        lambda i: F.slice("words", i, WINDOW))).alias("run")).distinct()
    count = known.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("count"))
    return (runs.select("item_id", "run", F.posexplode("run").alias("at", "word")).join(count, "word")
            .groupBy("item_id", "run")
            .agg(F.min(F.struct("count", (-F.char_length("word")).alias("length"), "word", "at")).alias("rarest"))
            .select("item_id", "run", "rarest.word", "rarest.at"))


def find_items(docs: DataFrame, items: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per document (doc_id, text) with what it holds of the benchmark items (item_id, text).

    Returns doc_id, file, row, n_words, n_hit (words inside any window found), and item_ids, the sorted ids of items with a
    window found. Null and empty texts have no words and hold nothing; null item ids count as items without a name.
    """
    stored = addressed(docs.select("doc_id", "text"), scratch, "file", "row").select(
        "doc_id", "file", "row", words(text_or_empty()).alias("words"))
    chars = items.agg(F.sum(F.char_length(text_or_empty()))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    runs = scratch.keep(windows(items), "windows")
    # the empty word after each document's last word matches this row, which gives the document itself
    itself = docs.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("item_id"), F.array().cast("array<string>").alias("run"),
        F.lit("").alias("word"), F.lit(0).alias("at"))
    passes = []
    for block in range(blocks):
        part = runs.where(F.pmod(F.xxhash64("run"), F.lit(blocks)) == block)
        placed = stored.select("*", F.posexplode("words").alias("place", "word"))
        start = F.col("place") - F.col("at")
        fits = (F.get("words", start) == F.get("run", F.lit(0))) & (start >= 0)
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("run")) == F.col("run")
        last = (F.col("word") == "") & (F.col("place") == F.size("words") - 1)
        found = placed.join(F.broadcast(part.unionByName(itself) if block == 0 else part), "word").where(
            last | ((F.col("word") != "") & fits & same))
        passes.append(found.select(
            "doc_id", "file", "row", "item_id", start.alias("start"), F.size("run").alias("length"),
            F.when(last, F.size("words") - 1 - F.when(
                (F.get("words", F.lit(0)) == "") & (F.size("words") > 1), 1).otherwise(0)).alias("n_words")))
    found = scratch.keep(reduce(DataFrame.unionByName, passes), "found")
    matches = found.where("n_words is null")
    hit = (matches.select("file", "row", F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("place"))
           .distinct().groupBy("file", "row").agg(F.count("*").alias("n_hit")))
    held = matches.groupBy("file", "row").agg(
        F.sort_array(F.collect_set(F.coalesce("item_id", F.lit("")))).alias("item_ids"))
    return (found.where("n_words is not null").select("doc_id", "file", "row", F.col("n_words").cast("long").alias("n_words"))
            .join(hit.join(held, ["file", "row"]), ["file", "row"], "left")
            .select("doc_id", "file", "row", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def is_contaminated() -> Column:
    """Whether benchmark windows cover at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those of which benchmark passages make up a twentieth or more. All columns are kept."""
    scratch = Scratch(docs.sparkSession, "decontamination")
    docs = as_stored(docs, scratch)
    return without_rows(docs, find_items(docs, items, scratch).where(is_contaminated()), scratch)


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"),
                       Scratch(spark, "decontamination"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
