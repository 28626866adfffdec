"""Turns a table of documents into packed training sequences.

Toxic documents go first, then exact copies, near copies and documents that hold benchmark
passages; what is left is tokenized and packed. Each stage takes (spark, docs, folder) and its result is
written before the next one reads it, so a lost executor never repeats an earlier stage. All but the
last return the columns of the documents. The folder also holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.llm.decontamination import drop_contaminated
from repolens.llm.exact_dedup import drop_copies
from repolens.llm.packing import pack_documents
from repolens.llm.similar_texts import keep_one_of_similar
from repolens.llm.storage import Scratch
from repolens.llm.toxicity import drop_toxic
from repolens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose text a model of the labelled ones does not find toxic."""
    return drop_toxic(docs, read_table(spark, base, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose sets of five-word runs are at least four fifths alike."""
    return keep_one_of_similar(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    return drop_contaminated(docs, read_table(spark, base, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("benchmark text", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of the folder ``base``."""
    scratch, docs = Scratch(spark, "corpus"), read_table(spark, base, "documents")
    for step, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, base), f"stage-{step}")
        scratch.drop(f"stage-{step - 1}")
    return docs
