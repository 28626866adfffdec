"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary documents.

A word is a path from its first bytes over a longer stem to the whole word. In each class every
step has a Kneser-Ney probability: its discounted count there, and a share of what discounting set
free. That share is the same for both classes, by the number of contexts the step occurs in. So a
rare word says little by itself and counts as its stem does, and an unknown one as its longest known stem.

A document's two log-likelihoods are compared per word, over all words and over those that are far
likelier in toxic documents. A logistic regression on documents that no count comes from turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.byte_spans import spans
from repolens.llm.labels import FOLDS, fold, known_labels, labelled, logistic
from repolens.llm.storage import Scratch, addressed, as_stored, without_rows
from repolens.llm.words import stem_hashes
from repolens.sources.tables import read_table

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
STEMS = (5, 7)  # bytes
DISCOUNT = 0.75
MUCH_LIKELIER = 2.0  # log-likelihood ratio from which a word counts as typical of toxic documents
BLOCK_UNITS = 1 << 22  # words and stems, some 50 MB, sent to the tasks at a time; more take further passes
CALIBRATION_ROWS = 20_000  # labelled documents for the logistic regression, chosen by a hash of their ids

Batches = Iterator[pa.RecordBatch]


def _count(batches: Batches) -> Batches:
    """text, label -> unit, its parent, level, occurrences in both classes, and a bit for each of 64 groups of words before it."""
    for batch in batches:
        label = batch.column("label").to_numpy()
        for data, bounds, rows in spans(batch.column("text"), 0):
            units, first = stem_hashes(data, bounds, SEPARATORS, STEMS)
            toxic = np.repeat(label[rows], np.diff(first)).astype(np.int64)
            before = np.roll(units[-1], 1)
            before[first[:-1][np.diff(first) > 0]] = 0  # nothing stands before the first word of a text
            context = np.uint64(1) << (before & np.uint64(63))
            for level, row in enumerate(units):
                order = np.argsort(row, kind="stable")
                unit = row[order]
                starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1])[: len(unit)])
                if len(starts):
                    all_of, bad = np.diff(np.append(starts, len(unit))), np.add.reduceat(toxic[order], starts)
                    parent = units[level - 1][order][starts] if level else np.zeros(len(starts), np.uint64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(unit[starts].view(np.int64)), pa.array(parent.view(np.int64)),
                         pa.array(np.full(len(starts), level, np.int32)), pa.array(bad), pa.array(all_of - bad),
                         pa.array(np.bitwise_or.reduceat(context[order], starts).view(np.int64))],
                        ["unit", "parent", "level", "toxic", "ordinary", "contexts"])


def _weight(side: str) -> Column:
    """The share of a class's probability below a parent that discounting sets free."""
    total = F.col(f"{side}_all")
    return F.when(total > 0, DISCOUNT * F.col(f"{side}_kinds") / total).otherwise(1.0)


def _likelihood(side: str) -> Column:
    """Kneser-Ney probability of a unit below its parent in one class."""
    own = F.when(F.col(side) > 0, (F.col(side) - DISCOUNT) / F.col(f"{side}_all")).otherwise(0.0)
    return own + _weight(side) * F.col("contexts") / F.col("contexts_all")


def log_ratios(counted: DataFrame, scratch: Scratch) -> DataFrame:
    """(unit, stem, ratio) for every word and stem in labelled documents (text, label).

    ``ratio`` is the log of how much likelier a word is in toxic documents if ``unit`` is the longest part of it that is
    known; unknown words have the ratio 0. ``stem`` is the unit's first stem.
    """
    counts = scratch.keep(
        counted.select("text", "label").mapInArrow(
            _count, "unit long, parent long, level int, toxic long, ordinary long, contexts long")
        .groupBy("level", "unit", "parent").agg(
            F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
            F.bit_count(F.bit_or("contexts")).alias("contexts")), "counts")
    below = counts.groupBy("parent").agg(
        *(F.sum(c).alias(f"{c}_all") for c in ("toxic", "ordinary", "contexts")),
        *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")))
    free = F.log(_weight("toxic")) - F.log(_weight("ordinary"))
    above = F.broadcast(below.where("parent = 0")).select("*", F.lit(None).cast("long").alias("stem"), (-free).alias("path"))
    known = []
    for level in range(len(STEMS) + 1):
        step = F.log(_likelihood("toxic")) - F.log(_likelihood("ordinary"))
        path = scratch.keep(counts.where(F.col("level") == level).join(above, "parent").select(
            "unit", F.coalesce("stem", "unit").alias("stem"), (F.col("path") + step).alias("path")), f"level-{level}")
        if level < len(STEMS):
            above = path.withColumnRenamed("unit", "parent").join(below, "parent")
            known.append(above.select(F.col("parent").alias("unit"), "stem", (F.col("path") + free).alias("ratio")))
        else:
            known.append(path.withColumnRenamed("path", "ratio"))
    return reduce(DataFrame.unionByName, known)


def _measure(units: np.ndarray, ratios: np.ndarray, keys: list[str]) -> Callable[[Batches], Batches]:
    """keys, text -> keys, words, the sum of all words' ratios and of what exceeds MUCH_LIKELIER, for words known here"""
    order = np.argsort(units)
    units, ratios = units[order], np.append(ratios[order], np.float32(0))

    def run(batches: Batches) -> Batches:
        for batch in batches:
            words, total, excess = np.zeros(batch.num_rows, np.int64), *np.zeros((2, batch.num_rows))
            for data, bounds, rows in spans(batch.column("text"), 0):
                found, first = stem_hashes(data, bounds, SEPARATORS, STEMS)
                ratio = np.zeros(found.shape[1], np.float32)
                for row in found:  # from the shortest stem to the whole word
                    at = np.searchsorted(units, row)
                    known = units[np.minimum(at, len(units) - 1)] == row if len(units) else np.zeros(len(row), bool)
                    ratio[known] = ratios[at[known]]
                np.add.at(words, rows, np.diff(first))
                for sums, values in ((total, ratio), (excess, np.maximum(ratio - MUCH_LIKELIER, 0))):
                    ends = np.append(0.0, np.cumsum(values, dtype=float))
                    np.add.at(sums, rows, ends[first[1:]] - ends[first[:-1]])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(key) for key in keys), pa.array(words), pa.array(total), pa.array(excess)],
                [*keys, "words", "total", "excess"])
    return run


def measure_documents(docs: DataFrame, keys: list[str], ratios: DataFrame) -> DataFrame:
    """``keys``, mean and typical for each row of ``docs`` (keys, text): the mean ratio of its words, and how much of it
    words typical of toxic documents make up. Both are null without words.

    Rows are measured against one block of the ratios after another. The parts of a word are in one block.
    """
    kinds = ", ".join(f"{key} {docs.schema[key].dataType.simpleString()}" for key in keys)
    blocks, passes = 1 + ratios.count() // BLOCK_UNITS, []
    for block in range(blocks):
        part = (ratios.where(F.pmod("stem", F.lit(blocks)) == block)
                .select("unit", F.col("ratio").cast("float").alias("ratio")).toArrow())
        measure = _measure(part["unit"].to_numpy().view(np.uint64), part["ratio"].to_numpy(), keys)
        passes.append(docs.select(*keys, "text").mapInArrow(measure, f"{kinds}, words long, total double, excess double"))
    sums = reduce(DataFrame.unionByName, passes)
    if blocks > 1:
        sums = sums.groupBy(*keys).agg(F.max("words").alias("words"), F.sum("total").alias("total"), F.sum("excess").alias("excess"))
    words = F.nullif("words", F.lit(0))
    return sums.select(*keys, (F.col("total") / words).alias("mean"), F.sqrt(F.col("excess") / words).alias("typical"))


def score_documents(docs: DataFrame, labels: DataFrame, scratch: Scratch, label: str = "toxic") -> DataFrame:
    """doc_id, file, row and score for each document (doc_id, text), by a model of those that ``labels`` names.

    Texts without words score 0, null and empty ones included; so do all texts if there are no labelled documents of both
    classes to learn from. Repeated rows get equal scores.
    """
    counted = labelled(docs, labels, label).where(F.col("fold") < FOLDS - 1)
    ratios = scratch.keep(log_ratios(counted, scratch), "ratios")
    stored = addressed(docs.select("doc_id", F.col("text").cast("string").alias("text")), scratch, "file", "row")
    measured = scratch.keep(measure_documents(stored, ["doc_id", "file", "row"], ratios), "measured")
    every = max(1, labels.count() // (CALIBRATION_ROWS * FOLDS))
    last = known_labels(labels, label).where((F.col("fold") == FOLDS - 1) & (F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0))
    rows = measured.where("mean is not null").join(last, "doc_id").select("mean", "typical", "label").toArrow().to_pandas()
    score = F.lit(0.0)
    if rows["label"].nunique() == 2:
        start, mean, typical = map(float, logistic(rows[["mean", "typical"]].to_numpy(), rows["label"].to_numpy(float)))
        score = F.coalesce(1 / (1 + F.exp(-(start + mean * F.col("mean") + typical * F.col("typical")))), score)
    return measured.select("doc_id", "file", "row", score.alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose text scores 0.5 or more. All columns are kept; null and empty texts stay."""
    scratch = Scratch(docs.sparkSession, "toxicity")
    docs = as_stored(docs, scratch)
    return without_rows(docs, score_documents(docs, labels, scratch).where("score >= 0.5"), scratch)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, by a model of the labelled ones outside the held-out fold."""
    scored = score_documents(read_table(spark, base, "documents"), read_table(spark, base, "labels"), Scratch(spark, "toxicity"))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
