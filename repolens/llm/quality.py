"""Quality scores from a small convolutional network over the bytes of whole texts.

Learned filters slide over every byte. Each overlapping chunk keeps the
largest answer of each filter and combines them into one number; the mean and the
lowest number over all chunks of a document become its probability of being good text.
The network is trained with numpy on a bounded sample of labelled documents;
scoring runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.labels import FOLDS, fold, labelled, logistic, probability
from repolens.llm.storage import free_name, quoted
from repolens.llm.words import text_bytes
from repolens.sources.tables import read_table

FILTERS = 16
WIDTH = 4  # bytes under a filter
STRIDE = 128  # a chunk is two strides long and overlaps the next by one
BLOCK = 64 * STRIDE  # bytes that numpy handles at a time
TRAINING_ROWS = 6_000  # labelled documents that the network is trained on
CALIBRATION_ROWS = 10_000  # labelled documents for the final logistic regression
TRAINING_CHUNKS = 4  # evenly spaced chunks of each training document
EPOCHS = 8

Batches = Iterator[pa.RecordBatch]


def _sample_chunks(batches: Batches) -> Batches:
    """text, label, order -> TRAINING_CHUNKS chunks of the text as one binary value, label, order; a short text is repeated."""
    size = 2 * STRIDE
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        out = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            text = data[a:b] if b - a >= size else np.resize(np.append(data[a:b], np.uint8(10)), size)
            starts = np.linspace(0, len(text) - size, TRAINING_CHUNKS).astype(int)
            out.append(b"".join(text[s : s + size].tobytes() for s in starts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(out, pa.binary()), batch.column("label"), batch.column("order")], ["chunks", "label", "order"])


class QualityModel:
    """``tables[k][byte]`` is what a byte at place k under the filters adds to the answer of each filter."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.tables = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.mix = random.normal(0, 0.1, FILTERS).astype(np.float32)
        self.bias = np.float32(0)
        self.weights = np.zeros(3)

    def answers(self, data: np.ndarray) -> np.ndarray:
        """What each filter answers at each place of the last axis of ``data``."""
        places = data.shape[-1] - WIDTH + 1
        out = self.tables[0][data[..., :places]]
        for k in range(1, WIDTH):
            out += self.tables[k][data[..., k : k + places]]
        return out

    def fit(self, chunks: np.ndarray, label: np.ndarray, seed: int = 0) -> None:
        """Adam steps on the logistic loss; ``chunks`` is (documents, chunks, bytes).

        Only the place with a filter's largest answer gets its gradient. Both labels weigh the same in total.
        """
        random = np.random.default_rng(seed)
        weight = np.where(label == 1, 0.5 / max(label.mean(), 1e-3), 0.5 / max(1 - label.mean(), 1e-3))
        values = [self.tables, self.mix, self.bias * np.ones(1, np.float32)]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(EPOCHS):
            for rows in np.array_split(random.permutation(len(label)), max(1, len(label) // 64)):
                if not len(rows):
                    continue
                part = chunks[rows]
                answers = self.answers(part)
                at = answers.argmax(2)
                top = np.take_along_axis(answers, at[:, :, None], 2)[:, :, 0]
                logit = (top @ self.mix).mean(1) + values[2][0]
                error = (weight[rows] * (1 / (1 + np.exp(-logit)) - label[rows]) / len(rows)).astype(np.float32)
                share = error / part.shape[1]
                slopes = [np.zeros_like(self.tables), np.einsum("d,dcf->f", share, top), np.array([error.sum()])]
                d, c, f = np.indices(at.shape)
                for k in range(WIDTH):
                    np.add.at(slopes[0][k], (part[d, c, at + k], f), share[d] * self.mix[f])
                step += 1
                for value, slope, m, v in zip(values, slopes, first, second, strict=True):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.bias = values[2][0]

    def features(self, column: pa.Array) -> np.ndarray:
        """Mean and lowest chunk value of each text; a text shorter than a filter is padded with line breaks."""
        data, bounds = text_bytes(column)
        out = np.zeros((len(column), 2))
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            tops = []
            for at in range(a, max(b, a + 1), BLOCK):
                part = data[at : min(at + BLOCK + WIDTH - 1, b)]
                if at > a and len(part) < WIDTH:
                    break
                if len(part) < WIDTH:
                    part = np.append(part, np.full(WIDTH - len(part), 10, np.uint8))
                answers = self.answers(part)
                tops.append(np.maximum.reduceat(answers, np.arange(0, len(answers), STRIDE)))
            top = np.concatenate(tops)
            if len(top) > 1:
                top = np.maximum(top[:-1], top[1:])
            values = top @ self.mix + self.bias
            out[row] = values.mean(), values.min()
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return probability(self.features(column), self.weights)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit the network on TRAINING_ROWS and the final regression on CALIBRATION_ROWS labelled documents at most."""
    known, model = labelled(docs, labels, label), QualityModel()
    order = F.xxhash64("doc_id")
    total = max(1, labels.count())

    def sample(rows: DataFrame, share: float, most: int, work: Callable[[Batches], Batches], schema: str) -> pd.DataFrame:
        # a hash keeps about twice the rows wanted before the exact cut; only what ``work`` makes of their texts is sorted
        kept = rows.where(F.pmod(order, F.lit(1_000_000)) < int(min(1.0, 2 * most / (share * total)) * 1_000_000))
        return (kept.select("text", "label", order.alias("order")).mapInArrow(work, f"{schema}, label int, order long")
                .orderBy("order").limit(most).toPandas())

    trained = sample(known.where(F.col("fold") < FOLDS - 1), 0.6, TRAINING_ROWS, _sample_chunks, "chunks binary")
    if len(trained):
        chunks = np.frombuffer(b"".join(trained["chunks"]), np.uint8).reshape(len(trained), TRAINING_CHUNKS, 2 * STRIDE)
        model.fit(chunks, trained["label"].to_numpy(np.float32))

    def features(batches: Batches) -> Batches:
        for batch in batches:
            x = model.features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column("label"), batch.column("order")],
                ["mean", "lowest", "label", "order"])

    held = sample(known.where(F.col("fold") == FOLDS - 1), 0.2, CALIBRATION_ROWS, features, "mean double, lowest double")
    model.weights = logistic(held[["mean", "lowest"]].to_numpy(), held["label"].to_numpy(float))
    return model


def text_scores(score: Callable[[pa.Array], np.ndarray]) -> Column:
    """The score of each whole text of the column ``text``, computed on Arrow batches."""
    @F.arrow_udf("double")
    def scored(text: pa.Array) -> pa.Array:
        return pa.array(score(text))

    return scored(F.col("text").cast("string"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` whose whole text scores at least ``least``. All columns are kept; null and empty texts are scored as one line break."""
    name = free_name(docs, "quality")
    scored = docs.withColumn(name, text_scores(train(docs, labels).score))
    return scored.where(F.col(name) >= least).select(*map(quoted, docs.columns))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, by a model of labelled ones outside the held-out fold."""
    docs = read_table(spark, base, "documents")
    model = train(docs, read_table(spark, base, "labels"))
    return docs.select("doc_id", (fold() == 0).alias("held_out"), text_scores(model.score).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
