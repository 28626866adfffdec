"""Labelled documents: folds, the join with labels, and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5  # fold 0 is held out, the last fold calibrates, the others train
#: Labels are sent to every executor up to so many rows (some 100 MB); more are joined by a shuffle.
BROADCAST_ROWS = 4_000_000


def fold(doc_id: str = "doc_id") -> Column:
    """The fold of a document, from its id alone; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label, fold) of labelled documents outside the held-out fold.

    Repeated labels of a document count once, with the largest value; null labels are left out.
    """
    return (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold() != 0))
            .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")).withColumn("fold", fold()))


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, text, label, fold) of documents with a label; see ``known_labels`` for which."""
    known = known_labels(labels, label)
    if labels.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(known, "doc_id")


def logistic(features: np.ndarray, label: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the intercept first, fitted by Newton steps.

    The features keep their own scale. With no rows or one class the weights
    stay small and the intercept follows the share of the label.
    """
    middle, width = (features.mean(0), features.std(0) + 1e-9) if len(features) else (0.0, np.ones(features.shape[1]))
    x = np.column_stack([np.ones(len(features)), (features - middle) / width])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (label - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    scaled = weights[1:] / width
    return np.concatenate([[weights[0] - float(np.sum(scaled * middle))], scaled])


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What a logistic regression says about rows of features."""
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -700, 700)))
