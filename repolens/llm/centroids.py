"""Exact k-means over integer vectors, with most distances ruled out by Ptolemy's inequality.

For any four points of Euclidean space, d(q,c) * d(p,s) >= |d(q,p) * d(c,s) - d(q,s) * d(c,p)|. The
distances of every vector q to fixed pairs of pivots p, s are stored once. In each round those of
the centroids c to the pivots give a lower bound on d(q,c) without looking at the vector, and only centroids
whose bound does not exceed the best distance found are compared exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.storage import Scratch
from repolens.sources.tables import read_table

SCALE = 256  # steps into which a unit of a component is divided
LARGEST = 1 << 27  # components are held within it, so that squared distances fit into 64 bits
PIVOT_PAIRS = 6
SLACK = 1e-9  # share by which bounds are lowered, far more than rounding can raise them

Batches = Iterator[pa.RecordBatch]


def whole_components(vector: Column, size: int) -> Column:
    """The components of a vector in steps of 1 / SCALE, rounded down; null unless it has ``size`` finite ones."""
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = (F.size(vector) == size) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(steps, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")))


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """Lists of equal length as rows."""
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of ``x`` and those of ``y`` or one vector."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def _to_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.column_stack([_squares(x, pivot) for pivot in pivots]).astype(float))


def lower_bounds(near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector and centroid a squared distance that the real one is not below.

    ``near`` has the vectors' distances to the pivots, of which two after one another are a pair.
    """
    far, bounds = _to_pivots(centroids, pivots), np.zeros((len(near), len(centroids)))
    for k in range(0, len(pivots) - 1, 2):
        between = float(np.sqrt(_squares(pivots[k : k + 1], pivots[k + 1])[0]))
        if between:
            x, y = np.outer(near[:, k], far[:, k + 1]), np.outer(near[:, k + 1], far[:, k])
            np.maximum(bounds, (np.abs(x - y) - SLACK * (x + y)) / between, out=bounds)
    return bounds * bounds * (1 - SLACK)


def nearest(vectors: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, of equally near ones the first, and its squared distance."""
    bounds = lower_bounds(near, centroids, pivots)
    own = bounds.argmin(axis=1)
    best = _squares(vectors, centroids[own])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= best) & (own != number))
        found = _squares(vectors[rows], centroid)
        closer = (found < best[rows]) | ((found == best[rows]) & (number < own[rows]))
        own[rows[closer]], best[rows[closer]] = number, found[closer]
    return own, best


def _with_pivot_distances(pivots: np.ndarray) -> Callable[[Batches], Batches]:
    """vec_id, vector -> vec_id, vector, near"""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            near = _to_pivots(_matrix(batch.column("vector")), pivots)
            ends = pa.array(np.arange(0, near.size + 1, len(pivots)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(near.ravel()))], ["vec_id", "vector", "near"])
    return run


def _sums(centroids: np.ndarray, pivots: np.ndarray) -> Callable[[Batches], Batches]:
    """vector, near -> for each cluster of the task how many vectors it has and the sums of their components"""
    def run(batches: Batches) -> Batches:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            own, _ = nearest(vectors, _matrix(batch.column("near"), float), centroids, pivots)
            np.add.at(sums, own, np.column_stack([np.ones(len(vectors), np.int64), vectors]))
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "sums"])
    return run


def _assigned(centroids: np.ndarray, pivots: np.ndarray) -> Callable[[Batches], Batches]:
    """vec_id, vector, near -> vec_id, cluster, distance"""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            own, best = nearest(_matrix(batch.column("vector")), _matrix(batch.column("near"), float), centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(own.astype(np.int32)), pa.array(best)], ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(table: DataFrame, scratch: Scratch, clusters: int = 40, rounds: int = 5, size: int = 64,
                    seed: int = 2) -> DataFrame:
    """The cluster of each vector of ``table`` (vec_id, embedding) and how tight the clusters are.

    Vectors that are null, have another number of components than ``size`` or one that is null or not
    finite are left out; repeated rows count each. Components are taken in steps of 1 / SCALE and held within LARGEST
    steps. The vectors whose ids have the smallest digests begin as centroids; a null id counts as the empty text.
    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.
    """
    whole = table.select("vec_id", whole_components(F.col("embedding"), size).alias("vector")).where("vector is not null")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    pivots = centroids[: 2 * PIVOT_PAIRS]
    kind = table.schema["vec_id"].dataType.simpleString()
    vectors = scratch.keep(whole.mapInArrow(
        _with_pivot_distances(pivots), f"vec_id {kind}, vector array<int>, near array<double>"), "vectors")
    for _ in range(rounds):
        total = [F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(size + 1)]
        moved = centroids.copy()
        for cluster, count, *sums in (vectors.select("vector", "near").mapInArrow(
                _sums(centroids, pivots), "cluster long, sums array<long>").groupBy("cluster").agg(*total).collect()):
            moved[cluster] = [int(x) // int(count) for x in sums]  # a row for each cluster at most
        if (moved == centroids).all():
            break
        centroids = moved
    placed = scratch.keep(vectors.mapInArrow(
        _assigned(centroids, pivots), f"vec_id {kind}, cluster int, distance long"), "assigned")
    scratch.drop("vectors")
    sums = {row.cluster: int(row.inertia) for row in placed.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    facts = [(cluster, inertia, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
             for cluster, inertia in sums.items()]
    return placed.join(F.broadcast(table.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
            "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every usable embedding."""
    return cluster_vectors(read_table(spark, base, "embeddings"), Scratch(spark, "centroids"))
