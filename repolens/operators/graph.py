"""The package dependency graph and iterative computations over it.

Edges come from valid current manifests that declare a string ``name``: an
edge from that name to every package of its runtime ``dependencies``. All
manifests declaring a name contribute; repeats count once; self-loops are
dropped.

Every traversal is a loop of DataFrame joins that stops when nothing new is
found. The state of each round is checkpointed to the session's checkpoint
folder, which cuts the lineage and lets a lost executor be recovered from the
last round instead of from the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators.dependencies import dependency_edges, edges_of_manifests, manifests
from repolens.operators.snapshots import latest_snapshots
from repolens.session import checkpoint_root

SET_WORDS = 16  # numbers of 64 bits that together hold a set of repositories
SET_SIZE = 64 * SET_WORDS
SETS_AT_ONCE = 4  # sets of repositories that are searched for together; more take more disk, fewer more searches
DAMPING = 0.85
TOLERANCE = 1e-10


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def _freed_shuffles(spark: SparkSession):
    """Within it, the shuffle files of each query go when it ends, instead of when the driver collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def package_graph(files: DataFrame) -> DataFrame:
    """Distinct edges (src, dst) between packages, from the current trees' manifests."""
    m = manifests(files).where(F.col("valid") & F.col("name").isNotNull())
    e = edges_of_manifests(m).where(F.col("section") == "dependencies")
    return e.select(F.col("name").alias("src"), F.col("package").alias("dst")).where(
        F.col("src") != F.col("dst")
    ).distinct()


def runtime_start_sets(files: DataFrame) -> DataFrame:
    """Per repository: the distinct packages of its runtime dependency edges (repo, package)."""
    e = dependency_edges(files).where(F.col("section") == "dependencies")
    return e.select("repo", "package").distinct()


def _numbered_repos(files: DataFrame) -> DataFrame:
    """Every repository with a place of its own: (repo, block, place), ``SET_SIZE`` places to a block."""
    number = F.monotonically_increasing_id()
    repos = _materialize(latest_snapshots(files).select("repo").select("repo", number.alias("_n")))
    return repos.select("repo", F.floor(F.col("_n") / SET_SIZE).alias("block"), (F.col("_n") % SET_SIZE).cast("int").alias("place"))


def _joint_set(column: str) -> Column:
    """The union of the sets of a group; the empty set if it has none."""
    return F.array(*(F.coalesce(F.bit_or(F.get(column, F.lit(k))), F.lit(0).cast("long")) for k in range(SET_WORDS)))


def reachable_from(starts: DataFrame, graph: DataFrame, keep: Callable[[DataFrame], DataFrame] = _materialize) -> DataFrame:
    """Breadth-first search for many repositories at once: (package, block, repos, dist).

    ``starts`` holds (package, block, place) at distance 0. ``repos`` is the set, one bit for each place, of
    the block's repositories whose shortest path to the package has length ``dist``, so the many
    repositories that reach the same packages share rows. Each round passes the sets that are new
    along the edges and keeps the repositories that had not reached a package before.
    ``keep`` stores the rows of a round and reads them again.
    """
    own = F.transform(F.sequence(F.lit(0), F.lit(SET_WORDS - 1)), lambda word: F.when(
        word == F.floor(F.col("place") / 64), F.expr("shiftleft(1L, place % 64)")).otherwise(F.lit(0).cast("long")))
    frontier = keep(starts.select("package", "block", own.alias("repos")).groupBy("package", "block")
                    .agg(_joint_set("repos").alias("repos")).withColumn("dist", F.lit(0)))
    rounds = [frontier]
    edges = graph.select(F.col("src").alias("package"), "dst")
    for step in count(1):
        passed = frontier.join(edges, "package").select(F.col("dst").alias("package"), "block", "repos")
        known = _union(rounds).select("package", "block", F.col("repos").alias("known"))
        both = passed.unionByName(known, allowMissingColumns=True).groupBy("package", "block").agg(
            _joint_set("repos").alias("repos"), _joint_set("known").alias("known"))
        new = both.select("package", "block", F.zip_with(
            "repos", "known", lambda x, y: x.bitwiseAND(F.bitwise_not(y))).alias("repos"), F.lit(step).alias("dist"))
        frontier = keep(new.where(F.exists("repos", lambda x: x != 0)))
        if frontier.isEmpty():
            break
        rounds.append(frontier)
    return _union(rounds)


def _count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """block, dist, repos -> block, dist, place, packages: how many of the sets hold each place."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy().astype(np.int64) for name in ("block", "dist")], axis=1)
        order = np.lexsort(keys.T)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        sets = batch.column("repos").flatten().to_numpy().reshape(-1, SET_WORDS)[order].astype("<i8")
        bits = np.unpackbits(sets.view(np.uint8), axis=1, bitorder="little")
        packages = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        group, place = np.nonzero(packages)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[first][group, 0]), pa.array(keys[first][group, 1].astype(np.int32)), pa.array(place.astype(np.int32)),
             pa.array(packages[group, place])], ["block", "dist", "place", "packages"])


def _reached_packages(files: DataFrame, summarize: Callable[[DataFrame], DataFrame] = lambda reached: reached) -> tuple[
        DataFrame, DataFrame]:
    """All repositories with their places, and what ``summarize`` makes of the packages that they reach.

    Most packages may be reached by most repositories. So a few sets of repositories are searched for at a time, and only
    their summaries are kept: the disk that is needed grows with the packages, not also with the repositories.
    """
    spark = files.sparkSession
    with _freed_shuffles(spark):
        repos = _numbered_repos(files)
        starts = _materialize(runtime_start_sets(files).join(repos, "repo").select("package", "block", "place"))
        graph = _materialize(package_graph(files))
        blocks = sorted(row.block for row in repos.select("block").distinct().collect())
        found = []
        for first in range(0, len(blocks) or 1, SETS_AT_ONCE):
            folder = f"{checkpoint_root(spark)}/package_search-{uuid4().hex}"

            def keep(rows: DataFrame, folder: str = folder) -> DataFrame:
                path = f"{folder}/{uuid4().hex}"
                rows.write.parquet(path)
                return spark.read.schema(rows.schema).parquet(path)

            some = starts.where(F.col("block").isin(blocks[first:first + SETS_AT_ONCE]))
            found.append(_materialize(summarize(reachable_from(some, graph, keep))))
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return repos, _union(found)


def _union(parts: list[DataFrame]) -> DataFrame:
    """Union of the checkpointed rounds (each is small and already written)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dependency_closure(files: DataFrame) -> DataFrame:
    """Per repository: direct runtime packages, packages reachable through the graph, and greatest depth."""
    def count_packages(reached: DataFrame) -> DataFrame:
        counts = reached.select("block", "dist", "repos").mapInArrow(_count_places, "block long, dist int, place int, packages long")
        return counts.groupBy("block", "place").agg(
            F.sum(F.when(F.col("dist") == 0, F.col("packages"))).alias("direct"),
            F.sum("packages").alias("closure"),
            F.max("dist").alias("depth"),
        )

    repos, g = _reached_packages(files, count_packages)
    return repos.join(g, ["block", "place"], "left").select(
        "repo",
        F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
        F.coalesce("closure", F.lit(0)).cast("long").alias("closure"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
    )


def compromise_impact(files: DataFrame) -> DataFrame:
    """Per package that a repository reaches: repositories that declare it, that reach it, and their share of all."""
    size = F.aggregate("repos", F.lit(0).cast("long"), lambda n, x: n + F.bit_count(x))
    repos, counts = _reached_packages(files, lambda reached: reached.groupBy("package").agg(
        F.coalesce(F.sum(F.when(F.col("dist") == 0, size)), F.lit(0)).cast("long").alias("direct_repos"),
        F.sum(size).alias("reached_repos")))
    return counts.groupBy("package").agg(
        F.sum("direct_repos").alias("direct_repos"), F.sum("reached_repos").alias("reached_repos"),
    ).withColumn("share", F.col("reached_repos") / F.lit(repos.count()))


def distance_to_targets(targets: DataFrame, graph: DataFrame) -> DataFrame:
    """(package, depth): fewest edges from each package to any target package (targets at 0).

    A reverse breadth-first search from the targets along incoming edges.
    """
    frontier = _materialize(targets.select("package").distinct().withColumn("depth", F.lit(0)))
    rounds = [frontier]
    rev = _materialize(graph.select(F.col("dst").alias("package"), F.col("src").alias("prev")))
    for step in count(1):
        known = _union(rounds)
        nxt = (
            frontier.join(rev, "package")
            .select(F.col("prev").alias("package"))
            .distinct()
            .join(known.select("package"), "package", "left_anti")
            .withColumn("depth", F.lit(step))
        )
        nxt = _materialize(nxt)
        if nxt.isEmpty():
            break
        rounds.append(nxt)
        frontier = nxt
    return _union(rounds)


def transitive_exposure(files: DataFrame, advisories: DataFrame) -> DataFrame:
    """Per repository: declared packages that are vulnerable, exposed through the graph, and the nearest depth."""
    vulnerable = advisories.select("package").distinct()
    depth = distance_to_targets(vulnerable, package_graph(files))
    declared = dependency_edges(files).select("repo", "package").distinct()
    j = declared.join(depth, "package", "left")
    g = j.groupBy("repo").agg(
        F.count(F.when(F.col("depth") == 0, 1)).alias("direct_vulnerable"),
        F.count(F.col("depth")).alias("exposed"),
        (F.min("depth") + 1).cast("int").alias("min_depth"),
    )
    return latest_snapshots(files).select("repo").join(g, "repo", "left").select(
        "repo",
        F.coalesce("direct_vulnerable", F.lit(0)).cast("long").alias("direct_vulnerable"),
        F.coalesce("exposed", F.lit(0)).cast("long").alias("exposed"),
        "min_depth",
    )


def pagerank(graph: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of every edge end: (package, rank), ranks summing to 1.

    Each round a node passes ``damping`` of its rank equally along its
    out-edges; nodes without out-edges spread ``damping`` of theirs over all
    nodes; every node also gets (1 - damping) / N. Rounds repeat until the
    sum of absolute changes is below ``tolerance``.
    """
    graph = _materialize(graph)
    nodes = graph.select(F.col("src").alias("package")).union(graph.select(F.col("dst").alias("package"))).distinct()
    outdeg = graph.groupBy(F.col("src").alias("package")).agg(F.count(F.lit(1)).alias("outdeg"))
    nodes = _materialize(nodes.join(outdeg, "package", "left").fillna(0, ["outdeg"]))
    n = nodes.count()
    if n == 0:
        return nodes.select("package", F.lit(0.0).alias("rank"))
    edges = _materialize(graph.join(outdeg.withColumnRenamed("package", "src"), "src"))
    ranks = _materialize(nodes.select("package", "outdeg", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("outdeg") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for _ in count():
        contrib = (
            edges.join(ranks.select(F.col("package").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("package"))
            .agg(F.sum(F.col("rank") / F.col("outdeg")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("package", "outdeg", F.col("rank").alias("_old")).join(contrib, "package", "left").select(
            "package", "outdeg", "_old",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
        )
        new = _materialize(new)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("change"),
            F.sum(F.when(F.col("outdeg") == 0, F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        ranks = new.drop("_old")
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            break
    return ranks.select("package", "rank")


def package_rank(files: DataFrame) -> DataFrame:
    """PageRank of packages in the dependency graph of the current trees."""
    return pagerank(package_graph(files))
