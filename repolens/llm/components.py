"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.storage import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps that only ever replace an edge by a shorter way to a
    smaller node, until the edges no longer change: each node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones. All state is a
    table of edges, so no task holds a component. Self-links keep a node known.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    state = scratch.keep(edges.select(*pair).distinct(), f"{name}-0")
    seen, step = None, 0
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            links = state.where("a > b").select(F.col("a").alias("node"), F.col("b").alias("component"))
            ends = state.select(F.col("b").alias("node")).distinct().join(links, "node", "left_anti")
            return links.unionByName(ends.withColumn("component", F.col("node")))
        seen, step = mark, step + 1
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b >= a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        state = scratch.keep(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
