"""Groups of near-identical texts: an exact Jaccard join of word shingles.

Two texts link when their sets of word n-grams have a Jaccard similarity of at
least the threshold. Equal sets are one class, so copies cost nothing further.
Each class sorts its n-grams from rare to common and shows only the prefix that
any similar class must share a member of. Classes that show a common n-gram are
candidates if their lengths and the places of that n-gram allow enough overlap.
A sketch of each set then bounds how many n-grams two candidates differ in, so that
hardly any but similar sets are compared in full.

Large groups of near copies would give pairs by the square of their size. So
each n-gram has one hub, and each class is first compared with one of its hubs. Links found that way are
joined to components, and in a second pass only pairs between different
components are compared. No link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.components import connected_components
from repolens.llm.storage import Scratch, addressed, as_stored, without_rows
from repolens.llm.words import mix, shingle_sets
from repolens.sources.tables import read_table

BUCKET_BITS = 20  # n-grams are counted in 2 ** BUCKET_BITS buckets to order them by rarity
SLICES = 256  # parts in which the tasks' counts are added up
ACTIVE_BUCKETS = 1 << 20  # groups of sets, of which those with a candidate are looked up

Batches = Iterator[pa.RecordBatch]


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit digest of a set, as each shingle is one of some words."""
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))


def _bucket_counts(size: int) -> Callable[[Batches], Batches]:
    """text -> how many n-grams fall into each bucket, as a row for each slice of the buckets."""
    def run(batches: Batches) -> Batches:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), size)])
            counts += np.bincount((found & np.uint64(len(counts) - 1)).astype(np.int64), minlength=len(counts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array([part.tobytes() for part in np.split(counts, SLICES)])],
            ["slice", "counts"])
    return run


def _prefix(shingles: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams that a set must show, from rare to common."""
    shown = len(shingles) + (-len(shingles) * percent) // 100 + 1
    order = ranks[(shingles & np.uint64(len(ranks) - 1)).astype(np.int64)] << np.uint64(64 - BUCKET_BITS)
    order |= shingles >> np.uint64(BUCKET_BITS)
    return np.sort(np.partition(order, shown - 1)[:shown]).view(np.int64)


def _sets(size: int, ranks: np.ndarray, percent: int) -> Callable[[Batches], Batches]:
    """doc_id, text, file, row -> doc_id, file, row, n, set_id and, once in a task for each set, its sketch and prefix."""
    def run(batches: Batches) -> Batches:
        seen: set[int] = set()
        for batch in batches:
            n, ids, sketches, shown = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                key = _set_id(shingles) if len(shingles) else None
                new = key is not None and key not in seen
                seen.add(key)
                n.append(len(shingles))
                ids.append(key)
                sketches.append(_sketch(shingles) if new else None)
                shown.append(_prefix(shingles, ranks, percent) if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), batch.column("row"), pa.array(n, pa.int32()),
                 pa.array(ids, pa.int64()), pa.array(sketches, pa.binary()), pa.array(shown, pa.list_(pa.int64()))],
                ["doc_id", "file", "row", "n", "set_id", "sketch", "shown"])
    return run


def _whole_sets(size: int, active: np.ndarray) -> Callable[[Batches], Batches]:
    """text -> set_id, n and all shingles of the sets in active buckets, once in a task for each set."""
    def run(batches: Batches) -> Batches:
        seen: set[int] = set()
        for batch in batches:
            n, ids, sets = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                key = _set_id(shingles) if len(shingles) else None
                if key is not None and active[key & (ACTIVE_BUCKETS - 1)] and key not in seen:
                    seen.add(key)
                    n.append(len(shingles))
                    ids.append(key)
                    sets.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n, pa.int32()), pa.array(sets, pa.binary())], ["set_id", "n", "shingles"])
    return run


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit for each part of the hash space: whether an odd number of shingles fall there.

    A shingle that only one of two sets has changes one bit, so the sets differ in at least as many
    shingles as their sketches differ in bits. There are at least as many bits as shingles.
    """
    bits = 1 << max(6, (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _add_slices(batches: Batches) -> Batches:
    """Adds up the counts of all rows of a slice."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["slice", "counts"])


def _least_overlap(n1: int, n2: int, percent: int) -> int:
    """How many shingles two similar sets of these sizes share at least."""
    return -(-percent * (n1 + n2) // (100 + percent))


def _sketches_allow(x: memoryview, y: memoryview, n1: int, n2: int, percent: int) -> bool:
    """Suffix filter: whether two sets with these sketches can be similar."""
    p, q = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    q = np.bitwise_xor.reduce(q.reshape(-1, len(p)))  # the larger sketch with as few parts as the smaller
    return int(np.bitwise_count(p ^ q).sum()) <= n1 + n2 - 2 * _least_overlap(n1, n2, percent)


def _sets_similar(x: memoryview, y: memoryview, n1: int, n2: int, percent: int) -> bool:
    shared = np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)
    return len(shared) >= _least_overlap(n1, n2, percent)


def _pairs_where(test: Callable[..., bool], percent: int) -> Callable[[Batches], Batches]:
    """a, b, x, y, n1, n2 -> the pairs a, b that pass ``test``."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            n1, n2 = batch.column("n1").to_pylist(), batch.column("n2").to_pylist()
            keep = [test(p.as_buffer(), q.as_buffer(), m, n, percent)
                    for p, q, m, n in zip(batch.column("x"), batch.column("y"), n1, n2, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _may_link(p: str, q: str, percent: int) -> Column:
    """Length and positional filter for two sets that show the same n-gram."""
    n1, n2, at1, at2 = (F.col(f"{x}.{c}").cast("long") for c in ("n", "at") for x in (p, q))
    overlap = F.least(n1 - at1, n2 - at2)
    return ((100 * F.least(n1, n2) >= percent * F.greatest(n1, n2))
            & ((100 + percent) * overlap >= percent * (n1 + n2)))


def link_texts(docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """One row per document with the group that its links reach.

    ``size`` words make a shingle; two documents link when the Jaccard similarity
    of their shingle sets is at least ``percent`` / 100. Returns doc_id, file, row,
    n_shingles and component_id, the smallest doc_id of the group. A null or empty
    text has no shingles and links with nothing. Null ids count as larger than others.
    """
    work = Scratch(docs.sparkSession, "links")  # tables that only this function reads
    stored = addressed(docs.select("doc_id", F.col("text").cast("string").alias("text")), scratch, "file", "row")
    counted = (stored.select("text").mapInArrow(_bucket_counts(size), "slice int, counts binary")
               .repartition("slice").mapInArrow(_add_slices, "slice int, counts binary")
               .orderBy("slice").toPandas())  # 8 MB, however many rows there are
    counts = np.frombuffer(b"".join(counted["counts"]) or bytes(8 << BUCKET_BITS), np.int64)
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    sets = work.keep(stored.mapInArrow(
        _sets(size, ranks, percent), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, file long, row long, n int, "
                                     "set_id long, sketch binary, shown array<long>"), "sets")

    shown = sets.where(F.col("shown").isNotNull()).select("set_id", "n", F.posexplode("shown").alias("at", "token"))
    shared = (shown.groupBy("token").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
              .where("first != last").select("token"))
    shared_shown = work.keep(shown.join(shared, "token", "left_semi"), "shared")
    hubs = shared_shown.groupBy("token").agg(F.min(F.struct("at", (-F.col("n")).alias("less"), "set_id", "n")).alias("hub"))
    posts = work.keep(shared_shown.join(hubs, "token").select("token", F.struct("set_id", "n", "at").alias("p"), "hub"), "posts")
    work.drop("shared")
    bucket = F.col("set_id").bitwiseAND(ACTIVE_BUCKETS - 1)

    def passing(pairs: DataFrame, column: str, test: Callable[..., bool], name: str) -> DataFrame:
        active = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).select(bucket.alias("bucket")).distinct()
        if column == "sketch":
            chosen = sets.where("sketch is not null").select("set_id", "n", "sketch").join(
                F.broadcast(active), bucket == F.col("bucket"), "left_semi")
        else:
            used = np.zeros(ACTIVE_BUCKETS, bool)
            used[active.toArrow()["bucket"].to_numpy()] = True
            chosen = stored.select("text").mapInArrow(_whole_sets(size, used), "set_id long, n int, shingles binary")
        chosen = work.keep(chosen.dropDuplicates(["set_id"]), f"{name}-sets")
        both = (pairs.join(chosen.select(F.col("set_id").alias("a"), F.col("n").alias("n1"), F.col(column).alias("x")), "a")
                .join(chosen.select(F.col("set_id").alias("b"), F.col("n").alias("n2"), F.col(column).alias("y")), "b"))
        passed = work.keep(both.mapInArrow(_pairs_where(test, percent), "a long, b long"), name)
        work.drop(f"{name}-sets")
        return passed

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = work.keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                          f"{name}-pairs")
        likely = passing(pairs, "sketch", _sketches_allow, f"{name}-likely")
        work.drop(f"{name}-pairs")
        return passing(likely, "shingles", _sets_similar, name)

    # each set is first compared with one hub only, the one it shows most n-grams of
    near_hub = verified(posts.where(F.col("p.set_id") != F.col("hub.set_id")).where(_may_link("p", "hub", percent))
                        .groupBy(F.col("p.set_id").alias("a"), F.col("hub.set_id").alias("b")).agg(F.count("*").alias("common"))
                        .groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b")), "hub-links")
    groups = work.keep(connected_components(near_hub, work, "first"), "groups")

    def group_of(column: str) -> DataFrame:
        return groups.select(F.col("node").alias(column), F.col("component").alias(f"{column}_group"))

    known = (posts.select("token", "p", F.col("p.set_id").alias("own"), F.col("hub.set_id").alias("main"))
             .join(group_of("own"), "own", "left").join(group_of("main"), "main", "left")
             .select("token", "p", F.coalesce("own_group", "own").alias("own"),
                     F.coalesce("main_group", "main").alias("main")))
    apart = known.where("own != main").select("token", F.col("p").alias("q"), F.col("own").alias("other"))
    across = (known.join(apart, "token").where(F.col("own") != F.col("other")).where(_may_link("p", "q", percent))
              .select(F.col("p.set_id").alias("a"), F.col("q.set_id").alias("b")))
    more = verified(across, "other-links")
    groups = work.keep(connected_components(near_hub.unionByName(more), work, "last"), "all-groups")

    members = sets.select("doc_id", "file", "row", F.col("n").cast("long").alias("n_shingles"), "set_id")
    members = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = scratch.keep(members.join(smallest, "component", "left").select(
        "doc_id", "file", "row", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component"),
        "result")
    work.drop()
    return result


def keep_one_of_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-identical texts: the first by doc_id, then as stored.

    Texts without words stay. All columns are kept.
    """
    scratch = Scratch(docs.sparkSession, "similar-texts")
    docs = as_stored(docs, scratch)
    linked = link_texts(docs, size, percent, scratch).where("component is not null")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")
    first = linked.groupBy("component").agg(F.min(place).alias("first")).select("first.file", "first.row")
    return without_rows(docs, linked.join(first, ["file", "row"], "left_anti"), scratch)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each document its number of word triples and the group of documents that share nine in ten of them."""
    linked = link_texts(read_table(spark, base, "documents"), 3, 90, Scratch(spark, "similar-texts"))
    return linked.select("doc_id", "n_shingles", "component_id")
