"""Packing of tokenized documents into training sequences of a fixed length.

Only lengths matter for packing, and there are no more lengths than a sequence has
tokens. So the driver packs a histogram: it fills a sequence greedily with the longest
pieces that fit, then replaces the shortest by two unpacked pieces that use its
room better, and repeats that pattern for as many pieces as there are. Every piece finds
its sequence from its rank among the pieces of its length, on the executors.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.storage import Scratch
from repolens.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
KNOWN_WORDS = 300_000  # words whose ids a process remembers (some 60 MB) before it starts afresh

Batches = Iterator[pa.RecordBatch]


class Encoder:
    """Ids of UTF-8 texts as little-endian 32-bit values, by a tokenizer that drops white space and case.

    Each different word is tokenized once and remembered. That gives the ids of the whole text, as no
    token holds a space or a line break, or both a letter and the full stops or commas after it.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._ids: dict[bytes, bytes] = {b"": b""}

    def encode(self, text: bytes) -> bytes:
        words = text.replace(b"\n", b" ").split(b" ")
        if text.isascii():
            if b"<|" not in text:  # special tokens, which begin so, do have a case
                words = text.lower().replace(b"\n", b" ").split(b" ")
        elif b"<|" not in text:  # a capital and an accent after it are composed before the tokenizer drops the case
            words = [word.lower() if word.isascii() else word for word in words]
        ids = self._ids
        if new := [word for word in set(words) if word not in ids]:
            if len(ids) > KNOWN_WORDS:
                ids.clear()
                ids[b""], new = b"", list(set(words))
            self._learn(new)
        return b"".join(map(ids.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        parts = {}
        for word in words:
            core = word.rstrip(b".,")
            parts[word] = (core, word[len(core) :]) if core[-1:].isalpha() else (word, b"")
        new = [part for part in {part for pair in parts.values() for part in pair} if part not in self._ids]
        found = self._tokenizer.encode_batch_fast([part.decode() for part in new], add_special_tokens=False)
        self._ids.update((part, np.array(x.ids, "<u4").tobytes()) for part, x in zip(new, found, strict=True))
        self._ids.update((word, self._ids[core] + self._ids[end]) for word, (core, end) in parts.items())


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this process, which keeps the words it knows from task to task."""
    return Encoder(path)


def _pieces(path: str, capacity: int) -> Callable[[Batches], Batches]:
    """doc_id, text -> a row for each piece, with its rank among those of its length in this task."""
    def run(batches: Batches) -> Batches:
        known, task = encoder(path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int, int, int]] = []
            for row, text in enumerate(batch.column("text")):
                ids = known.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row, piece, at // 4, length, zlib.crc32(part), int(seen[length])))
                    seen[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)),
                 *map(pa.array, columns[2:]), pa.array(np.full(len(rows), task, np.int64))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "rank", "task"])
    return run


class Plan(NamedTuple):
    """For each run of ranks of one length: where it begins, its first sequence and its place there."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _longest(left: np.ndarray) -> np.ndarray:
    """For each room the longest length with pieces left that fits; 0 if none does."""
    return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))


def _two_fit(left: np.ndarray, room: int) -> tuple[int, int]:
    """Two lengths with pieces left whose sum is the largest that fits in ``room``; zeros if there are none."""
    fits, first = _longest(left), np.flatnonzero(left[: room // 2 + 1])
    if not len(first):
        return 0, 0
    second = fits[room - first]
    second = np.where((second == first) & (left[first] < 2), 0, second)
    first, second = first[second > 0], second[second > 0]
    best = int(np.argmax(first + second)) if len(first) else -1
    return (int(first[best]), int(second[best])) if best >= 0 else (0, 0)


def pack_lengths(counts: np.ndarray, capacity: int) -> Plan:
    """Pack ``counts[length]`` pieces of each length into sequences of ``capacity`` tokens."""
    left, taken = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    runs, sequences = [], 0
    while left.any():
        pattern: list[int] = []
        room = capacity
        while length := int(_longest(left)[room]):
            many = min(int(left[length]), room // length)
            pattern += [length] * many
            left[length] -= many
            room -= many * length
        while room:
            shortest = pattern[-1]
            a, b = _two_fit(left, room + shortest)
            if a + b <= shortest:
                break
            pattern[-1:] = sorted((a, b), reverse=True)
            pattern.sort(reverse=True)
            left[a] -= 1
            left[b] -= 1
            left[shortest] += 1
            room -= a + b - shortest
        used, need = np.unique(pattern, return_counts=True)
        copies = 1 + int((left[used] // need).min())
        left[used] -= need * (copies - 1)
        offset = 0
        for length in pattern:
            runs.append((length, taken[length], sequences, offset))
            taken[length] += copies
            offset += length
        sequences += copies
    table = np.array(runs, np.int64).reshape(-1, 4)
    return Plan(*table[np.lexsort((table[:, 1], table[:, 0]))].T)


def _place(plan: Plan) -> Callable[[Batches], Batches]:
    """Rows with length and rank as their last columns -> sequence_id and offset in their stead."""
    starts = (plan.length << 48) + plan.rank

    def run(batches: Batches) -> Batches:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(starts, (length << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(plan.sequence[at] + rank - plan.rank[at]), pa.array(plan.offset[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where the tokens of each document (doc_id, text) go.

    A document is its ids and END_ID; a null or empty text is END_ID alone. One longer than
    ``capacity`` is cut. Returns per piece doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. ``tokenizer`` is a tokenizer file, by default TOKENIZER in the folder TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = Scratch(docs.sparkSession, "packing").keep(
        docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
            _pieces(path, capacity), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, rank long, "
                                     "task long"), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in by_task.groupBy("length").agg(F.sum("pieces")).collect():  # a row for each length at most
        counts[length] = count
    ranked = pieces.join(starts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank")).alias("rank"))
    return ranked.mapInArrow(
        _place(pack_lengths(counts, capacity)),
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document's tokens in sequences of CAPACITY tokens."""
    return pack_documents(read_table(spark, base, "documents"))
