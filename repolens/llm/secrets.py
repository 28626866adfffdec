"""Finds credentials in whole texts and tells live ones from examples by who has them.

Three patterns always count. Any other long mixed run of letters and digits is only a
candidate: the collection shows how many owners have the same value. One that a single
owner has looks live and is reported, however often it occurs there; one that several have
is an example that people copied.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.byte_spans import SPAN_BYTES
from repolens.llm.storage import Scratch
from repolens.llm.words import text_bytes
from repolens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "run")  # in the order in which spans at one place are listed
ASSIGN = re.compile(rb"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
NAMES = (b"passw", b"secret", b"token", b"api")  # one of them is in every text that ASSIGN matches
LEAST_VALUE, LEAST_HEX, LEAST_RUN = 12, 16, 24  # characters
MOST_OWNERS = 1  # that have a live credential

_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_RUN = np.array([chr(b).isalnum() and b < 128 or b in b"+/_-" for b in range(256)])
_HEX_REST, _RUN_REST = re.compile(rb"[0-9a-f]*"), re.compile(rb"[A-Za-z0-9+/_-]*")

Batches = Iterator[pa.RecordBatch]


def _long_runs(inside: np.ndarray, least: int) -> np.ndarray:
    """(start, end) of the longest runs of true values that have at least ``least``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    runs = edges.reshape(-1, 2)
    return runs[runs[:, 1] - runs[:, 0] >= least]


def find_spans(text: np.ndarray) -> list[tuple[int, int, int, bytes]]:
    """(start, kind, end, value) of one text given as UTF-8 bytes; places count characters."""
    found, raw = [], text.tobytes()
    lower = raw.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(raw) if len(m[2]) >= LEAST_VALUE]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(raw)]
    for kind, inside, rest, least in ((2, _HEX, _HEX_REST, LEAST_HEX), (3, _RUN, _RUN_REST, LEAST_RUN)):
        begin = 0
        while begin < len(text):  # part by part; a part ends where the run that crosses its border does
            end = rest.match(raw, min(begin + SPAN_BYTES, len(text))).end()
            found += [(int(a), kind, int(b), raw[a:b]) for a, b in _long_runs(inside[text[begin:end]], least) + begin]
            begin = end
    base = [(a, b) for a, kind, b, _ in found if kind < 3]
    found = sorted(x for x in found if x[1] < 3 or _is_mixed(x[3]) and not any(a < x[2] and x[0] < b for a, b in base))
    if found and not text.max() < 128:
        place = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
        found = [(int(place[a]), kind, int(place[b]), value) for a, kind, b, value in found]
    return found


def _is_mixed(value: bytes) -> bool:
    """Whether a run has what random keys have and words, numbers and paths have not."""
    digits = sum(c in b"0123456789" for c in value)
    return digits >= 4 and len(value) - digits >= 8 and value.count(b"/") <= 2


def _scan(batches: Batches) -> Batches:
    """doc_id, owner, text -> doc_id, owner, spans, base_sha256."""
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        spans, digests = [], []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            found = find_spans(data[a:b])
            spans.append([{"start": s, "kind": k, "end": e, "value": hashlib.sha256(v).digest()[:16]} for s, k, e, v in found])
            digests.append(hashlib.sha256(
                ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e, _ in found if k < 3).encode()).hexdigest())
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("owner"), pa.array(spans, kind), pa.array(digests)],
            ["doc_id", "owner", "spans", "base_sha256"])


def scan_secrets(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per document (doc_id, owner, text) with its credentials.

    Returns doc_id, base_sha256 (a digest of the spans of the three fixed patterns) and spans, an array of
    (start, kind, end) sorted by start and kind. A null text is empty; rows without an owner have one owner together.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = scratch.keep(
        docs.select("doc_id", F.coalesce(F.col("owner").cast("string"), F.lit("")).alias("owner"),
                    F.col("text").cast("string").alias("text"))
        .mapInArrow(_scan, f"doc_id {kind}, owner string, spans array<struct<start: int, kind: int, end: int, "
                           "value: binary>>, base_sha256 string")
        .withColumn("row", F.monotonically_increasing_id()), "found")
    candidates = (found.select("row", "owner", F.explode("spans").alias("span")).where("span.kind = 3")
                  .select("row", "owner", "span", F.col("span.value").alias("value")))
    live = (candidates.select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners"))
            .where(F.col("owners") <= MOST_OWNERS).select("value"))
    place = F.struct("span.start", "span.kind", "span.end")
    added = candidates.join(live, "value", "left_semi").groupBy("row").agg(F.collect_list(place).alias("added"))
    base = F.transform(F.filter("spans", lambda s: s["kind"] < 3),
                       lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.join(added, "row", "left").select(
        "doc_id", "base_sha256", F.sort_array(F.when(F.col("added").isNull(), base).otherwise(
            F.concat(base, "added"))).alias("spans"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The credentials in every document, with the document's source as the owner."""
    docs = read_table(spark, base, "documents").select("doc_id", F.col("source").alias("owner"), "text")
    found = scan_secrets(docs, Scratch(spark, "secrets"))
    names = F.array(*map(F.lit, KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    text = F.transform("spans", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return found.select("doc_id", *counts, "base_sha256", F.concat_ws(",", text).alias("spans"))
