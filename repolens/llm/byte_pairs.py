"""Byte-level BPE of whole text columns, cut first where no token can reach across.

Two bytes that are neighbours in no token of the vocabulary are never merged, so the text may
be cut between them. Most texts fall into word-like fragments that way, and few of them differ.
Each different fragment is encoded once, by itself, and the ids are put together in order.

The split pattern of byte-level tokenizers looks ahead after white space and knows contractions
that begin with an apostrophe. So there is no cut after white space or before an apostrophe.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.storage import text_or_empty
from repolens.llm.words import text_bytes
from repolens.session import configure
from repolens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 20  # numpy works on so many bytes of text at a time
KNOWN_FRAGMENTS = 300_000  # whose ids a process remembers (some 60 MB) before it starts afresh

#: Bytes that a byte-level vocabulary writes as the character of the same number; the others follow from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Last bytes of white space in UTF-8: ASCII controls and the space, then U+0085, U+00A0, U+1680, U+180E, U+2000 to
#: U+200A, U+2028, U+2029, U+202F, U+205F and U+3000. Other characters end in these bytes too; they only lose a cut.
SPACE_ENDS = [*range(33), *range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]


def _picked(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of all runs after one another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class BytePairs:
    """Encodes and decodes with a tokenizer file of byte-level BPE without a normalizer."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        others = [b for b in range(256) if b not in set(PRINTED)]
        byte_of = {chr(b): b for b in PRINTED} | {chr(256 + k): b for k, b in enumerate(others)}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(vocabulary.values(), default=0) + 2)  # the last one stands for unknown ids
        for token, number in vocabulary.items():
            known = all(c in byte_of for c in token)
            tokens[number] = bytes(map(byte_of.__getitem__, token)) if known else token.encode()
        self._tokens = pa.array(tokens, pa.binary())
        self._known: dict[bytes, bytes] = {}
        self._cuts = np.ones((256, 256), bool)
        for token in tokens:
            self._cuts[list(token[:-1]), list(token[1:])] = False
        self._cuts[SPACE_ENDS] = False
        self._cuts[:, [ord("'"), *range(0x80, 0xC0)]] = False  # nor inside a character

    def _fragments(self, data: np.ndarray, bounds: np.ndarray, at: int) -> np.ndarray:
        """Where the fragments from ``at`` on begin, and the end of the last, in about SLICE_BYTES."""
        width = SLICE_BYTES
        while True:
            stop = min(at + width, len(data))
            cut = self._cuts[data[at : stop - 1], data[at + 1 : stop]]
            cut[bounds[(bounds > at) & (bounds < stop)] - at - 1] = True
            edges = np.flatnonzero(cut) + at + 1
            if stop == len(data):
                return np.concatenate([[at], edges, [stop]])
            if len(edges):  # the rest belongs to the next slice
                return np.concatenate([[at], edges])
            width *= 2

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        """The ids of each fragment as 32-bit values; those of fragments seen before are remembered."""
        new = [x for x in fragments if x not in self._known]
        if len(self._known) + len(new) > KNOWN_FRAGMENTS:
            self._known, new = {}, fragments
        ids = self._tokenizer.encode_batch_fast([x.decode(errors="replace") for x in new], add_special_tokens=False)
        self._known.update((x, array("i", y.ids).tobytes()) for x, y in zip(new, ids, strict=True))
        return [self._known[x] for x in fragments]

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The ids of each text; a null or empty text has none."""
        data, bounds = text_bytes(column)
        found, before, at, total = [np.zeros(0, np.int32)], np.zeros(len(bounds), np.int64), 0, 0
        while at < len(data):
            edges = self._fragments(data, bounds, at)
            fragments = pa.Array.from_buffers(
                pa.binary(), len(edges) - 1,
                [None, pa.py_buffer((edges - at).astype(np.int32)), pa.py_buffer(data[at : edges[-1]])]).dictionary_encode()
            ids, which = self._ids_of(fragments.dictionary.to_pylist()), fragments.indices.to_numpy()
            lengths = np.array(list(map(len, ids))) // 4
            found.append(np.frombuffer(b"".join(ids), np.int32)[_picked((np.cumsum(lengths) - lengths)[which], lengths[which])])
            ends = total + np.concatenate([[0], np.cumsum(lengths[which])])
            inside = (bounds > at) & (bounds <= edges[-1])
            before[inside] = ends[np.searchsorted(edges, bounds[inside])]
            at, total = int(edges[-1]), int(ends[-1])
        return pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(np.concatenate(found)))

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The text of each list of ids. Unknown and null ids say nothing; bytes that are no UTF-8 become U+FFFD."""
        column = column.fill_null([]) if column.null_count else column
        ids = column.flatten().fill_null(-1).to_numpy()
        joined = self._tokens.take(pa.array(np.where((ids < 0) | (ids >= len(self._tokens)), len(self._tokens) - 1, ids)))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[: len(joined) + 1] if len(joined) else np.zeros(1, np.int32)
        bounds = column.offsets.to_numpy()
        texts = pa.Array.from_buffers(pa.binary(), len(column), [
            None, pa.py_buffer(ends[bounds - bounds[0]]), joined.buffers()[2] or pa.py_buffer(b"")])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The tokenizer of this process, read once."""
    return BytePairs(path)


def _file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encoded(text: Column, tokenizer: str | None = None) -> Column:
    """The ids of whole texts as array<int>; null and empty texts have none.

    The result equals that of the tokenizer over the whole text, special tokens written in it
    included. ``tokenizer`` is a tokenizer file, by default TOKENIZER in the folder TOKENIZER_DIR names.
    """
    path = _file(tokenizer)

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return byte_pairs(path).encode(column)

    return encode.asNondeterministic()(text.cast("string"))  # so Spark encodes once even where ids are used twice


def decoded(ids: Column, tokenizer: str | None = None) -> Column:
    """The texts that lists of ids stand for, special tokens included; null gives the empty text."""
    path = _file(tokenizer)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return byte_pairs(path).decode(column)

    return decode(ids.cast("array<int>"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each document the number and a digest of its ids, and a digest of the text decoded from them."""
    configure(spark)
    ids = read_table(spark, base, "documents").select("doc_id", encoded(text_or_empty()).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids")), 256).alias("decoded_sha256"))
