"""Fill-in-the-middle training texts: the middle of a text moves to its end, behind marks.

Two cuts chosen by a digest of the row's key divide a text into prefix, middle and suffix. Each Arrow
batch becomes lists of characters, whose flat form with parent indices gives every
character its place and so its role; the characters of each role are joined to pieces again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from repolens.llm.storage import text_or_empty
from repolens.llm.words import text_bytes
from repolens.session import configure
from repolens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SLICE_BYTES = 1 << 19  # so many bytes of text are characters at a time; each takes some 50 bytes then


def _characters(data: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Texts as lists of their characters, on the same bytes."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    places = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    characters = pa.Array.from_buffers(pa.string(), len(starts), [None, places, pa.py_buffer(data)])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, bounds).astype(np.int32)), characters)


def _pieces(texts: pa.ListArray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, which end before its characters ``first``, ``second`` and the last."""
    unit, parent = pc.list_flatten(texts), pc.list_parent_indices(texts)
    ordinal = pc.subtract(pa.array(np.arange(len(unit))), pc.take(texts.offsets, parent))
    role = pc.add(*(pc.greater_equal(ordinal, pc.take(pa.array(cut), parent)).cast(pa.int8()) for cut in (first, second)))
    pieces = []
    for number in range(3):
        own = pc.equal(role, pa.scalar(number, pa.int8()))
        sizes = np.bincount(pc.filter(parent, own).to_numpy(), minlength=len(texts))
        ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(ends, pc.filter(unit, own)), ""))
    return pieces


def _pieces_of_long(data: np.ndarray, first: int, second: int) -> list[pa.Array]:
    """The same for one text of any length, a slice at a time."""
    parts, at, seen = [], 0, 0
    while at < len(data):
        stop = min(at + SLICE_BYTES, len(data))
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop -= 1
        texts = _characters(data[at:stop], np.array([0, stop - at]))
        parts.append(_pieces(texts, np.array([first - seen]), np.array([second - seen])))
        at, seen = stop, seen + len(texts.values)
    return [pa.array(["".join(part[0].as_py() for part in role)]) for role in zip(*parts, strict=True)]


def cut_texts(column: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of every text of a column; ``first`` and ``second`` count characters."""
    data, bounds = text_bytes(column)
    done, row = [[pa.array([], pa.string())] * 3], 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1)
        part = data[bounds[row] : bounds[stop]]
        if len(part) > SLICE_BYTES:
            done.append(_pieces_of_long(part, int(first[row]), int(second[row])))
        else:
            texts = _characters(part, bounds[row : stop + 1] - bounds[row])
            done.append(_pieces(texts, first[row:stop], second[row:stop]))
        row = stop
    return [pa.concat_arrays(role) for role in zip(*done, strict=True)]


@F.arrow_udf(StringType())
def _moved(text: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    moved = pc.not_equal(form, PLAIN)
    form, *cuts = (pc.filter(x, moved) for x in (form, first, second))
    prefix, middle, suffix = cut_texts(pc.filter(text, moved), *(x.to_numpy() for x in cuts))
    suffix_first = pc.equal(form, SUFFIX_FIRST)
    head = pc.if_else(suffix_first, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, ""),
                      pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, ""))
    return pc.replace_with_mask(text, moved, pc.binary_join_element_wise(head, MIDDLE, middle, ""))


def rearranged(text: Column, key: Column, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> Column:
    """A struct (n, form, prefix_chars, middle_chars, output) for each text.

    ``n`` is its number of characters. Of all texts ``percent`` in a hundred are rearranged, of these
    ``suffix_first_percent`` with the suffix first. ``seed`` and ``key`` decide, so the result is the same in
    every run and for repeated rows; a null key counts as the empty text. Null and empty texts
    and those that hold a mark stay as they are: their form is plain, their piece lengths null.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4))
    n = F.char_length(text).cast("long")
    first, second = F.least(h1 % (n + 1), h2 % (n + 1)), F.greatest(h1 % (n + 1), h2 % (n + 1))
    stays = (n == 0) | (h3 % 100 >= percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        stays |= F.contains(text, F.lit(mark))
    form = F.when(stays, PLAIN).when(h4 % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    return F.struct(n.alias("n"), form.alias("form"), F.when(~stays, first).alias("prefix_chars"),
                    F.when(~stays, second - first).alias("middle_chars"),
                    _moved(text, form, first, second).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` made ``output`` of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """How each document is cut and rearranged, with digests of the result and of the text rebuilt from it."""
    configure(spark)
    docs = read_table(spark, base, "documents")
    return docs.select("doc_id", rearranged(text_or_empty(), F.col("doc_id")).alias("r")).select(
        "doc_id", "r.n", "r.form", "r.prefix_chars", "r.middle_chars", F.sha2("r.output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("r.output"), F.col("r.form")), 256).alias("restored_sha256"))
