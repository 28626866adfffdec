"""Word and shingle hashes of whole text columns, computed with numpy.

Texts are read as the UTF-8 bytes that Arrow already holds, so no Python
string is made per word. A word is a longest run of bytes outside a set of
ASCII separators; A-Z count as a-z. Each word gets a 64-bit hash that depends
on its bytes alone, so hashes agree between tasks and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20  # numpy works on so many bytes of text at a time

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _ODD, np.uint64)
    down = np.full(size, _ODD_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=4)
def _byte_values(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether it separates words, and its value in the hash (a-z for A-Z)."""
    codes = np.arange(256)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return np.isin(codes, list(separators)), mix(lower.astype(np.uint64) + np.uint64(1))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts after one another, and the offsets where each begins; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, separators: bytes = SPACES) -> np.ndarray:
    """One hash for each word of one text, in order."""
    is_separator, _ = _byte_values(separators)
    out, at = [], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        if end < len(data):  # end the chunk where a word ends
            gaps = np.flatnonzero(is_separator[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                end = next((i for i in range(end, len(data)) if is_separator[data[i]]), len(data))
        out.append(_hash_words(data[at:end], np.array([0, end - at]), separators)[0])
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _edges(data: np.ndarray, bounds: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of several texts start and end, and for each text the index of its first word."""
    inside = ~_byte_values(separators)[0][data]
    joined = np.zeros(len(data), bool)  # inside, and so is the byte before it in the same text
    joined[1:] = inside[1:] & inside[:-1]
    joined[bounds[:-1][bounds[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~joined)
    last = inside.copy()
    last[:-1] &= ~joined[1:]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def _prefix_sums(data: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sums of weighted byte values, whose differences give the hash of any part, and the factors for that."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(separators)[1][data] * up[: len(data)], out=sums[1:])
    return sums, down


def _hash_words(data: np.ndarray, bounds: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, and for each text the index of its first word."""
    starts, ends, first = _edges(data, bounds, separators)
    sums, down = _prefix_sums(data, separators)
    return mix((sums[ends] - sums[starts]) * down[starts]), first


def texts_of_words(column: pa.Array, separators: bytes = SPACES) -> Iterator[np.ndarray]:
    """The word hashes of each text of an Arrow string column, text by text; null has none."""
    for hashes, first in _slices(column, separators):
        yield from (hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True))


def _slices(column: pa.Array, separators: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of runs of texts of about CHUNK_BYTES, with the index of each text's first word."""
    data, bounds = text_bytes(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        stop = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(row + 1, stop), rows)
        part = data[bounds[row] : bounds[stop]]
        if stop == row + 1:
            hashes = word_hashes(part, separators)
            yield hashes, np.array([0, len(hashes)])
        else:
            yield _hash_words(part, bounds[row : stop + 1] - bounds[row], separators)
        row = stop


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = mix(runs + words[k : k + len(runs)] + np.uint64(width))
    return runs


def shingle_sets(column: pa.Array, size: int, separators: bytes = SPACES) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words is one run; a null text or one without words has none.
    """
    for hashes, first in _slices(column, separators):
        runs = _runs(hashes, size)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(runs[a : b - size + 1] if b - a >= size else _runs(hashes[a:b], b - a) if b > a else runs[:0])


def stem_hashes(data: np.ndarray, bounds: np.ndarray, separators: bytes,
                widths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """For the words of several texts, hashes of their first ``widths`` bytes and of all of them.

    Returns an array with a row for each width and one for whole words, and for each text the
    index of its first word. A shorter word is its own stem; hashes of different rows differ.
    """
    starts, ends, first = _edges(data, bounds, separators)
    sums, down = _prefix_sums(data, separators)
    stops = [np.minimum(starts + width, ends) for width in widths] + [ends]
    rows = [mix((sums[stop] - sums[starts]) * down[starts] + np.uint64(k)) for k, stop in enumerate(stops)]
    return np.stack(rows), first
