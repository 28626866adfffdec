"""Whole text columns as runs of bytes of bounded length, for models that read bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from repolens.llm.words import text_bytes

SPAN_BYTES = 1 << 19


def spans(column: pa.Array, overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, bounds, rows) of runs of texts that together hold about SPAN_BYTES.

    ``bounds`` has where each text begins in ``bytes``, and the end; ``rows`` its place in the
    column. A longer text comes in several parts that overlap by ``overlap`` bytes, so
    a window of overlap + 1 bytes is always whole in some part. Empty texts are left out.
    """
    data, ends = text_bytes(column)
    row, rows = 0, len(ends) - 1
    while row < rows:
        stop = min(max(row + 1, int(np.searchsorted(ends, ends[row] + SPAN_BYTES, side="right")) - 1), rows)
        if stop == row + 1 and ends[stop] - ends[row] > SPAN_BYTES:
            for at in range(int(ends[row]), int(ends[stop]) - overlap, SPAN_BYTES - overlap):
                part = data[at : min(at + SPAN_BYTES, int(ends[stop]))]
                yield part, np.array([0, len(part)]), np.array([row])
        else:
            full = np.flatnonzero(np.diff(ends[row : stop + 1]))
            if len(full):
                bounds = np.append(ends[row + full], ends[stop]) - ends[row]
                yield data[ends[row] : ends[stop]], bounds, row + full
        row = stop
