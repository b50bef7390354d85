"""Texts as bytes in numpy arrays, some megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_groups(batch: pa.RecordBatch, size: int, column: str = "text") -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of a batch in groups of about ``size`` bytes, a longer text on its own: the number
    of the first row, the UTF-8 bytes of all texts in a row and where each starts (and the last
    one ends). A null counts as an empty text."""
    text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    at = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last
