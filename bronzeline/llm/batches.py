"""Arrow batches in parts of bounded size, for operators that work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that an operator works on at a time.
PART_BYTES = 1 << 20


def text_parts(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most ``most`` bytes of text each; a longer text is a part of its own."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        end = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < len(end):
            before = end[start - 1] if start else 0
            stop = max(int(np.searchsorted(end, before + most, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop
