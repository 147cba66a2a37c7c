"""Arrow batches cut by the bytes of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 6_000_000
HASHED_BYTES = 1_500_000  # for steps that hold several 8-byte numbers for every byte


def by_text_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``most`` bytes, one row
    at least, so that memory does not follow the length of texts times the
    rows of a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // most
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()  # a worker would keep about 100 MB while it waits


def text_of(batch: pa.RecordBatch, column: str) -> pa.StringArray:
    """A column of texts, with nulls as empty texts."""
    return pc.fill_null(batch.column(column).cast(pa.string()), "")
