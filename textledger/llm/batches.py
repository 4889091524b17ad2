"""Small helpers for functions that Spark calls with Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Text that is worked on at once in a Python worker.
STEP_BYTES = 4_000_000


def small_steps(batches: Iterable[pa.RecordBatch], column: str, step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``step_bytes`` of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * step_bytes / max(step_bytes, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as Python strings, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]
