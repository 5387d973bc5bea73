"""Small helpers for Python code that runs on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time, so that the memory of a task does not depend on the length of its documents.
CHUNK_BYTES = 2_000_000


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The texts of a string column as UTF-8."""
    return column.cast(pa.binary()).to_pylist()


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about CHUNK_BYTES of text, one row at least."""
    for batch in batches:
        first, size = 0, 0
        lengths = pc.binary_length(batch.column(column).cast(pa.binary())).to_pylist()
        for row, length in enumerate(lengths):
            size += length or 0
            if size >= CHUNK_BYTES:
                yield batch.slice(first, row + 1 - first)
                first, size = row + 1, 0
        if first < len(lengths):
            yield batch.slice(first)


def text_parts(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts of a string array as UTF-8, about CHUNK_BYTES at a time."""
    for part in chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        yield text_bytes(part.column("text"))
