"""Arrow batches cut by the length of their texts, which bounds a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

_CHARACTERS_AT_ONCE = 500_000


def by_length(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """A batch's rows in turn, few enough at a time to have about the characters allowed at once."""
    begin = size = 0
    for row, length in enumerate(pc.utf8_length(batch[column]).to_pylist()):
        if row > begin and size + (length or 0) > _CHARACTERS_AT_ONCE:
            yield batch.slice(begin, row - begin)
            begin, size = row, 0
        size += length or 0
    if len(batch) > begin:
        yield batch.slice(begin)
