"""Arrow batches of text as byte arrays, so tasks work on whole blocks with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19


def row_key(*columns: str) -> Column:
    """A key that tells rows apart by content, null values included.

    Rows that agree in all ``columns`` share a key and thus get one common
    result, which is right for every per-document operator of this package.
    """
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts; a null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), starts


def blocks(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``size`` bytes of text: the rows, their bytes, their offsets from 0.

    A longer text is a run of its own, never cut.
    """
    data, starts = utf8(batch.column(text))
    first = 0
    while first < len(batch):
        end = int(np.searchsorted(starts, starts[first] + size, "right")) - 1
        end = min(max(end, first + 1), len(batch))
        yield batch.slice(first, end - first), data[starts[first] : starts[end]], starts[first : end + 1] - starts[first]
        first = end


def per_batch(docs: DataFrame, function, schema: str | StructType) -> DataFrame:
    """Apply ``function(record_batch) -> record batches`` to every Arrow batch of ``docs``."""

    def run(batches):
        for batch in batches:
            if len(batch):
                yield from function(batch)

    return docs.mapInArrow(run, schema)
