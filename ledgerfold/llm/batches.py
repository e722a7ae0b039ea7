"""Arrow batch helpers that split by byte size, so that task memory usage does not depend on row length."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size, so that long runs of empty rows are also split.
ROW_BYTES = 128
MAX_ROWS_PER_SLICE = 256


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to the rows of each partition, passed as tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += ROW_BYTES + sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if buffer_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(convert_batches, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a function that takes one row's values as arguments and returns zero or more rows."""
    return map_rows(
        df, lambda rows: (result for row in rows for result in func(*row)), schema
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = (
            min(MAX_ROWS_PER_SLICE, BATCH_BYTES * len(batch) // max(batch.nbytes, 1))
            or 1
        )
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly at row boundaries into slices with about `block_bytes` in `column`, which must be non-null."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        split_points = np.linspace(
            0, end_offsets[-1], -(-end_offsets[-1] // block_bytes) + 1
        )
        for start, stop in pairwise(
            np.unique(np.searchsorted(end_offsets, split_points, side="right"))
        ):
            yield batch.slice(start, stop - start)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. The inverse of `flatten_texts`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
