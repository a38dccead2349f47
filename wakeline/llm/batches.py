"""Process Arrow columns with NumPy in size-bounded chunks.

String and list columns are represented as a flat array of values plus row offsets.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough that arrays using eight bytes per byte of text fit in the CPU cache.
CHUNK_BYTES = 2**17

Columns = Sequence[pa.Array | np.ndarray | list]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true flags, split at row boundaries."""
    is_boundary = np.append(mark_run_starts(flags), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(flags[boundaries[:-1]])
    return boundaries[runs], boundaries[runs + 1]


def unpack_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and row offsets; the inverse of `unpack_binary`."""
    buffers = [
        None,
        *map(pa.py_buffer, (offsets.astype(np.int64), np.ascontiguousarray(data))),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a byte matrix into one binary value."""
    return pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_matrix(column: pa.Array, width: int) -> np.ndarray:
    return unpack_binary(column)[0].reshape(-1, width)


def iter_row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most `limit` values, counting one extra per row.

    A row that exceeds the limit gets its own slice.
    """
    cumulative_size = offsets + np.arange(len(offsets))
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_size, cumulative_size[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `limit` bytes of `text`."""
    for batch in batches:
        for row_slice in iter_row_slices(unpack_binary(batch["text"])[1], limit):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns in `schema` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                arrays = list(map(to_arrow_array, columns, arrow_schema.types))
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows. Memory usage scales with `limit` or the longest text."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, limit)), schema
    )


def decoded(column: pa.Array) -> list[str]:
    """Decode a binary column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [(text or b"").decode(errors="replace") for text in column.to_pylist()]
