"""Process text in size-limited blocks so that task memory does not grow with the input."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 1 << 10

# Takes a block of values and returns one sequence per output column.
BlockFunction = Callable[[pa.Array], Iterable[Sequence]]


def whole_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_computed_columns(
    df: DataFrame, value: Column, schema: str, start: Callable[[], BlockFunction]
) -> DataFrame:
    """Add the columns in ``schema``, computed from a non-null string or binary column.

    ``start`` creates the block function and is called once per non-empty task. Only ``value`` is
    sent to the Python worker.
    """
    output_schema = arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for values in batches:
            for block in block_slices(values):
                func = func or start()
                yield pa.record_batch(
                    list(func(values[block])), schema=output_schema
                ).to_struct_array()

    result = compute_columns(value)
    return df.withColumns({name: result[name] for name in output_schema.names})


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    ddl: str,
    payload_col: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each partition, limiting input and output batch sizes.

    ``payload_col`` is the string or binary column that accounts for most of an output row's size.
    """
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            b[i : i + BLOCK_ROWS] for b in batches for i in range(0, len(b), BLOCK_ROWS)
        )
        results, size = [], 0
        for result in func(row for block in blocks for row in block.to_pylist()):
            results.append(result)
            size += len(result[payload_col] or b"")
            if size >= BLOCK_BYTES or len(results) == BLOCK_ROWS:
                yield pa.RecordBatch.from_pylist(results, schema)
                results, size = [], 0
        yield pa.RecordBatch.from_pylist(results, schema)

    return df.mapInArrow(process_partition, ddl)


def block_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices within the block limits. An oversized value gets its own block."""
    offsets = to_numpy_buffers(values)[1]
    start = 0
    while start < len(values):
        stop_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def to_numpy_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an Arrow string or binary array."""
    _, offsets, data = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``items`` at the given element offsets."""
    byte_offsets = (np.asarray(offsets) * items.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)
