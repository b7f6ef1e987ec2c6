"""Helpers for passing texts to Python in size-bounded Arrow blocks and returning the results as columns."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.session import overridden

# Soft limit on block size. Texts are never split, so a block may exceed it by up to one text.
BLOCK_BYTES = 4 << 20

_RESULT_COLUMN = "_tillwatch_found"


def text_as_utf8() -> Column:
    """Return the ``text`` column as valid UTF-8 bytes. Nulls become empty and invalid sequences become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).cast("binary")


def annotate(
    df: DataFrame, schema_ddl: str, block_fn: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, overwriting existing columns with the same names.

    ``block_fn`` takes one Arrow array per input, the first of which must be binary (:func:`text_as_utf8` by default),
    and returns one array or list per output column. Each task gets its own copy of the function, so it may keep a
    cache. Only the input columns are serialized to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, count in block_ranges(batch.field(0)):
                yield record_batch(
                    arrow_schema, block_fn(*batch.slice(start, count).flatten())
                ).to_struct_array()

    # Mark the UDF nondeterministic; otherwise filters on the new columns are pushed down and evaluate it again.
    result_col = F.arrow_udf(annotate_batches, schema).asNondeterministic()(
        F.struct(*(inputs or [text_as_utf8()]))
    )
    output_cols = {name: F.col(_RESULT_COLUMN)[name] for name in schema.names}
    return (
        df.withColumn(_RESULT_COLUMN, result_col)
        .withColumns(output_cols)
        .drop(_RESULT_COLUMN)
    )


def arrow_layout(schema_ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def record_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """Build a record batch with the given schema from one array or list per column."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def block_ranges(
    values: pa.Array, target_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` for consecutive slices of a binary array, each about ``target_bytes`` in size."""
    _, bounds = flat_bytes(values)
    start = 0
    while start < len(values):
        end = min(
            int(np.searchsorted(bounds, bounds[start] + target_bytes)), len(values)
        )
        yield start, end - start
        start = end


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, and its value offsets. The array must not contain nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and value offsets; the inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment between consecutive bounds, which must cover all values. Empty segments give zero."""
    result = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = bounds[:-1] < bounds[1:]
    result[non_empty] = ufunc.reduceat(values, bounds[:-1][non_empty])
    return result


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a DataFrame that grows with the corpus is never broadcast."""
    return df.hint("merge")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes a step's shuffle files as soon as the step has written its table."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
