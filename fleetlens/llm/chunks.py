"""Apply vectorized Python functions to a DataFrame in chunks of a few megabytes to bound task memory."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.shipping import ship_package

CHUNK_BYTES = 3 * 2**20
# Estimated overhead per row or list element, in addition to string and binary data.
_ENTRY_BYTES = 64
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk. It must return equal-length columns matching ``schema``, with any row count."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Like :func:`map_chunks`, but ``func`` iterates over a partition's chunks and can keep state between them."""
    ship_package(df.sparkSession)
    _configure_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Share one allocator so that NumPy and Arrow can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            arrays = [
                _to_arrow_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        release_unused_memory()

    return df.mapInArrow(process_batches, spark_schema)


def release_unused_memory() -> None:
    """Return freed memory to the OS. The allocators would otherwise retain it for as long as the worker is reused."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already configures a batch size.

    A batch is up to 64 MB by default, with two copies off-heap in the JVM and up to two in Python. Spark reads the
    setting at execution time, so it is not restored. The margin allows for the row that pushes a batch over the limit.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES * 9 // 10)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into non-empty slices that exceed ``CHUNK_BYTES`` by at most the size of their first row."""
    row_sizes = np.full(batch.num_rows, _ENTRY_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += _ENTRY_BYTES * pc.list_value_length(column).fill_null(
                0
            ).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // CHUNK_BYTES, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def _to_arrow_array(
    column: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
