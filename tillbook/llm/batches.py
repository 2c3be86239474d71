"""Utilities for applying NumPy functions to a DataFrame's Arrow batches in size-bounded slices."""

import ctypes
import io
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import lengths_to_offsets, run_starts
from tillbook.sources import files
from tillbook.sources.workspace import create_scratch_folder

# Output batch columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Target size of a text slice. Intermediate arrays use roughly 50x this much memory.
SLICE_BYTES = 1 << 18

# Fixed per-row overhead, which bounds the row count of a slice even when all texts are empty.
_ROW_SIZE = 128
_PACKAGE_NAME = __name__.partition(".")[0]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields columns, casting them to the output schema."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, output_schema) for columns in func(batches)
        )
        release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: Sequence[str] = ("text",),
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices holding about ``slice_size`` bytes or elements in the ``sized_by`` columns."""
    return map_batches(
        df,
        lambda batches: map(func, slice_batches(batches, sized_by, slice_size)),
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: Sequence[str], slice_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_size`` bytes or elements. Only a slice's last row can overshoot."""
    for batch in batches:
        row_sizes = sum(_value_sizes(batch[name]) for name in sized_by) + _ROW_SIZE
        starts = run_starts(lengths_to_offsets(row_sizes)[:-1] // slice_size)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
    min_rows: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no contiguous group spans multiple batches.

    ``find_group_starts`` returns the index of each group's first row. Small batches are coalesced up to ``min_rows``.
    """
    buffered: list[pa.RecordBatch] = []
    n_buffered, flush_threshold = 0, min_rows
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered > flush_threshold:
            combined = pa.concat_batches(buffered)
            if last_group_start := int(find_group_starts(combined)[-1]):
                yield combined.slice(0, last_group_start)
            buffered = [combined.slice(last_group_start)]
            n_buffered = n_buffered - last_group_start
            flush_threshold = max(min_rows, 2 * n_buffered)
    if n_buffered:
        yield pa.concat_batches(buffered)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(_value_sizes(lists))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_python_strings(values: pa.Array) -> list[str]:
    """Convert an array without nulls to Python strings. Invalid UTF-8, which Spark allows, is replaced with U+FFFD."""
    return [
        value.decode(errors="replace")
        for value in values.cast(pa.large_binary()).to_pylist()
    ]


def release_unused_memory() -> None:
    """Return freed memory to the OS so that a long-lived process does not stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without having it installed."""
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(_PACKAGE_NAME), _PACKAGE_NAME
            ):
                archive.writestr(name, source)
        path = f"{create_scratch_folder(spark, 'code')}/{_PACKAGE_NAME}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _value_sizes(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)
