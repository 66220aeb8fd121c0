"""Helpers for running numpy code in Spark tasks on size-bounded Arrow batches."""

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from offerlens.scratch import new_folder_path
from offerlens.sources.folders import resolve_hadoop_path

Batches = Iterator[pa.RecordBatch]

# Vectorized code needs dozens of bytes of memory per byte of text, so batches are split into slabs of this size.
SLAB_BYTES = 1 << 20

_SHIPPED_APP_IDS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip this package into the shared folder and register it so that executors can import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was already submitted as an archive.
    if sc.applicationId in _SHIPPED_APP_IDS or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    file_system, path = resolve_hadoop_path(
        spark, new_folder_path(spark, package_dir.name) + ".zip"
    )
    stream = file_system.create(path, False)
    stream.write(zip_buffer.getvalue())
    stream.close()
    file_system.deleteOnExit(path)
    sc.addPyFile(file_system.makeQualified(path).toString())
    _SHIPPED_APP_IDS.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_slabs(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into slabs with at most ``SLAB_BYTES`` in ``column``. An oversized row gets its own slab."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), SLAB_BYTES
        ):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise hold the largest batch's memory indefinitely.
        pa.default_memory_pool().release_unused()


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten(
    values: pa.Array, dtype: np.dtype = np.dtype(np.uint8)
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null string or binary values as a flat ``dtype`` array, along with their offsets in it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return items, (bounds - bounds[0]) // dtype.itemsize


def unflatten(items: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return the slices of ``items`` between consecutive bounds as binary values that share its memory."""
    offsets = np.asarray(bounds, np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])
