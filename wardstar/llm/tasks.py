"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wardstar.runtime.scratch import create_scratch_dir

Batches = Iterable[pa.RecordBatch]

_shipped_to = WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        scratch_dir = create_scratch_dir(spark, "code")
        zip_path = scratch_dir / f"{scratch_dir.name}.zip"
        zip_path.create_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.qualified())
        _shipped_to.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package to the workers first."""

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused, so release Arrow's unused memory before another operator runs.
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split `sizes` into index ranges that each total at most `max_size` or hold a single item."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def rebatch_by_text_size(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most `max_bytes` of `text`. An oversized document gets its own slice."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of `values` into an Arrow binary array, split at `offsets`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(array: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Invert `to_binary`, returning a zero-copy view of the values and their offsets."""
    array = array.cast(pa.binary())
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(array) + 1, 4 * array.offset
    )
    offsets = (byte_offsets - byte_offsets[0]).astype(np.int64) // np.dtype(
        dtype
    ).itemsize
    return np.frombuffer(data_buffer, dtype, offsets[-1], byte_offsets[0]), offsets
