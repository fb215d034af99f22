"""Write named NumPy arrays to a shared folder and memory-map them from Spark tasks.

Each file is an uncompressed, single-row Arrow IPC file with one list column per array. The folder
can be on any file system that PyArrow supports.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


def _resolve(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{folder}/{name}")


def write_arrays(folder: str, suffix: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write `arrays` to a new file and return its name.

    Each task attempt generates unique file names. A file is only used once a successful attempt
    returns its name, so failed or retried tasks cannot corrupt it.
    """
    name = f"{uuid4().hex}.{suffix}"
    columns = {
        key: pa.LargeListArray.from_arrays([0, len(a)], a) for key, a in arrays.items()
    }
    batch = pa.record_batch(columns)
    filesystem, path = _resolve(folder, name)
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return name


def _fetch_to_executor(filesystem: fs.FileSystem, path: str) -> str:
    """Cache a file in the executor's `SparkFiles` root directory and return its local path."""
    local_path = Path(SparkFiles.getRootDirectory(), Path(path).name)
    if not local_path.exists():
        temp_path = f"{local_path.absolute()}.{uuid4().hex}"
        fs.copy_files(path, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, local_path)
    return str(local_path)


def open_arrays(
    folder: str, name: str, *, reused: bool = False
) -> dict[str, np.ndarray]:
    """Return read-only views of the arrays in a file.

    Files on a mounted file system are memory-mapped in place. Remote files are read into memory
    or, if many tasks will need them (`reused`), memory-mapped from a copy cached on the executor.
    """
    filesystem, path = _resolve(folder, name)
    if isinstance(filesystem, fs.LocalFileSystem):
        source = pa.memory_map(path)
    elif reused:
        source = pa.memory_map(_fetch_to_executor(filesystem, path))
    else:
        source = filesystem.open_input_file(path)
    with source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}
