"""Files on shared storage, written and read from inside tasks.

A path is either a URI that PyArrow can open (``hdfs://``, ``s3://``, ``gs://``, ``file://``) or a
folder that is mounted alike on all machines. A file appears whole or not at all, so a task that is
lost or run twice does no harm.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^file:/+", "/", re.sub(r"^s3[an]:", "s3:", path))
    return (
        (fs.LocalFileSystem(), path)
        if path.startswith("/")
        else fs.FileSystem.from_uri(path)
    )


@contextmanager
def creating(path: str) -> Iterator[pa.NativeFile]:
    """A stream whose content takes the name ``path`` once the block has ended well."""
    system, target = _resolve(path)
    folder = target.rpartition("/")[0]
    draft = f"{folder}/.{uuid.uuid4().hex}.tmp"
    system.create_dir(folder)
    with system.open_output_stream(draft) as stream:
        yield stream
    system.move(draft, target)


def open_file(path: str) -> pa.NativeFile:
    """The file, for random access. A mounted one is memory-mapped, so reads copy nothing."""
    system, name = _resolve(path)
    mounted = isinstance(system, fs.LocalFileSystem)
    return pa.memory_map(name) if mounted else system.open_input_file(name)


def write_batch(
    path: str, batch: pa.RecordBatch, compression: pa.Codec | None = None
) -> None:
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with creating(path) as stream, pa.ipc.new_file(
        stream, batch.schema, options=options
    ) as writer:
        writer.write_batch(batch)


def read_batch(path: str) -> pa.RecordBatch:
    with open_file(path) as file:
        return pa.ipc.open_file(
            file, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).get_batch(0)


def write_arrays(path: str, arrays: Sequence[np.ndarray]) -> None:
    """Store flat arrays of any lengths in one file, for `map_arrays`."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    write_batch(
        path, pa.record_batch(columns, names=[str(n) for n in range(len(columns))])
    )


def mmap_arrays(path: str) -> Iterator[np.ndarray]:
    """Read-only views of the stored arrays. A file that cannot be mapped is fetched."""
    return (column.values.to_numpy() for column in read_batch(path).columns)


def unique_file_ids() -> Iterator[int]:
    """Numbers for files, which no other task or attempt of this application will get."""
    first = TaskContext.get().taskAttemptId() << 24
    return iter(range(first, first + (1 << 24)))
