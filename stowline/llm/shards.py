"""Direct file I/O from tasks, for formats that Spark has no reader or writer for.

Paths must be reachable from every executor through pyarrow: a shared mount, HDFS, S3, GCS or Azure.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import TypeVar

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext

Label = TypeVar("Label")


def open_for_reading(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _resolve_path(path)
    return fs.open_input_file(fs_path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly `length` bytes starting at `offset`."""
    data = file.read_at(length, offset)
    if len(data) != length:
        raise EOFError(f"The file ends before byte {offset + length}")
    return data


def write_shards(
    records: Iterable[tuple[Label, bytes]], folder: str, suffix: str, shard_bytes: int
) -> Iterator[tuple[str, list[tuple[Label, int, int]]]]:
    """Write records contiguously to shards of about `shard_bytes`. Must run inside a task.

    Yields each shard's path with the label, offset and length of its records. A shard is written to a hidden
    temporary file, then renamed using its partition ID and checksum. This makes retries idempotent: a retried
    task neither duplicates a shard nor changes one that another attempt has reported.
    """
    fs, dir_path = _resolve_path(folder)
    records = iter(records)
    for shard_index, first_record in enumerate(records):
        fs.create_dir(dir_path)
        temp_path = f"{dir_path}/_{uuid.uuid4().hex}"
        checksum = xxhash.xxh3_64()
        entries, offset = [], 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1024 * 1024
        ) as stream:
            for label, data in chain([first_record], records):
                stream.write(data)
                checksum.update(data)
                entries.append((label, offset, len(data)))
                offset += len(data)
                if offset >= shard_bytes:
                    break
        filename = f"{TaskContext.get().partitionId():06d}-{shard_index:04d}-{checksum.hexdigest()}{suffix}"
        fs.move(temp_path, f"{dir_path}/{filename}")
        yield f"{folder.rstrip('/')}/{filename}", entries


class SpillFile:
    """A temporary file under `folder` for spilling a task's Arrow batches. It is deleted when the `with` block exits."""

    def __init__(self, folder: str, schema: pa.Schema):
        self._files, dir_path = _resolve_path(folder)
        self._files.create_dir(dir_path)
        self._name = f"{dir_path}/spill-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(self._name)
        self._writer = pa.ipc.new_stream(
            self._stream, schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
        )

    def __enter__(self) -> "SpillFile":
        return self

    def __exit__(self, *_) -> None:
        self._stream.close()
        self._files.delete_file(self._name)

    def write(self, batch: pa.RecordBatch) -> None:
        """Append a batch to the file."""
        self._writer.write_batch(batch)

    def read(self) -> Iterator[pa.RecordBatch]:
        """Close the writer and yield the spilled batches."""
        self._writer.close()
        self._stream.close()
        with self._files.open_input_stream(self._name) as stream:
            yield from pa.ipc.open_stream(stream)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to a pyarrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", path))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
