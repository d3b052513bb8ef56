"""Task-level streaming I/O on shared storage for file formats that Spark has no reader for."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from policylake.sources.folders import exists, make_folder, glob_paths


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return the fully qualified URI that tasks need. Fail if it exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, path)
    return glob_paths(spark, path)[0]


def task_file_name(suffix: str) -> str:
    """Return a file name that is unique to the current partition and stable across task attempts."""
    return f"shard-{TaskContext.get().partitionId():06d}{suffix}"


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    if address.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:/+", "/", address)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", address))


def open_file(address: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def published_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so failed tasks publish no partial file."""
    file_system, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
