"""Hadoop file system helpers and shared staging storage for intermediate tables."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from policylake.session import is_local

# Folders tracked for cleanup. This process only ever deletes paths that it generated itself.
_open_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("open_scopes", default=())
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _matches(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    return len(_matches(spark, pattern)) > 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    return [status.getPath().toString() for status in _matches(spark, pattern)]


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    return {
        status.getPath().toString(): status.getLen()
        for status in _matches(spark, pattern)
    }


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move_folder(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot move {path} to {new_path}")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _delete_managed_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


class Draft:
    """Context manager for a hidden staging folder that is deleted on exit unless published."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._name = f".draft-{uuid.uuid4().hex}"
        self._published = False
        self.path = f"{parent}/{self._name}"

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._published:
            self.delete()

    def publish(self, target: str) -> bool:
        """Rename the draft, which must be non-empty, to ``target``. Return False if that exists."""
        if exists(self._spark, target):
            return False
        move_folder(self._spark, self.path, target)
        # If the target was created concurrently, the draft is now nested inside it, still hidden.
        self._published = not exists(
            self._spark, nested_path := f"{target}/{self._name}"
        )
        self.path = target if self._published else nested_path
        return self._published

    def delete(self) -> None:
        _delete_managed_folder(self._spark, self.path)


@cache
def _create_temporary_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="policylake-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which all executors can reach.

    Only a local session may leave that unset. It gets a temporary folder for the process's life.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _create_temporary_folder().name
    return root.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, registered for cleanup with any open scopes."""
    path = f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    for scope_paths in _open_scopes.get():
        scope_paths.append(path)
    return path


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the work folders allocated in the block. Results must be saved elsewhere."""
    scope_paths: list[str] = []
    token = _open_scopes.set((*_open_scopes.get(), scope_paths))
    try:
        yield
    finally:
        _open_scopes.reset(token)
        for path in scope_paths:
            _delete_managed_folder(spark, path)


def staged(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in a work folder and read them back.

    Unlike caching, this survives executor loss. Unlike checkpointing, it gives the optimiser
    accurate size statistics and allows column pruning.
    """
    path = work_folder(rows.sparkSession, "staged")
    rows.write.parquet(path)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _staged_folders[staged_df] = path
    return staged_df


def delete_staged_tables(*tables: DataFrame) -> None:
    """Delete tables returned by ``staged``. They must not be read afterwards."""
    for table in tables:
        _delete_managed_folder(table.sparkSession, _staged_folders.pop(table))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
