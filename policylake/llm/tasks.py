"""Helpers for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from policylake.llm.corpus import texts
from policylake.sources.folders import get_shared_folder, write_file

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_application_ids: set[str] = set()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, shipping this package so that executors do not need it installed.

    Sets a small Arrow batch size on the session unless one is already configured, because several
    copies of a text batch are held in memory during transfer from the JVM to Python.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "8MB")
    _ship_package(spark)
    return df.mapInArrow(partial(_run_in_task, function), schema)


def _run_in_task(function: Callable[[Batches], Batches], batches: Batches) -> Batches:
    yield from function(batches)
    # Release pooled memory: the worker is reused, and its next task may be a different workload.
    pa.default_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    if spark.sparkContext.applicationId in _shipped_application_ids:
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = f"{get_shared_folder(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    write_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_application_ids.add(spark.sparkContext.applicationId)


def select_valid_utf8_texts(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the same columns as ``texts``, replacing invalid UTF-8 in ``text`` with U+FFFD."""
    return texts(docs, *columns).withColumn("text", make_valid_utf8("text"))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        max_offset = cumulative_sizes[start] - sizes[start] + limit
        stop = max(
            int(np.searchsorted(cumulative_sizes, max_offset, "right")), start + 1
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Batches, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
