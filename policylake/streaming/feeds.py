"""Replay stored tables as streams to backfill a streaming job's tables from historical data."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from policylake.events import EventType
from policylake.operators.percentiles import quantile_bucket
from policylake.sources import schemas
from policylake.sources.dataset import Dataset
from policylake.sources.folders import make_folder, glob_paths, move_folder, work_folder
from policylake.sources.journal import is_journal
from policylake.sources.store import EventStore

NUM_BATCHES = 3


def _build_split_writer(
    df: DataFrame, row_count: int, num_batches: int
) -> DataFrameWriter:
    """Build a writer that emits enough files for each batch to use all cores, without a shuffle."""
    num_files = num_batches * df.sparkSession.sparkContext.defaultParallelism
    return df.write.option("maxRecordsPerFile", math.ceil(row_count / num_files))


def prepare_stream_source(
    spark: SparkSession, path: str, schema: str, num_batches: int = NUM_BATCHES
) -> tuple[str, int]:
    """Return the path to stream a Parquet table from and the number of files per batch.

    The table is read in place, unless it has too few files and must be split first.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < num_batches:
        path = work_folder(spark, "feed")
        _build_split_writer(df, df.count(), num_batches).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return path, math.ceil(len(df.inputFiles()) / num_batches)


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a whole Parquet table as a stream of several micro-batches, in no particular order."""
    source_dir, files_per_batch = prepare_stream_source(spark, path, schema)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_dir)


def read_event_stream(dataset: Dataset, event_type: EventType) -> DataFrame:
    if is_journal(dataset.spark, dataset.path(event_type.table)):
        return EventStore(dataset.spark, dataset.root).follow_events(event_type)
    return stream_table(
        dataset.spark,
        dataset.path(event_type.table),
        schemas.raw_event_schema(event_type),
    )


def read_message_stream(dataset: Dataset) -> DataFrame:
    return stream_table(dataset.spark, dataset.messages_path, schemas.MESSAGES)


class StagedStreamSource:
    """A file source at ``path`` that receives staged rows one ``batch_col`` value at a time.

    Staging copies the data, so use it only for jobs whose result depends on arrival order.
    """

    def __init__(self, df: DataFrame, batch_col: Column) -> None:
        self._spark = df.sparkSession
        self._folder = work_folder(df.sparkSession, "feed")
        writer = _build_split_writer(
            df.withColumn("delivery", batch_col), df.count(), NUM_BATCHES
        )
        writer.partitionBy("delivery").parquet(f"{self._folder}/waiting")
        make_folder(self._spark, f"{self._folder}/inbox")
        self.path = f"{self._folder}/inbox/*"

    def deliver(self, batch_id: int) -> None:
        for staged_dir in glob_paths(
            self._spark, f"{self._folder}/waiting/delivery={batch_id}"
        ):
            move_folder(self._spark, staged_dir, f"{self._folder}/inbox/{batch_id}")


def stage_batches(df: DataFrame, batch_col: Column) -> Iterator[str]:
    """Publish ``NUM_BATCHES`` staged batches in order, yielding the source path after each."""
    source = StagedStreamSource(df, batch_col)
    for batch_id in range(NUM_BATCHES):
        source.deliver(batch_id)
        yield source.path


def topic_order_bucket(messages: DataFrame) -> Column:
    """Return a batch id column that orders messages by partition, then by offset."""
    return quantile_bucket(
        messages, expr("msg_partition * pow(2, 64) + msg_offset"), NUM_BATCHES
    )
