"""Helpers for starting and stopping streaming queries.

Every ``start_*`` function accepts a trigger ``interval``, such as "30 seconds", to run until
stopped. Without one, the query processes all available input and then terminates.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from policylake.session import is_local, unless_configured
from policylake.sources.folders import cached

# Late events are always accepted, so state is never evicted and must be kept off the heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query from its checkpoint. The query keeps the config it starts with."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # Each partition commits state every batch, so the default 200 is too many for one machine.
    local_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    shuffle_config = local_config if is_local(spark) else {}
    with unless_configured(spark, ROCKSDB_STATE_STORE_CONFIG), unless_configured(
        spark, shuffle_config
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Cache each micro-batch of new or updated rows and pass it to ``write_batch`` with its ID.

    Spark commits the batch only after ``write_batch`` returns. A failed batch is replayed with the
    same ID and rows.
    """

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_cached)
    return start_stream(stream_df.sparkSession, writer, checkpoint_dir, interval)


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running query has written all data currently available in its source."""
    # The first call can return based on a source poll that started before this function was called.
    query.processAllAvailable()
    query.processAllAvailable()


def stop_when_idle(query: StreamingQuery) -> None:
    """Stop a processing-time query as soon as it is waiting for its next trigger."""
    while not query.awaitTermination(0.1):
        if query.status["message"].startswith("Waiting"):
            query.stop()


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 300) -> None:
    """Stop a running query once the in-flight batch has been written.

    A batch that exceeds the timeout, e.g. because it keeps failing, is reprocessed on restart.
    """

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    def is_writing() -> bool:
        return (
            query.isActive
            and query.status["isDataAvailable"]
            and get_last_batch_id() == completed_batch_id
        )

    completed_batch_id = get_last_batch_id()
    deadline = time.monotonic() + timeout_seconds
    while is_writing() and time.monotonic() < deadline:
        time.sleep(0.1)
    query.stop()
