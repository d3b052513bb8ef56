"""Archive every message, valid or not, beyond topic retention and independently of ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from policylake.sources.dataset import Dataset
from policylake.sources.folders import work_folder
from policylake.sources.messages import MessageArchive
from policylake.streaming.feeds import read_message_stream
from policylake.streaming.runtime import start_foreach_batch


def start_archive(
    messages: DataFrame,
    archive: MessageArchive,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Archive a stream of messages. ``checkpoint_dir`` must not be shared with ingestion."""
    return start_foreach_batch(
        messages, lambda df, batch_id: archive.add(df), checkpoint_dir, interval
    )


def build_archive_manifest(archive: MessageArchive) -> DataFrame:
    """Summarise the archived messages by topic, day and partition."""
    return (
        archive.read()
        .groupBy("topic", "sent_date", "msg_partition")
        .agg(
            expr("count(*) AS messages"),
            expr("min(msg_offset) AS first_offset"),
            expr("max(msg_offset) AS last_offset"),
            expr("coalesce(sum(length(msg_value)), 0) AS value_bytes"),
            expr("count_if(msg_value IS NULL) AS null_values"),
        )
    )


def run_archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages into an archive partitioned by topic and day, and return its manifest."""
    archive = MessageArchive(spark, work_folder(spark, "archive"))
    messages = read_message_stream(Dataset(spark, data_dir))
    start_archive(messages, archive, work_folder(spark, "progress")).awaitTermination()
    return build_archive_manifest(archive)
