"""Read and write topic messages in Parquet or Kafka using a common schema.

The Kafka functions require Spark's ``spark-sql-kafka-0-10`` connector on the classpath.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from policylake.functions.utc import utc_date
from policylake.session import unless_configured
from policylake.sources import schemas
from policylake.sources.tables import AppendTable, restore_empty_partition_values

KAFKA_PREFIX = "kafka://"
KAFKA_FORMAT = "kafka"

_MAX_NAMED_DAYS = 1_000
# Per-partition overhead dominates when archiving a small batch, so use more write tasks.
_SMALL_WRITE_TASKS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


def read_messages(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = (),
    streaming: bool = False,
    **options: str | int,
) -> DataFrame:
    """Read messages from a Parquet path or ``kafka://<brokers>``, starting at the earliest.

    ``topics`` sets the Kafka subscription (all topics by default) and is ignored for Parquet.
    ``options`` are passed to the source, e.g. ``maxFilesPerTrigger`` or ``maxOffsetsPerTrigger``.
    """
    reader = spark.readStream if streaming else spark.read
    if source.startswith(KAFKA_PREFIX):
        kafka_options = {
            "kafka.bootstrap.servers": source.removeprefix(KAFKA_PREFIX),
            **(
                {"subscribe": ",".join(topics)}
                if topics
                else {"subscribePattern": ".*"}
            ),
            "startingOffsets": "earliest",
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        return from_kafka_records(
            reader.load(format=KAFKA_FORMAT, **kafka_options | options)
        )
    messages = reader.schema(schemas.MESSAGES).options(**options).parquet(source)
    return restore_empty_partition_values(messages, ["topic"]).drop("sent_date")


def rebalance_if_small(messages: DataFrame) -> DataFrame:
    """Repartition a small input, since its few splits may be skewed and decoding is expensive."""
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages.repartition(cores)
        if messages.rdd.getNumPartitions() <= cores
        else messages
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "topic",
        "partition AS msg_partition",
        "offset AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS sent_at",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink.

    Brokers append in arrival order, so one task must send all of a key's records to preserve order.
    """
    shuffle_key = coalesce("msg_key", col("msg_offset").cast("string").cast("binary"))
    return (
        messages.repartition("topic", shuffle_key)
        .sortWithinPartitions("msg_offset")
        .selectExpr(
            "topic",
            "msg_partition AS partition",
            "msg_key AS key",
            "msg_value AS value",
        )
    )


def write_messages(messages: DataFrame, destination: str) -> None:
    """Send messages to ``kafka://<brokers>``, or append new ones to a table partitioned by topic.

    ``messages`` must already be deduplicated.
    """
    if destination.startswith(KAFKA_PREFIX):
        kafka_options = {
            "kafka.bootstrap.servers": destination.removeprefix(KAFKA_PREFIX),
            "kafka.compression.type": "zstd",
        }
        to_kafka_records(messages).write.save(
            format=KAFKA_FORMAT, mode="append", **kafka_options
        )
        return
    AppendTable(
        messages.sparkSession,
        destination,
        schemas.MESSAGES,
        key=schemas.MESSAGE_ID,
        folders=["topic"],
        sort_by=["msg_partition", "msg_offset"],
        rising="msg_offset",
    ).append_new(messages)


class MessageArchive:
    """Deduplicated raw messages, partitioned by topic and date. Usable as an ingestion source."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendTable(
            spark,
            path,
            f"{schemas.MESSAGES}, sent_date date",
            key=schemas.MESSAGE_ID,
            folders=["topic", "sent_date"],
            cluster_by=["topic", "sent_date"],
            sort_by=["msg_partition", "msg_offset"],
        )

    def read(self) -> DataFrame:
        spark = self._table.spark
        # By default, partition discovery would launch one task per topic and date.
        num_tasks = str(spark.sparkContext.defaultParallelism)
        discovery_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks
        }
        with unless_configured(spark, discovery_settings):
            return self._table.read()

    def add(self, messages: DataFrame) -> None:
        """Archive new messages. Duplicates share a date, so only matching partitions are scanned.

        Dates come from producer clocks, so a batch may have too many to list in a glob. In that
        case, the whole archive is scanned.
        """
        dated_df = messages.withColumn("sent_date", utc_date("sent_at"))
        date_rows = (
            dated_df.selectExpr("string(sent_date)").distinct().take(_MAX_NAMED_DAYS)
        )
        days = [day for (day,) in date_rows]
        if days:
            can_prune = len(days) < _MAX_NAMED_DAYS
            partition_glob = (
                f"topic=*/sent_date={{{','.join(days)}}}" if can_prune else ""
            )
            with unless_configured(messages.sparkSession, _SMALL_WRITE_TASKS):
                self._table.append_new(
                    dated_df, first_by=["sent_at"], within=partition_glob
                )
