"""Live ingestion monitoring: throughput, consumer lag and spikes in invalid messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, window

from policylake.events import EVENT_TYPES
from policylake.operators.validation import validate_messages, matches_topic
from policylake.plans.ingestion.ingest import new_store
from policylake.plans.monitoring.topics import TOPIC_PARTITION_KEY
from policylake.sources.dataset import Dataset
from policylake.sources.folders import work_folder
from policylake.sources.tables import UpsertTable
from policylake.streaming.feeds import read_message_stream
from policylake.streaming.ingest import start_ingest
from policylake.streaming.maintained import MaterializedTable

# A window alerts when it reaches both the minimum error count and the minimum error rate (1 in N).
_ALERT_ERRORS, _ALERT_ONE_IN = 3, 5


class RejectRates(MaterializedTable):
    """Reject rate for each known topic, over 24-hour windows that slide every six hours."""

    schema = (
        "topic string, window_start timestamp, deliveries bigint, errors bigint,"
        " error_rate double, alert boolean"
    )
    key = ("topic", "window_start")

    def changes(self, messages: DataFrame) -> DataFrame:
        return (
            validate_messages(messages.filter(matches_topic(*EVENT_TYPES)))
            .groupBy("topic", window("sent_at", "24 hours", "6 hours"))
            .agg(count("*").alias("deliveries"), count("stage").alias("errors"))
            .selectExpr(
                "topic",
                "window.start AS window_start",
                "deliveries",
                "errors",
                "errors / deliveries AS error_rate",
                f"errors >= {_ALERT_ERRORS} AND errors * {_ALERT_ONE_IN} >= deliveries AS alert",
            )
        )


class IngestMonitor:
    """Logs per-batch metrics to a table that any session can query while ingestion runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = UpsertTable(
            spark,
            path,
            "batch_id int, topic string, msg_partition int, deliveries bigint, errors bigint,"
            " last_offset bigint, batch_seconds double",
            key=("batch_id", *TOPIC_PARTITION_KEY),
        )

    def record(
        self, validated_df: DataFrame, batch_id: int, batch_seconds: float
    ) -> None:
        """Log the metrics for one batch. Pass this to ingestion as the ``after_batch`` callback."""
        metrics = validated_df.groupBy(
            lit(batch_id).alias("batch_id"), *TOPIC_PARTITION_KEY
        ).agg(
            count("*").alias("deliveries"),
            count("stage").alias("errors"),
            F.max("msg_offset").alias("last_offset"),
            lit(batch_seconds).alias("batch_seconds"),
        )
        self._log.upsert(metrics, batch_id)

    def report(self, messages: DataFrame) -> DataFrame:
        """Return metrics and lag for each batch and partition, including idle partitions.

        ``offset_lag`` is the distance from ``next_offset``, where reading would resume, to the
        partition's current end offset in ``messages``. ``deliveries_behind`` is more accurate when
        offsets have gaps. ``batch_seconds`` covers reading, validation and writing, not idle time.
        """
        log = self._log.read()
        min_batch_id, max_batch_id = log.agg(
            F.min("batch_id"), F.max("batch_id")
        ).first()
        batch_ids = sequence(
            lit(min_batch_id).cast("int"), lit(max_batch_id).cast("int")
        )
        offset_ranges = messages.groupBy(*TOPIC_PARTITION_KEY).agg(
            F.min("msg_offset").alias("start_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            count("*").alias("available"),
        )
        metrics = (
            offset_ranges.withColumn("batch_id", explode(batch_ids))
            .join(log, ["batch_id", *TOPIC_PARTITION_KEY], "left")
            .fillna(0, ["deliveries", "errors"])
        )
        running_window = Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy("batch_id")
        batch_window = Window.partitionBy("batch_id")
        next_offset = coalesce(
            F.max("last_offset").over(running_window) + 1, "start_offset"
        )
        batch_seconds = F.max("batch_seconds").over(batch_window)
        return metrics.select(
            "batch_id",
            *TOPIC_PARTITION_KEY,
            "deliveries",
            "errors",
            next_offset.alias("next_offset"),
            "end_offset",
            (col("end_offset") - next_offset).alias("offset_lag"),
            (col("available") - F.sum("deliveries").over(running_window)).alias(
                "deliveries_behind"
            ),
            batch_seconds.alias("batch_seconds"),
            (F.sum("deliveries").over(batch_window) / batch_seconds).alias(
                "batch_deliveries_per_second"
            ),
        )


def run_stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's reject rate over sliding windows and flag error spikes."""
    return RejectRates.built_from(read_message_stream(Dataset(spark, data_dir)))


def run_ingest_progress_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics into a store and return per-batch counts, errors, throughput and lag."""
    dataset = Dataset(spark, data_dir)
    store = new_store(spark)
    checkpoint_dir = work_folder(spark, "progress")
    monitor = IngestMonitor(spark, work_folder(spark, "monitor"))
    start_ingest(
        read_message_stream(dataset), store, checkpoint_dir, None, monitor.record
    ).awaitTermination()
    return monitor.report(dataset.messages())
