"""Topic partition metrics: ingestion counters, offset gaps and skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, shiftright, struct

from policylake.operators.ordered import previous_non_null, with_window_measures
from policylake.operators.validation import validate_messages, map_valid_event
from policylake.sources.dataset import Dataset
from policylake.sources.folders import staged
from policylake.sources.messages import rebalance_if_small
from policylake.sources.schemas import MESSAGE_ID

TOPIC_PARTITION_KEY = ("topic", "msg_partition")


def ingest_counters(messages: DataFrame) -> DataFrame:
    """Return valid, invalid and redelivered message counts and the next offset per partition."""
    # A bitmap gives an exact distinct offset count while shuffling one row per 64 offsets.
    offset_blocks = (
        validate_messages(rebalance_if_small(messages))
        .groupBy(*TOPIC_PARTITION_KEY, shiftright("msg_offset", 6))
        .agg(
            expr("count_if(stage IS NULL) AS processed"),
            expr("count(stage) AS errors"),
            expr("bit_count(bit_or(shiftleft(1L, int(msg_offset & 63)))) AS offsets"),
            expr("max(msg_offset) AS last_offset"),
        )
    )
    return offset_blocks.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.sum("processed").alias("processed"),
        F.sum("errors").alias("errors"),
        expr("sum(processed + errors - offsets) AS redelivered"),
        expr("max(last_offset) + 1 AS next_offset"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges, with the send times of the messages before and after each gap.

    To avoid sorting whole partitions, each message emits the boundaries below and above its
    offset. Only boundaries with a message on exactly one side need to be sorted.
    """
    boundaries = messages.selectExpr(
        *TOPIC_PARTITION_KEY,
        "stack(2, msg_offset - 1, NULL, sent_at, msg_offset, sent_at, NULL)"
        " AS (border, sent_before, sent_after)",
    )
    range_boundaries = (
        boundaries.groupBy(*TOPIC_PARTITION_KEY, "border")
        .agg(*(F.max(column).alias(column) for column in ("sent_before", "sent_after")))
        .filter("sent_before IS NULL OR sent_after IS NULL")
    )
    boundary_pairs = with_window_measures(
        staged(range_boundaries),
        TOPIC_PARTITION_KEY,
        ["border"],
        below=previous_non_null(struct("border", "sent_before")),
    )
    return boundary_pairs.filter("below.sent_before IS NOT NULL").selectExpr(
        *TOPIC_PARTITION_KEY,
        "below.border + 1 AS gap_start",
        "border AS gap_end",
        "border - below.border AS missing_offsets",
        "below.sent_before",
        "sent_after",
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Compare each partition's message count with the topic mean and identify its hottest key."""
    per_key = (
        messages.selectExpr(
            *MESSAGE_ID, "msg_key", "coalesce(length(msg_value), 0) AS bytes"
        )
        .distinct()
        .groupBy(*TOPIC_PARTITION_KEY, "msg_key")
        .agg(count("*").alias("sent"), F.sum("bytes").alias("bytes"))
    )
    per_partition = per_key.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.sum("sent").alias("messages"),
        F.sum("bytes").alias("value_bytes"),
        count("msg_key").alias("distinct_keys"),
        expr(
            "min(IF(msg_key IS NULL, NULL, struct(-sent AS rank, msg_key, sent))) AS top"
        ),
    )
    topic_mean = avg("messages").over(Window.partitionBy("topic"))
    return per_partition.withColumn(
        "load_ratio", col("messages") / topic_mean
    ).selectExpr(
        *TOPIC_PARTITION_KEY,
        "messages",
        "value_bytes",
        "distinct_keys",
        "top.msg_key AS top_key",
        "coalesce(top.sent, 0) AS top_key_messages",
        "load_ratio",
    )


def message_key_audit(messages: DataFrame) -> DataFrame:
    """Find customers whose valid messages on a topic have missing or wrong keys or span partitions.

    Ordering is only guaranteed within a partition, so their events may be consumed out of order.
    """
    customer_id = map_valid_event(lambda event_type, event: event["customer_id"])
    return (
        validate_messages(rebalance_if_small(messages))
        .filter("stage IS NULL")
        .withColumn("customer_id", customer_id)
        .groupBy("topic", "customer_id")
        .agg(
            expr("count(*) AS deliveries"),
            expr("count_if(msg_key IS NULL) AS unkeyed"),
            expr("count_if(msg_key != binary(customer_id)) AS miskeyed"),
            expr("count(DISTINCT msg_partition) AS partitions"),
        )
        .filter("unkeyed > 0 OR miskeyed > 0 OR partitions > 1")
    )


def run_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report processed and error counts and the offset to resume from, per partition."""
    return ingest_counters(Dataset(spark, data_dir).messages())


def run_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges missing from the topics to detect message loss."""
    return offset_gaps(Dataset(spark, data_dir).messages())


def run_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew from keying by customer, and each partition's hottest key."""
    return partition_load(Dataset(spark, data_dir).messages())


def run_message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose message keys or partitioning do not guarantee ordering."""
    return message_key_audit(Dataset(spark, data_dir).messages())
