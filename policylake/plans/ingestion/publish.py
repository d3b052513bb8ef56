"""Producer pipeline: validate typed events and publish them as keyed JSON messages."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from policylake.concurrency import run_concurrently
from policylake.events import EVENT_TYPES, EventType
from policylake.functions.strict_json import to_compact_json
from policylake.functions.utc import utc_day_start, utc_month
from policylake.operators.validation import validate_events
from policylake.plans.dashboards.reports import (
    MONETARY_TOTAL_NAMES,
    get_monetary_entries,
)
from policylake.plans.ingestion.ingest import ingest_messages, new_store
from policylake.sources import schemas
from policylake.sources.dataset import Dataset, union_event_types
from policylake.sources.folders import work_folder
from policylake.sources.journal import JournalTable
from policylake.sources.messages import read_messages, write_messages
from policylake.sources.store import EventStore
from policylake.sources.tables import AppendTable


def encode_events(outbox: DataFrame, event_type: EventType) -> DataFrame:
    """Serialize each outbox row to a message keyed and partitioned by customer, without validation.

    The outbox sequence number is used as the offset. This preserves per-key ordering without
    numbering a partition in a single task, and keeps message IDs stable when rows are republished.
    """
    return outbox.select(
        lit(event_type.topic).alias("topic"),
        expr(f"pmod(hash(customer_id), {event_type.partitions}) AS msg_partition"),
        expr("outbox_seq AS msg_offset"),
        expr("CAST(customer_id AS BINARY) AS msg_key"),
        to_compact_json(struct(*event_type.field_names))
        .cast("binary")
        .alias("msg_value"),
        expr("current_timestamp() AS sent_at"),
    )


def publish(spark: SparkSession, outbox_root: str, destination: str) -> None:
    """Publish the three outboxes to a folder or to Kafka. Folder writes are idempotent."""
    outboxes = Dataset(spark, outbox_root)
    messages = union_event_types(
        lambda event_type: encode_events(outboxes.outbox(event_type), event_type)
    )
    write_messages(messages, destination)


def get_quarantine_table(target: Dataset, event_type: EventType) -> JournalTable:
    """Return the quarantine table, which stores invalid outbox rows in full with their errors."""
    schema = f"{schemas.outbox(event_type)}, rule_errors string, unfit_columns string"
    path = target.path(f"{event_type.name}_quarantine")
    return JournalTable(target.spark, path, schema, ["outbox_seq"])


def validate_outboxes(
    spark: SparkSession, outbox_root: str, target_root: str
) -> DataFrame:
    """Write valid rows to outboxes that ``publish`` can read, and quarantine invalid rows.

    Returns the validation errors for the quarantined rows.
    """
    outboxes = Dataset(spark, outbox_root)
    target = Dataset(spark, target_root)
    writes = []
    for event_type in EVENT_TYPES:
        validated = validate_events(outboxes.outbox(event_type), event_type)
        path = target.path(f"{event_type.name}_outbox")
        valid_outbox = AppendTable(
            spark, path, schemas.outbox(event_type), ["outbox_seq"]
        )
        writes += [
            partial(valid_outbox.append_new, validated.filter("passed")),
            partial(
                get_quarantine_table(target, event_type).append_new,
                validated.filter("NOT passed"),
            ),
        ]
    run_concurrently(spark, writes)
    return union_event_types(
        lambda event_type: get_quarantine_table(target, event_type)
        .read()
        .selectExpr(
            f"'{event_type.topic}' AS topic",
            "outbox_seq",
            "event_id",
            "rule_errors",
            "unfit_columns",
        )
    )


def compute_monthly_totals(store: Dataset, ingested_at: datetime) -> DataFrame:
    """Compute monthly event counts, monetary totals and counts ingested at ``ingested_at``."""
    amounts = {
        name: when(col("total") == name, col("amount")) for name in MONETARY_TOTAL_NAMES
    }
    return (
        get_monetary_entries(store)
        .groupBy(utc_day_start(utc_month()).alias("report_month"))
        .agg(
            count("*").alias("events"),
            count_if(col("ingested_at") == ingested_at).alias("added_events"),
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        )
    )


def publish_ingest_report(
    spark: SparkSession, outbox_root: str, topics_folder: str, store_root: str
) -> DataFrame:
    """Publish the outboxes, ingest the written messages and report the store's monthly totals."""
    store = EventStore(spark, store_root)
    publish(spark, outbox_root, topics_folder)
    # These offsets are outbox sequence numbers, so they also order duplicates across partitions.
    ingest_result = ingest_messages(
        read_messages(spark, topics_folder), store, ["source_offset"]
    )
    return compute_monthly_totals(store, ingest_result.ingested_at)


def run_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outboxes as JSON messages keyed by customer, and read them back as strings."""
    topics_folder = work_folder(spark, "topics")
    publish(spark, data_dir, topics_folder)
    return read_messages(spark, topics_folder).selectExpr(
        "topic",
        "msg_offset AS outbox_seq",
        "msg_partition",
        "CAST(msg_key AS STRING) AS msg_key",
        "CAST(msg_value AS STRING) AS msg_value",
    )


def run_check_before_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine outbox rows that violate a rule or cannot be stored, and return their errors."""
    return validate_outboxes(spark, data_dir, work_folder(spark, "screened"))


def run_publish_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish the outboxes, ingest on top of the history and report totals."""
    store = new_store(spark, history=Dataset(spark, data_dir))
    return publish_ingest_report(
        spark, data_dir, work_folder(spark, "topics"), store.root
    )
