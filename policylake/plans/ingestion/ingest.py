"""Ingestion: validate and enrich messages, store deduplicated events and dead-letter rejects."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from policylake.concurrency import run_concurrently
from policylake.events import CLAIM, EVENT_TYPES, POLICY, PREMIUM, EventType
from policylake.operators.skew import salted_join
from policylake.operators.validation import (
    validate_messages,
    map_valid_event,
    matches_topic,
)
from policylake.plans.dashboards.reports import customer_360
from policylake.sources.dataset import Dataset, union_event_types
from policylake.sources.folders import cached, staged, work_folder
from policylake.sources.messages import rebalance_if_small, read_messages
from policylake.sources.schemas import MESSAGE_ID
from policylake.sources.store import SOURCE_POSITION, EventStore

_log = logging.getLogger(__name__)

_OUTCOME_SQL = """CASE
    WHEN source_offset IS NULL THEN 'already_stored'
    WHEN source_partition = msg_partition AND source_offset = msg_offset THEN 'stored'
    ELSE 'duplicate' END"""


@dataclass(frozen=True)
class IngestResult:
    """The result of ingesting one batch. Deliveries are counted before deduplication.

    ``batches`` maps each event type name to the id of the table batch containing its new events.
    """

    ingested_at: datetime
    processed: int
    errors: int
    batches: Mapping[str, int | None]


def write_checked(
    checked: DataFrame, store: EventStore, precedence: Sequence[str] = SOURCE_POSITION
) -> IngestResult:
    """Write validation results to the event and dead-letter tables. The caller must cache them.

    Writes are idempotent: each table skips existing rows, so a partly failed batch can be retried.
    """
    names = [kind.name for kind in store.event_types]
    error_count, *valid_counts = checked.selectExpr(
        "count(stage)", *(f"count({n})" for n in names)
    ).first()
    now = datetime.now(UTC)
    store.create()

    def add_events(kind: EventType, count: int) -> int | None:
        events = checked.filter(f"{kind.name} IS NOT NULL").selectExpr(
            f"{kind.name}.*",
            "msg_partition AS source_partition",
            "msg_offset AS source_offset",
        )
        return store.add_events(kind, events, now, precedence, count)

    counts_by_type = {
        kind: count for kind, count in zip(store.event_types, valid_counts) if count
    }
    write_tasks = [partial(add_events, *entry) for entry in counts_by_type.items()]
    if error_count:
        write_tasks.append(
            partial(
                store.add_dead_letters, checked.filter("stage IS NOT NULL"), error_count
            )
        )
    batches = {
        kind.name: batch_id
        for kind, batch_id in zip(
            counts_by_type, run_concurrently(store.spark, write_tasks)
        )
    }
    _log.info(
        "batch written to %s: processed=%d errors=%d",
        store.root,
        sum(valid_counts),
        error_count,
    )
    return IngestResult(now, sum(valid_counts), error_count, batches)


def validate_for_store(messages: DataFrame, store: EventStore) -> DataFrame:
    """Validate messages against the store's event types, keeping raw payloads only for rejects."""
    checked = validate_messages(messages.drop("msg_key", "sent_at"), store.event_types)
    return checked.withColumn("msg_value", expr("IF(stage IS NULL, NULL, msg_value)"))


def ingest_messages(
    messages: DataFrame, store: EventStore, precedence: Sequence[str] = SOURCE_POSITION
) -> IngestResult:
    """Ingest a DataFrame of messages, decoding each message only once."""
    with cached(validate_for_store(rebalance_if_small(messages), store)) as checked:
        return write_checked(checked, store, precedence)


def ingest(
    spark: SparkSession,
    source: str,
    store_root: str,
    event_types: Sequence[EventType] = EVENT_TYPES,
) -> IngestResult:
    """Ingest all messages currently available in ``source``. Reruns are idempotent."""
    store = EventStore(spark, store_root, event_types)
    return ingest_messages(read_messages(spark, source, store.topics), store)


def ingest_with_outcomes(
    spark: SparkSession,
    source: str,
    store_root: str,
    event_types: Sequence[EventType] = EVENT_TYPES,
) -> DataFrame:
    """Like ``ingest``, but return each message's outcome, derived from the written tables.

    ``outcome`` is 'rejected', 'already_stored' (before this run), 'stored' or 'duplicate' (the
    event was stored from another message in this run).
    """
    store = EventStore(spark, store_root, event_types)
    messages = rebalance_if_small(read_messages(spark, source, store.topics))
    event_id = map_valid_event(lambda kind, event: event["event_id"], event_types)
    with cached(validate_for_store(messages, store)) as checked:
        ingest_result = write_checked(checked, store)
        statuses = staged(
            checked.select(*MESSAGE_ID, "stage", event_id.alias("event_id")).distinct()
        )

    def get_inserted_events(kind: EventType) -> DataFrame:
        events = store.events_added(kind, ingest_result.batches.get(kind.name))
        return events.select(
            lit(kind.topic).alias("topic"), "event_id", *SOURCE_POSITION
        )

    def select_outcomes(df: DataFrame, outcome_sql: str) -> DataFrame:
        return df.selectExpr(
            *MESSAGE_ID, f"{outcome_sql} AS outcome", "stage", "event_id"
        )

    inserted = union_event_types(get_inserted_events, event_types)
    valid = salted_join(
        statuses.filter("stage IS NULL"), inserted, ["topic", "event_id"], "left"
    )
    return select_outcomes(valid, _OUTCOME_SQL).union(
        select_outcomes(statuses.filter("stage IS NOT NULL"), "'rejected'")
    )


def new_store(
    spark: SparkSession,
    event_types: Sequence[EventType] = EVENT_TYPES,
    history: Dataset | None = None,
) -> EventStore:
    """Create a store in the work folder, optionally seeded from the raw tables of ``history``."""
    store = EventStore(spark, work_folder(spark, "store"), event_types)
    if history:
        store.import_history(history)
    return store


def ingest_topic(dataset: Dataset, kind: EventType) -> DataFrame:
    """Ingest one topic into an empty store and return its events with partitions and offsets."""
    store = new_store(dataset.spark, [kind])
    ingest_messages(dataset.messages().filter(matches_topic(kind)), store)
    return store.events(kind).select(*kind.column_names, *SOURCE_POSITION)


def run_ingest_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every topic on top of the stored history and return each message's outcome."""
    dataset = Dataset(spark, data_dir)
    return ingest_with_outcomes(
        spark, dataset.messages_path, new_store(spark, history=dataset).root
    )


def run_ingest_policy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the policy topic into a validated, deduplicated table."""
    return ingest_topic(Dataset(spark, data_dir), POLICY)


def run_ingest_claim_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the claim topic into a validated, deduplicated table with loss ratios."""
    return ingest_topic(Dataset(spark, data_dir), CLAIM)


def run_ingest_premium_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the premium topic into a validated, deduplicated table with lapse-risk flags."""
    return ingest_topic(Dataset(spark, data_dir), PREMIUM)


def run_messages_to_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every topic on top of the stored history and build the customer 360 report."""
    dataset = Dataset(spark, data_dir)
    store = new_store(spark, history=dataset)
    ingest(spark, dataset.messages_path, store.root)
    return customer_360(store.policies(), store.claims(), store.premiums())
