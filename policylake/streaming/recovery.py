"""Ingestion recovery scenarios on real messages: restarts, failures and concurrent writers."""

from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from policylake.concurrency import run_concurrently
from policylake.events import PREMIUM, EventType
from policylake.functions.utc import before
from policylake.plans.ingestion.backfill import backfill
from policylake.plans.ingestion.dead_letters import replay
from policylake.plans.ingestion.ingest import ingest_messages, new_store
from policylake.sources.dataset import Dataset, union_event_types
from policylake.sources.folders import staged, work_folder
from policylake.sources.store import EventStore
from policylake.streaming.feeds import read_message_stream
from policylake.streaming.ingest import start_ingest
from policylake.streaming.runtime import stop_when_idle

CHECKPOINT_LOSS_DATE = date(2025, 7, 1)


class DrillFailure(OSError):
    """Raised to simulate a write failure."""


class FailingStore(EventStore):
    """A store that simulates a partial write: its first attempt writes one table, then fails."""

    def __init__(self, store: EventStore) -> None:
        super().__init__(store.spark, store.root, store.event_types)
        self._writes = count()
        self.has_failed = False

    def add_events(self, *args) -> int | None:
        return self._attempt(super().add_events, *args)

    def add_dead_letters(self, *args) -> None:
        self._attempt(super().add_dead_letters, *args)

    def add_write_failure(self, *args) -> None:
        self.has_failed = True
        super().add_write_failure(*args)

    def _attempt(self, write: Callable, *args) -> int | None:
        if self.has_failed:
            return write(*args)
        if not next(self._writes):
            write(*args)
        raise DrillFailure("the recovery drill stopped this write")


def count_stored_by_topic(store: EventStore) -> DataFrame:
    """Count stored rows, distinct event IDs and dead letters for each non-empty topic."""
    events = union_event_types(
        lambda event_type: store.events(event_type).selectExpr(
            f"'{event_type.topic}' AS topic", "event_id"
        ),
        store.event_types,
    )
    return (
        events.union(store.dead_letters().selectExpr("original_topic", "NULL"))
        .groupBy("topic")
        .agg(
            expr("count(event_id) AS stored_rows"),
            expr("count(DISTINCT event_id) AS stored_ids"),
            expr("count_if(event_id IS NULL) AS dead_letters"),
        )
    )


def run_stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart ingestion after a partial write and a graceful shutdown, then count stored rows."""
    dataset = Dataset(spark, data_dir)
    store = new_store(spark)
    checkpoint_dir = work_folder(spark, "progress")
    messages = read_message_stream(dataset)
    try:
        start_ingest(messages, FailingStore(store), checkpoint_dir).awaitTermination()
    except StreamingQueryException as error:
        if DrillFailure.__name__ not in str(error):
            raise
    else:
        if not dataset.messages().isEmpty():
            raise RuntimeError("the drill's failure did not happen")

    # The long trigger interval limits the restarted stream to the uncommitted batch.
    stop_when_idle(start_ingest(messages, store, checkpoint_dir, interval="1 hour"))
    start_ingest(messages, store, checkpoint_dir).awaitTermination()
    return count_stored_by_topic(store)


def run_ingest_concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two consumers, a backfill and a replay concurrently on one store; count rows per ID."""
    dataset = Dataset(spark, data_dir)
    root = new_store(spark, history=dataset).root
    messages = read_message_stream(dataset)

    def open_store() -> EventStore:
        return EventStore(spark, root)

    consumers = [
        start_ingest(messages, open_store(), work_folder(spark, "progress"))
        for _ in range(2)
    ]
    loaders = [
        partial(backfill, dataset.outbox(PREMIUM), PREMIUM, open_store()),
        partial(replay, dataset.dead_letters(), open_store()),
    ]
    run_concurrently(
        spark, [*loaders, *(consumer.awaitTermination for consumer in consumers)]
    )

    def get_row_deltas(event_type: EventType) -> DataFrame:
        columns = (
            f"'{event_type.topic}' AS topic",
            "event_id",
            "event_timestamp",
            "customer_id",
        )
        stored_events = (
            open_store().events(event_type).selectExpr(*columns, "1 AS added")
        )
        return stored_events.union(
            dataset.events(event_type).selectExpr(*columns, "-1")
        )

    return (
        union_event_types(get_row_deltas)
        .groupBy("topic", "event_id")
        .agg(
            F.sum("added").alias("rows_added"),
            expr("IF(sum(added) > 0, max(event_timestamp), NULL) AS event_timestamp"),
            expr("IF(sum(added) > 0, max(customer_id), NULL) AS customer_id"),
        )
    )


def run_replay_topics_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics from the earliest offset into a store that already has older messages."""
    dataset = Dataset(spark, data_dir)
    store = new_store(spark)

    def get_counts(suffix: str) -> DataFrame:
        return count_stored_by_topic(store).selectExpr(
            "topic",
            f"stored_rows AS events_{suffix}",
            f"dead_letters AS letters_{suffix}",
        )

    ingest_messages(
        dataset.messages().filter(before(CHECKPOINT_LOSS_DATE, "sent_at")), store
    )
    counts_before = staged(get_counts("before"))
    start_ingest(
        read_message_stream(dataset), store, work_folder(spark, "progress")
    ).awaitTermination()
    return (
        get_counts("after")
        .join(counts_before, "topic", "left")
        .select(
            "topic", "events_before", "events_after", "letters_before", "letters_after"
        )
        .fillna(0)
    )
