"""Streaming ingestion, sharing its validation and write logic with the batch job.

Events are deduplicated by the store, which skips existing ids, rather than by streaming state.
There is therefore no state to expire, and losing the checkpoint only costs reprocessing time.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from policylake.events import EVENT_TYPES, PREMIUM, EventType
from policylake.operators.validation import matches_topic
from policylake.plans.dashboards.views import register_view
from policylake.plans.ingestion.dead_letters import encode_dead_letters
from policylake.plans.ingestion.ingest import (
    validate_for_store,
    new_store,
    write_checked,
)
from policylake.sources.dataset import Dataset, union_event_types
from policylake.sources.folders import work_folder
from policylake.sources.messages import read_messages, write_messages
from policylake.sources.schemas import MESSAGES
from policylake.sources.store import EventStore
from policylake.streaming.feeds import (
    stage_batches,
    prepare_stream_source,
    topic_order_bucket,
)
from policylake.streaming.runtime import start_foreach_batch

_log = logging.getLogger(__name__)

# Called after a batch is stored, with the validated batch, its id and the elapsed seconds.
AfterBatchCallback = Callable[[DataFrame, int, float], object]


@dataclass(frozen=True)
class Retry:
    """The maximum write attempts per batch (unlimited by default) and the delay between them."""

    attempts: int | None = None
    pause_seconds: float = 2.0


# For jobs whose caller is waiting for the result.
BOUNDED_RETRY_POLICY = Retry(attempts=3)


def start_ingest(
    messages: DataFrame,
    store: EventStore,
    checkpoint_dir: str,
    interval: str | None = None,
    after_batch: AfterBatchCallback | None = None,
    retry: Retry = Retry(attempts=1),
) -> StreamingQuery:
    """Ingest a message stream, recording each failed attempt in the store's ``write_failures``."""
    query = None

    def is_stopped() -> bool:
        return query is not None and not query.isActive

    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        for attempt in count(1):
            try:
                write_checked(validated_df, store)
                break
            except Exception as error:
                if is_stopped():
                    raise
                _record_write_failure(store, batch_id, attempt, error)
                if attempt == retry.attempts:
                    raise
                time.sleep(retry.pause_seconds)
                if is_stopped():
                    raise
        if after_batch:
            after_batch(validated_df, batch_id, time.monotonic() - start_time)

    query = start_foreach_batch(
        validate_for_store(messages, store), write_batch, checkpoint_dir, interval
    )
    return query


def _record_write_failure(
    store: EventStore, batch_id: int, attempt: int, error: Exception
) -> None:
    _log.warning("attempt %d to write batch %d failed: %s", attempt, batch_id, error)
    try:
        store.add_write_failure(batch_id, attempt, error)
    except Exception:
        _log.exception("the store could not take a note of the failure either")


def ingest_continuously(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint_dir: str,
    interval: str | None = None,
    event_types: Sequence[EventType] = EVENT_TYPES,
    retry: Retry = Retry(),
    **source_options: str | int,
) -> StreamingQuery:
    """Ingest from a message directory or Kafka, starting at the checkpoint or the beginning."""
    store = EventStore(spark, store_root, event_types)
    messages = read_messages(
        spark, source, store.topics, streaming=True, **source_options
    )
    return start_ingest(messages, store, checkpoint_dir, interval, retry=retry)


def start_dead_letter_publisher(
    store: EventStore,
    destination: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish stored dead letters in a separate query, so broker outages never block ingestion."""

    def publish_batch(dead_letters: DataFrame, batch_id: int) -> None:
        write_messages(encode_dead_letters(dead_letters), destination)

    return start_foreach_batch(
        store.follow_dead_letters(), publish_batch, checkpoint_dir, interval
    )


def list_store_contents(store: EventStore) -> DataFrame:
    """Return one row for each stored event and each dead letter."""
    events = union_event_types(
        lambda event_type: store.events(event_type).selectExpr(
            f"'{event_type.table}' AS destination",
            "event_id AS record_key",
            "string(NULL) AS stage",
            "event_timestamp",
        ),
        store.event_types,
    )
    dead_letters = store.dead_letters().selectExpr(
        "'dead_letter_events'",
        "concat_ws('/', original_topic, msg_partition, msg_offset)",
        "stage",
        "NULL",
    )
    return events.union(dead_letters)


def run_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into an empty store and return its final contents."""
    store = new_store(spark)
    checkpoint_dir = work_folder(spark, "progress")
    source, files_per_batch = prepare_stream_source(
        spark, Dataset(spark, data_dir).messages_path, MESSAGES
    )
    ingest_continuously(
        spark,
        source,
        store.root,
        checkpoint_dir,
        retry=BOUNDED_RETRY_POLICY,
        maxFilesPerTrigger=files_per_batch,
    ).awaitTermination()
    return list_store_contents(store)


def run_stream_late_events_fresh_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the collection rate view after each premium batch, including late-arriving events."""
    dataset = Dataset(spark, data_dir)
    view = "v_premium_collection_rate"
    store = new_store(spark, [PREMIUM], history=dataset)
    checkpoint_dir = work_folder(spark, "progress")
    register_view(store, view)
    messages = dataset.messages().filter(matches_topic(PREMIUM))
    for source in stage_batches(messages, topic_order_bucket(messages)):
        stream = read_messages(spark, source, streaming=True)
        start_ingest(
            stream,
            store,
            checkpoint_dir,
            after_batch=lambda *_: register_view(store, view),
        ).awaitTermination()
    return spark.table(view)
