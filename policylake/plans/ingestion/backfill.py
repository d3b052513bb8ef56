"""Bulk-load typed events directly into a store, bypassing the message topics."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from policylake.concurrency import run_concurrently
from policylake.events import PREMIUM, EventType
from policylake.operators.validation import validate_events
from policylake.plans.ingestion.ingest import new_store
from policylake.plans.ingestion.publish import get_quarantine_table
from policylake.sources.dataset import Dataset
from policylake.sources.folders import cached
from policylake.sources.store import BACKFILL_PARTITION, EventStore


def backfill(outbox: DataFrame, kind: EventType, store: EventStore) -> DataFrame:
    """Insert the first valid row for each event id not yet stored, and return the inserted rows.

    Rows that fail validation or cannot be stored go to the store's quarantine table.
    """
    now = datetime.now(UTC)
    store.create()
    with cached(validate_events(outbox, kind)) as checked:
        valid_events = checked.filter("passed").selectExpr(
            "event.*",
            f"{BACKFILL_PARTITION} AS source_partition",
            "outbox_seq AS source_offset",
        )
        write_tasks = [
            partial(store.add_events, kind, valid_events, now),
            partial(
                get_quarantine_table(store, kind).append_new,
                checked.filter("NOT passed"),
            ),
        ]
        batch_id, _ = run_concurrently(store.spark, write_tasks)
    return store.events_added(kind, batch_id)


def run_backfill_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the premium history from the premium outbox and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    inserted = backfill(
        dataset.outbox(PREMIUM), PREMIUM, new_store(spark, [PREMIUM], history=dataset)
    )
    return inserted.selectExpr(*PREMIUM.column_names, "source_offset AS outbox_seq")
