"""Compact the small files that accumulate in a store over many batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, unix_micros

from policylake.concurrency import run_concurrently
from policylake.events import EventType
from policylake.operators.percentiles import quantile_bucket
from policylake.plans.ingestion.ingest import new_store
from policylake.sources.dataset import Dataset, union_event_types
from policylake.sources.journal import TARGET_FILE_BYTES
from policylake.sources.store import EventStore

_NUM_LOAD_BATCHES = 3


def compact_store(
    store: EventStore, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a store and return control totals per raw table. Safe while the store is in use."""
    files_before = {kind: len(store.table(kind).files()) for kind in store.event_types}
    store.compact(target_bytes)

    def compute_control_totals(kind: EventType) -> DataFrame:
        return store.events(kind).agg(
            lit(kind.name).alias("source"),
            count("*").alias("stored_rows"),
            count_distinct("event_id").alias("stored_ids"),
            expr(f"sum(bigint({kind.main_amount or 'NULL'})) AS amount_total"),
            F.max("ingested_at").alias("last_ingested_at"),
            lit(files_before[kind]).cast("long").alias("files_before"),
            lit(len(store.table(kind).files())).cast("long").alias("files_after"),
        )

    return union_event_types(compute_control_totals, store.event_types)


def run_compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history in several batches, compact the store and return its control totals."""
    dataset = Dataset(spark, data_dir)
    store = new_store(spark)

    def load_in_batches(kind: EventType) -> None:
        events = dataset.events(kind)
        bucket = quantile_bucket(events, unix_micros("ingested_at"), _NUM_LOAD_BATCHES)
        for batch_index in range(_NUM_LOAD_BATCHES):
            store.import_events(kind, events.filter(bucket == batch_index))

    run_concurrently(
        spark, (partial(load_in_batches, kind) for kind in store.event_types)
    )
    return compact_store(store)
