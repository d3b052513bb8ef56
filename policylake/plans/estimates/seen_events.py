"""Bloom filter pre-checks against stored event ids, so that few events need an exact lookup."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from policylake.concurrency import run_concurrently
from policylake.events import EVENT_TYPES, EventType
from policylake.operators.bloom import FILTER_SCHEMA, build_filter, screen
from policylake.sources.dataset import Dataset, union_event_types
from policylake.sources.folders import work_folder


def write_event_id_filters(history: Dataset, filter_dir: str) -> None:
    """Write a Bloom filter of each raw table's event ids to a new directory."""

    def write_filter(kind: EventType) -> None:
        build_filter(history.events(kind), ["event_id"]).write.parquet(
            f"{filter_dir}/{kind.table}"
        )

    run_concurrently(
        history.spark, (partial(write_filter, kind) for kind in EVENT_TYPES)
    )


def flag_possibly_stored_events(
    events: DataFrame, kind: EventType, filter_dir: str
) -> DataFrame:
    """Add a ``maybe_stored`` flag with no false negatives and about 0.15% false positives."""
    bloom = events.sparkSession.read.schema(FILTER_SCHEMA).parquet(
        f"{filter_dir}/{kind.table}"
    )
    return screen(events, ["event_id"], bloom, "maybe_stored")


def run_approx_seen_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outbox rows that may already be stored, using only the Bloom filters."""
    dataset = Dataset(spark, data_dir)
    filter_dir = work_folder(spark, "seen-events")
    write_event_id_filters(dataset, filter_dir)

    def flag_outbox_events(kind: EventType) -> DataFrame:
        ids = dataset.outbox(kind).selectExpr(
            f"'{kind.topic}' AS topic", "outbox_seq", "event_id"
        )
        return flag_possibly_stored_events(ids, kind, filter_dir)

    return union_event_types(flag_outbox_events)
