"""The event store: append-only raw event tables, dead letters and the product dimension.

Every table is a journal table, so consumers, backfills, replays and compaction can run
concurrently. Raw tables are partitioned by event year and their files are sorted by event time, so
a time range query prunes other years by partition and skips other months by file statistics.
Monthly partitions would make every micro-batch write dozens of small files, because events can
arrive years late.
"""

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from policylake.concurrency import run_concurrently
from policylake.events import EVENT_TYPES, EventType
from policylake.functions.utc import utc_date, utc_month
from policylake.operators.keyed import last_per_key
from policylake.operators.validation import enrich
from policylake.sources import schemas
from policylake.sources.dataset import Dataset
from policylake.sources.folders import exists, write_file
from policylake.sources.journal import TARGET_FILE_BYTES, JournalTable
from policylake.sources.tables import empty_table

# Deduplication order: when valid events in a batch share an id, the first one is stored.
SOURCE_POSITION = ("source_partition", "source_offset")
# Sentinel source_partition values for events that were not read directly from a topic.
BACKFILL_PARTITION = -1
REPLAY_PARTITION = -2

_REJECTION_EXPRS = (
    "topic AS original_topic",
    "stage",
    "detail",
    "stage || ': ' || coalesce(detail, 'not one JSON object in UTF-8') AS reason",
    "make_valid_utf8(CAST(msg_value AS STRING)) AS raw",
)


class EventStore(Dataset):
    """A dataset written by this library. Tables read as empty until their first write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        event_types: Sequence[EventType] = EVENT_TYPES,
    ) -> None:
        super().__init__(spark, root)
        self.event_types = tuple(event_types)
        self.topics = [event_type.topic for event_type in event_types]
        self._products = JournalTable(
            spark, self.path("dim_product"), schemas.PRODUCTS, key=["product_code"]
        )
        self.letter_table = JournalTable(
            spark,
            self.path("dead_letter_events"),
            schemas.STORED_DEAD_LETTERS,
            key=["original_topic", "msg_partition", "msg_offset"],
            serial="letter_id",
        )
        self._replays = JournalTable(
            spark, self.path("replay_outcomes"), schemas.REPLAY_OUTCOMES
        )

    def table(self, event_type: EventType) -> JournalTable:
        return JournalTable(
            self.spark,
            self.path(event_type.table),
            schemas.stored_event_schema(event_type),
            key=["event_id"],
            folder_by="event_year",
            sort_by=["event_timestamp"],
            serial="id",
        )

    def report_tables(self) -> dict[str, JournalTable]:
        """Return the raw event tables and the product dimension, keyed by table name."""
        raw_tables = {t.table: self.table(t) for t in (*EVENT_TYPES, *self.event_types)}
        return raw_tables | {"dim_product": self._products}

    def create(self) -> None:
        """Create the tables if they do not exist."""
        for table in (
            *map(self.table, self.event_types),
            self._products,
            self.letter_table,
        ):
            table.create()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files. The originals stay on disk; see ``replaced_folders``."""
        run_concurrently(
            self.spark,
            (partial(table.compact, target_bytes) for table in self._tables()),
        )

    def replaced_folders(self) -> list[str]:
        return [
            folder for table in self._tables() for folder in table.replaced_folders()
        ]

    def events(self, event_type: EventType) -> DataFrame:
        return self.table(event_type).read()

    def events_between(
        self,
        event_type: EventType,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Return the events from ``since`` (inclusive) to ``until`` (exclusive)."""
        events = self.events(event_type)
        timestamp, month, year = map(
            col, ("event_timestamp", "event_month", "event_year")
        )
        if since is not None:
            start = since.astimezone(UTC).date().replace(day=1)
            events = events.filter(
                (timestamp >= since) & (month >= start) & (year >= start.year)
            )
        if until is not None:
            end = (until.astimezone(UTC) - timedelta.resolution).date()
            events = events.filter(
                (timestamp < until) & (month <= end) & (year <= end.year)
            )
        return events

    def events_added(self, event_type: EventType, batch_id: int | None) -> DataFrame:
        """Return the events written by one batch, reading only that batch's files."""
        first_batch, last_batch = (0, -1) if batch_id is None else (batch_id, batch_id)
        return self.table(event_type).added(first_batch, last_batch).drop("batch")

    def products(self) -> DataFrame:
        return self._products.read()

    def dead_letters(self) -> DataFrame:
        return self.letter_table.read()

    def replay_outcomes(self) -> DataFrame:
        """Return the latest outcome of each replayed dead letter. ``stage`` is null if valid."""
        return last_per_key(
            self._replays.read(), ["original_topic", "letter_id"], ["replayed_at"]
        )

    def write_failures(self) -> DataFrame:
        """Return one row per failed attempt to write a batch."""
        if not exists(self.spark, failures_dir := f"{self.root}/write_failures"):
            return empty_table(self.spark, schemas.WRITE_FAILURES)
        return self.spark.read.schema(schemas.WRITE_FAILURES).json(failures_dir)

    def follow_events(self, event_type: EventType) -> DataFrame:
        """Return a stream of the existing events and any that are appended later."""
        return self.table(event_type).follow()

    def follow_dead_letters(self) -> DataFrame:
        return self.letter_table.follow()

    def import_events(self, event_type: EventType, events: DataFrame) -> None:
        """Enrich and import rows from another raw table, preserving row ids and ingestion times."""
        positions = empty_table(
            self.spark, "source_partition int, source_offset bigint"
        )
        padded_df = events.unionByName(positions, allowMissingColumns=True)
        self.table(event_type).append_new(
            _with_calendar_columns(enrich(padded_df, event_type))
        )

    def import_history(self, source: Dataset) -> None:
        """Seed the store from the raw tables of another dataset."""
        imports = (
            partial(self.import_events, t, source.events(t)) for t in self.event_types
        )
        run_concurrently(self.spark, imports)

    def copy_to(self, root: str) -> "EventStore":
        """Copy events, products, dead letters and replay outcomes to ``root``, one batch each."""
        target = EventStore(self.spark, root, self.event_types)
        target.create()
        target.import_history(self)
        target._products.append_new(self.products())
        target.letter_table.append_new(self.dead_letters())
        target._replays.append_new(self.replay_outcomes())
        return target

    def add_events(
        self,
        event_type: EventType,
        events: DataFrame,
        ingested_at: datetime,
        dedup_order: Sequence[str] = SOURCE_POSITION,
        row_count: int | None = None,
    ) -> int | None:
        """Append valid events with their source position, skipping ids that are already stored.

        Returns the id of the batch that contains the new events, for use with ``events_added``.
        """
        df = events.withColumn("ingested_at", lit(ingested_at))
        return self.table(event_type).append_new(
            _with_calendar_columns(df), dedup_order, row_count
        )

    def add_dead_letters(
        self, rejected_df: DataFrame, row_count: int | None = None
    ) -> None:
        """Append a dead letter for each message that failed validation, unless it has one."""
        dead_letters = rejected_df.selectExpr(
            *_REJECTION_EXPRS,
            "msg_partition",
            "msg_offset",
            "current_timestamp() AS rejected_at",
        )
        self.letter_table.append_new(dead_letters, ["rejected_at"], row_count)

    def add_replay_outcomes(self, validated_df: DataFrame) -> None:
        """Record validation results of replayed dead letters, whose offsets are their ids."""
        self._replays.append_new(
            validated_df.selectExpr(
                *_REJECTION_EXPRS, "msg_offset AS letter_id", "now() AS replayed_at"
            )
        )

    def add_write_failure(self, batch_id: int, attempt: int, error: Exception) -> None:
        now = datetime.now(UTC).isoformat()
        line = json.dumps(
            dict(failed_at=now, batch=batch_id, attempt=attempt, error=str(error))
        )
        write_file(
            self.spark,
            f"{self.root}/write_failures/{uuid.uuid4().hex}.json",
            line.encode(),
        )

    def add_products(
        self, products: DataFrame, first_by: Sequence[str] | None = None
    ) -> None:
        """Append products with new codes, keeping the first duplicate in ``first_by`` order."""
        self._products.append_new(products, first_by)

    def _tables(self) -> list[JournalTable]:
        return [*self.report_tables().values(), self.letter_table, self._replays]


def _with_calendar_columns(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {"event_month": utc_month(), "event_year": F.year(utc_date())}
    )
