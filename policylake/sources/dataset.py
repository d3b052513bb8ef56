"""Read access to a folder of tables, each a Parquet file or folder called ``<name>.parquet``."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from policylake.events import CLAIM, EVENT_TYPES, POLICY, PREMIUM, EventType
from policylake.sources import schemas
from policylake.sources.journal import JournalTable, is_journal

# Columns common to policy, claim and premium events.
_SHARED_COLUMNS = (
    "event_id",
    "event_type",
    "event_timestamp",
    "policy_number",
    "customer_id",
    "ingested_at",
)


def union_event_types(
    build_df: Callable[[EventType], DataFrame],
    event_types: Sequence[EventType] = EVENT_TYPES,
) -> DataFrame:
    """Call ``build_df`` for each event type and union the results by column name."""
    return reduce(
        lambda left, right: left.unionByName(right), map(build_df, event_types)
    )


class Dataset:
    """Reads tables with fixed schemas from a root folder, such as the root of a store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def events(self, event_type: EventType) -> DataFrame:
        return self._read(event_type.table, schemas.raw_event_schema(event_type))

    def policies(self) -> DataFrame:
        return self.events(POLICY)

    def claims(self) -> DataFrame:
        return self.events(CLAIM)

    def premiums(self) -> DataFrame:
        return self.events(PREMIUM)

    def all_events(self) -> DataFrame:
        """Union the three event tables' shared columns, with the event type name as ``source``."""
        return union_event_types(
            lambda event_type: self.events(event_type).select(
                lit(event_type.name).alias("source"), *_SHARED_COLUMNS
            )
        )

    def products(self) -> DataFrame:
        return self._read("dim_product", schemas.PRODUCTS)

    def product_feed(self) -> DataFrame:
        return self._read("product_feed", schemas.PRODUCT_FEED)

    def outbox(self, event_type: EventType) -> DataFrame:
        return self._read(f"{event_type.name}_outbox", schemas.outbox(event_type))

    def dead_letters(self) -> DataFrame:
        return self._read("dead_letter_events", schemas.DEAD_LETTERS)

    @property
    def messages_path(self) -> str:
        return self.path("topic_messages")

    def messages(self) -> DataFrame:
        return self._read("topic_messages", schemas.MESSAGES)

    def _read(self, table: str, schema: str) -> DataFrame:
        if is_journal(self.spark, self.path(table)):
            return JournalTable(self.spark, self.path(table), schema).read()
        return self.spark.read.schema(schema).parquet(self.path(table))
