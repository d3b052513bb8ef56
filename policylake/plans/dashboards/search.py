"""Dashboard search filters over the stored event history."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from policylake import codes
from policylake.events import POLICY, EventType
from policylake.operators.skew import broadcast_if_small
from policylake.plans.ingestion.ingest import new_store
from policylake.sources.dataset import Dataset
from policylake.sources.store import EventStore


def search_events(
    store: EventStore,
    kind: EventType,
    since: datetime | None = None,
    until: datetime | None = None,
    product_type: Collection[str] | None = None,
    **column_filters: Collection | None,
) -> DataFrame:
    """Return the events matching all given filters, skipping files outside the time range.

    ``column_filters`` maps columns to allowed values, such as ``channel=["AGENT"]`` for policies
    or ``is_lapse_risk=[True]`` for premiums. ``product_type`` applies to policies only.
    """
    events = store.events_between(kind, since, until)
    for column, values in column_filters.items():
        if values is not None:
            events = events.filter(col(column).isin(list(values)))
    if product_type is not None:
        products = store.products().filter(col("product_type").isin(list(product_type)))
        events = events.join(broadcast_if_small(products), "product_code", "left_semi")
    return events.select(*kind.column_names)


def run_dashboard_event_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find health policies issued or renewed through agents or online in the summer of 2024."""
    dataset = Dataset(spark, data_dir)
    store = new_store(spark, [POLICY], history=dataset)
    store.add_products(dataset.products())
    matching_events = search_events(
        store,
        POLICY,
        since=datetime(2024, 5, 15, tzinfo=UTC),
        until=datetime(2024, 8, 10, tzinfo=UTC),
        event_type=[codes.POLICY_ISSUED, codes.POLICY_RENEWED],
        product_type=["HEALTH"],
        channel=["AGENT", "DIGITAL"],
    )
    return matching_events.select(
        "event_id",
        "event_type",
        "event_timestamp",
        "policy_number",
        "customer_id",
        "product_code",
        "channel",
        "annual_premium",
    )
