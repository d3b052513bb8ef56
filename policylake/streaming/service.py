"""End-to-end service: bootstraps five persistent views and keeps them current through ingestion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from policylake.functions.utc import before
from policylake.plans.dashboards.lasting import create_views, register_store
from policylake.plans.dashboards.views import DASHBOARD_OVERVIEW_SQL
from policylake.plans.ingestion.ingest import new_store
from policylake.plans.ingestion.products import set_up_store
from policylake.sources.dataset import Dataset
from policylake.sources.folders import work_folder
from policylake.sources.messages import read_messages
from policylake.sources.store import EventStore
from policylake.streaming.feeds import StagedStreamSource
from policylake.streaming.ingest import (
    BOUNDED_RETRY_POLICY,
    AfterBatchCallback,
    Retry,
    start_ingest,
)
from policylake.streaming.recovery import FailingStore
from policylake.streaming.runtime import process_all_available, stop_gracefully

SECOND_WAVE_START_DATE = date(2025, 7, 1)


def start_ingestion_service(
    source: str,
    store: EventStore,
    progress: str,
    interval: str | None = None,
    products: DataFrame | None = None,
    retry: Retry = Retry(),
    after_batch: AfterBatchCallback | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Create the tables, product list and views if missing, then start ingesting ``source``."""
    set_up_store(store, products)
    create_views(store)
    messages = read_messages(
        store.spark, source, store.topics, streaming=True, **source_options
    )
    return start_ingest(messages, store, progress, interval, after_batch, retry)


def run_serve_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the dashboard at startup and after each of two loads, injecting a write failure."""
    dataset = Dataset(spark, data_dir)
    snapshot_dir = work_folder(spark, "readings")
    source = StagedStreamSource(
        dataset.messages(), (~before(SECOND_WAVE_START_DATE, "sent_at")).cast("int")
    )
    store = FailingStore(new_store(spark))
    checkpoint_dir = work_folder(spark, "progress")
    query = start_ingestion_service(
        source.path,
        store,
        checkpoint_dir,
        "200 milliseconds",
        dataset.products(),
        BOUNDED_RETRY_POLICY,
    )
    try:
        dashboard_session = spark.newSession()
        register_store(dashboard_session, store.root)
        for waves_done in range(3):
            if waves_done:
                source.deliver(waves_done - 1)
                process_all_available(query)
            dashboard_session.sql(DASHBOARD_OVERVIEW_SQL).write.parquet(
                f"{snapshot_dir}/waves_done={waves_done}"
            )
    finally:
        stop_gracefully(query)
    snapshots = spark.read.parquet(snapshot_dir)
    return snapshots.select("waves_done", "view_name", "row_count", "headline_total")
