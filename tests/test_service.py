"""Tests for the ingestion service: long-lived views, retries and concurrent writers."""

import time

from policylake.events import CLAIM, POLICY
from policylake.plans.dashboards.lasting import register_store
from policylake.plans.dashboards.refresh import StoredClaimAnalysis
from policylake.plans.dashboards.views import VIEWS
from policylake.plans.ingestion.products import set_up_store
from policylake.sources.dataset import Dataset
from policylake.sources.store import EventStore
from policylake.streaming import recovery
from policylake.streaming.ingest import Retry, start_ingest
from policylake.streaming.service import start_ingestion_service
from tests.support.compare import (
    assert_matches_sql,
    collect_sorted_rows,
    query_sql_rows,
)
from tests.support.tables import message, policy
from tests.test_streaming import MESSAGES_TABLE, FileStreamSource


def test_registered_views_and_materialized_report_reflect_every_batch(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    store = EventStore(spark, tmp_path / "store")
    dashboard_session = spark.newSession()
    report = StoredClaimAnalysis(spark, f"{tmp_path}/report")
    register_store(dashboard_session, store.root)
    assert dashboard_session.table("v_monthly_claim_analysis").isEmpty()

    store.import_events(CLAIM, dataset.claims().filter("id % 2 = 0"))
    report.refresh_from(store)
    set_up_store(store, dataset.products())
    store.import_history(dataset)
    store.compact()
    report.refresh_from(store)
    for view in VIEWS:
        assert_matches_sql(
            dashboard_session.table(view).toArrow(),
            view.removeprefix("v_"),
            awkward_dir,
        )
    refreshed_df = report.read().drop("refresh_action")
    assert_matches_sql(refreshed_df.toArrow(), "monthly_claim_analysis", awkward_dir)
    assert collect_sorted_rows(
        Dataset(spark, store.root).claims()
    ) == collect_sorted_rows(dataset.claims())


def test_failed_write_is_recorded_and_retried_without_restart(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, MESSAGES_TABLE)
    store = EventStore(spark, tmp_path / "store")
    source.add(
        message(POLICY.topic, policy(product_code="LIFE-WHOLE")),
        message("other", b"{}"),
    )
    failing_store = recovery.FailingStore(store)
    retry = Retry(attempts=2, pause_seconds=0)
    start_ingestion_service(
        str(source.folder), failing_store, f"{tmp_path}/progress", retry=retry
    ).awaitTermination()

    (failure,) = store.write_failures().collect()
    assert (failure.batch, failure.attempt) == (0, 1) and failure.failed_at
    new_session = spark.newSession()
    register_store(new_session, store.root)
    assert (
        new_session.table("v_daily_new_policies").count()
        == store.dead_letters().count()
        == 1
    )


def test_stream_can_be_stopped_during_unlimited_retries(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path, MESSAGES_TABLE)
    store = EventStore(spark, tmp_path / "store")
    source.add(message(POLICY.topic, policy()))
    monkeypatch.setattr(store, "add_events", lambda *args: 1 / 0)
    query = start_ingest(
        source.stream, store, f"{tmp_path}/progress", retry=Retry(None, 0.1)
    )
    while store.write_failures().count() < 3:
        assert not query.awaitTermination(0.2)
    query.stop()
    time.sleep(0.5)
    failure_count = store.write_failures().count()
    time.sleep(0.5)
    assert store.write_failures().count() == failure_count
    assert not list(tmp_path.glob("progress/commits/[0-9]*"))


def test_concurrent_writers_store_each_event_and_dead_letter_once(
    spark, sample_dir, tmp_path, monkeypatch
):
    data_dir = sample_dir
    store = EventStore(spark, tmp_path)
    monkeypatch.setattr(
        "policylake.plans.ingestion.ingest.work_folder", lambda *_: store.root
    )
    actual_rows = collect_sorted_rows(
        recovery.run_ingest_concurrent_writers(spark, data_dir)
    )
    candidate_rows = query_sql_rows("events_of_all_writers", data_dir)
    assert set(actual_rows) <= set(candidate_rows)
    assert sorted(row[:3] for row in actual_rows) == sorted(
        {row[:3] for row in candidate_rows}
    )

    assert store.dead_letters().count() == len(
        query_sql_rows("route_dead_letters", data_dir)
    )
    for event_type in store.event_types:
        ids = collect_sorted_rows(store.events(event_type).select("id"))
        assert len(set(ids)) == len(ids)
