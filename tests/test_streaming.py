"""Tests that restarts, replayed batches and out-of-order events do not change streaming results."""

import random
import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from policylake.events import CLAIM, EVENT_TYPES, POLICY, PREMIUM
from policylake.plans.dashboards.views import register_view
from policylake.plans.ingestion.ingest import ingest
from policylake.plans.ingestion.publish import publish
from policylake.sources.dataset import Dataset
from policylake.sources.messages import MessageArchive, read_messages
from policylake.sources.store import EventStore
from policylake.streaming import arrears, feeds, monitor, recovery, reports
from policylake.streaming.archive import start_archive
from policylake.streaming.claim_alerts import OverdueClaimAlerts
from policylake.streaming.ingest import (
    ingest_continuously,
    run_stream_ingest,
    start_ingest,
)
from policylake.streaming.runtime import (
    ROCKSDB_STATE_STORE_CONFIG,
    stop_gracefully,
    start_foreach_batch,
)
from tests.support.compare import (
    assert_matches_sql,
    collect_sorted_rows,
    query_sql_rows,
)
from tests.support.tables import (
    LARGE_DATASET_CONFIG,
    TABLE_SCHEMAS,
    at,
    claim,
    message,
    policy,
    premium,
    read_rows,
    write_rows,
    write_tables,
)

MESSAGES_TABLE = "topic_messages"


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files for one table."""

    def __init__(self, spark, base_dir: Path, table: str) -> None:
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
            str(self.folder)
        )

    def add(self, *rows: dict) -> None:
        file_index = len(list(self.folder.iterdir()))
        write_rows(self.folder / f"{file_index}.parquet", self.table, list(rows))


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def shuffled_halves(data_dir: str, table: str) -> tuple[list[dict], list[dict]]:
    rows = read_rows(data_dir, table)
    random.Random(5).shuffle(rows)
    return rows[::2], rows[1::2]


INCREMENTAL_REPORTS = {
    "stream_policy_status_upsert": (reports.PolicyStatuses, [POLICY.table]),
    "stream_daily_new_policies": (reports.DailyNewPolicies, [POLICY.table]),
    "stream_customer_360": (
        reports.CustomerOverview,
        [event_type.table for event_type in EVENT_TYPES],
    ),
    "stream_overdue_claim_alerts": (OverdueClaimAlerts, [CLAIM.table]),
    "stream_arrears_episodes": (arrears.ArrearsEpisodes, [PREMIUM.table]),
    "stream_due_paid_match": (arrears.DuePaidMatches, [PREMIUM.table]),
    "stream_reject_rate": (monitor.RejectRates, [MESSAGES_TABLE]),
}


@pytest.mark.parametrize("name", INCREMENTAL_REPORTS)
def test_incremental_report_resumes_and_batch_replay_is_idempotent(
    spark, awkward_dir, tmp_path, name
):
    report_cls, tables = INCREMENTAL_REPORTS[name]
    sources = [FileStreamSource(spark, tmp_path, table) for table in tables]
    inputs = [source.stream for source in sources]
    if report_cls is reports.DailyNewPolicies:
        inputs.append(Dataset(spark, awkward_dir).products())
    report = report_cls(spark, str(tmp_path))
    for half in (0, 1):
        for source in sources:
            source.add(*shuffled_halves(awkward_dir, source.table)[half])
        report.start(*inputs).awaitTermination()
        delete_last_commit(tmp_path / "progress")
    assert report.table.versions() == [0, 1]
    assert_matches_sql(report.read().toArrow(), name, awkward_dir)
    assert all(
        spark.conf.get(setting, None) is None for setting in ROCKSDB_STATE_STORE_CONFIG
    )


@pytest.mark.parametrize("name", ["stream_customer_360", "stream_overdue_claim_alerts"])
def test_incremental_report_is_correct_across_snapshot(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    report_cls, tables = INCREMENTAL_REPORTS[name]
    monkeypatch.setattr(report_cls, "snapshot_every", 2)
    sources = [FileStreamSource(spark, tmp_path, table) for table in tables]
    report = report_cls(spark, str(tmp_path))
    for quarter in range(4):
        for source in sources:
            source.add(
                *shuffled_halves(awkward_dir, source.table)[quarter % 2][
                    quarter // 2 :: 2
                ]
            )
        report.start(*(source.stream for source in sources)).awaitTermination()
    assert_matches_sql(report.read().toArrow(), name, awkward_dir)


def test_skewed_instalment_join_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    for setting in (
        LARGE_DATASET_CONFIG | {"spark.sql.adaptive.enabled": "false"}
    ).items():
        session.conf.set(*setting)
    events = [premium(), *(premium("PREMIUM_PAID") for _ in range(200))]
    premiums_df = Dataset(
        session, write_tables(tmp_path, raw_premium_events=events)
    ).premiums()
    partition_ids = collect_sorted_rows(
        arrears.due_paid_matches(premiums_df, premiums_df).selectExpr(
            "spark_partition_id()"
        )
    )
    assert len(partition_ids) == 200 and len(set(partition_ids)) > 3


def test_event_time_triggers_alert_and_late_arriving_on_time_decision_retracts_it(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, CLAIM.table)
    alerts = OverdueClaimAlerts(spark, str(tmp_path))

    def process_and_get_alerts(*events: dict) -> list[str]:
        source.add(*events)
        alerts.start(source.stream).awaitTermination()
        return [row.claim_id for row in alerts.read().collect()]

    deadline_event = claim("CLAIM_REVIEWING", "2024-03-31", claim_id="other")
    assert (
        process_and_get_alerts(claim("CLAIM_SUBMITTED", "2024-03-01"), deadline_event)
        == []
    )
    assert process_and_get_alerts(
        claim("CLAIM_REVIEWING", "2024-04-01", claim_id="other")
    ) == ["K1"]
    assert process_and_get_alerts(claim("CLAIM_REJECTED", "2024-03-31")) == []


def test_overview_removes_customers_without_active_policies(spark, tmp_path):
    sources = [
        FileStreamSource(spark, tmp_path, event_type.table)
        for event_type in EVENT_TYPES
    ]
    overview = reports.CustomerOverview(spark, str(tmp_path))

    def process_and_get_customers(event: dict) -> list[str]:
        sources[0].add(event)
        overview.start(*(source.stream for source in sources)).awaitTermination()
        return [row.customer_id for row in overview.read().collect()]

    assert process_and_get_customers(policy("POLICY_ISSUED", "2023-01-01")) == ["C1"]
    assert process_and_get_customers(
        policy("POLICY_RENEWED", "2024-01-01", customer_id="C2")
    ) == ["C2"]
    assert (
        process_and_get_customers(
            policy("POLICY_LAPSED", "2024-06-01", customer_id="C2")
        )
        == []
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_streaming_ingestion_deduplicates_events_and_dead_letters(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual_rows = collect_sorted_rows(run_stream_ingest(spark, data_dir))
    candidate_rows = query_sql_rows("possible_store_contents", data_dir)
    assert set(actual_rows) <= set(candidate_rows)
    assert sorted(row[:2] for row in actual_rows) == sorted(
        {row[:2] for row in candidate_rows}
    )


def test_single_file_is_fully_replayed_in_multiple_batches(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    batch_sizes = []
    stream_df = feeds.read_event_stream(dataset, POLICY)
    query = start_foreach_batch(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path),
    )
    query.awaitTermination()
    assert (
        len(batch_sizes) == feeds.NUM_BATCHES
        and sum(batch_sizes) == dataset.policies().count()
    )


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, POLICY.table)
    for _ in range(6):
        source.add(policy())
    source_dir = str(source.folder)
    assert feeds.prepare_stream_source(
        spark, source_dir, TABLE_SCHEMAS[POLICY.table]
    ) == (source_dir, 2)


def test_staged_batches_deliver_all_messages_in_order(spark, awkward_dir, tmp_path):
    messages_df = Dataset(spark, awkward_dir).messages()
    batches = []

    def record_batch(batch_df, batch_id):
        batches.append(sorted(batch_df.select("msg_partition", "msg_offset").collect()))

    for source_dir in feeds.stage_batches(
        messages_df, feeds.topic_order_bucket(messages_df)
    ):
        stream_df = read_messages(spark, source_dir, streaming=True)
        start_foreach_batch(stream_df, record_batch, str(tmp_path)).awaitTermination()
    assert len(batches) == feeds.NUM_BATCHES
    assert sum(batches, []) == sorted(
        messages_df.select("msg_partition", "msg_offset").collect()
    )


def test_restart_reprocesses_only_partially_written_batch(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, MESSAGES_TABLE)
    store = EventStore(spark, tmp_path / "store")
    completed_batch_ids = []

    def run_ingest(target: EventStore) -> None:
        start_ingest(
            source.stream,
            target,
            str(tmp_path / "progress"),
            after_batch=lambda validated, batch_id, seconds: completed_batch_ids.append(
                batch_id
            ),
        ).awaitTermination()

    source.add(message(POLICY.topic, policy()))
    run_ingest(store)
    source.add(message(POLICY.topic, policy()), message(CLAIM.topic, claim()))
    with pytest.raises(StreamingQueryException, match=recovery.DrillFailure.__name__):
        run_ingest(recovery.FailingStore(store))
    assert store.all_events().count() == 2
    run_ingest(store)
    assert store.all_events().count() == 3
    assert completed_batch_ids == [0, 1]


def test_late_event_updates_its_report_month_in_next_query(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, MESSAGES_TABLE)
    store = EventStore(spark, tmp_path / "store")
    view = "v_premium_collection_rate"

    def process_and_get_due_counts(event_time: str) -> dict:
        source.add(message(PREMIUM.topic, premium(time=event_time)))
        start_ingest(
            source.stream,
            store,
            str(tmp_path / "progress"),
            after_batch=lambda *args: register_view(store, view),
        ).awaitTermination()
        return dict(
            collect_sorted_rows(
                spark.sql(f"SELECT report_month, total_due FROM {view}")
            )
        )

    assert process_and_get_due_counts("2025-03-09") == {at("2025-03-01"): 1}
    assert process_and_get_due_counts("2019-05-09") == {
        at("2025-03-01"): 1,
        at("2019-05-01"): 1,
    }


def test_stream_can_start_before_messages_are_published(spark, awkward_dir, tmp_path):
    topics_dir = tmp_path / "topics"
    store = EventStore(spark, tmp_path / "store")
    topics_dir.mkdir()
    checkpoint_dir = str(tmp_path / "progress")
    query = ingest_continuously(
        spark, str(topics_dir), store.root, checkpoint_dir, interval="1 second"
    )
    try:
        query.processAllAvailable()
        publish(spark, awkward_dir, str(topics_dir))
        query.processAllAvailable()
    finally:
        stop_gracefully(query)
    assert all(not store.events(event_type).isEmpty() for event_type in EVENT_TYPES)


def test_graceful_shutdown_completes_in_flight_batch(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, POLICY.table)
    write_started = threading.Event()
    batch_sizes = []

    def write_slowly(batch_df, batch_id):
        write_started.set()
        threading.Event().wait(1)
        batch_sizes.append(batch_df.count())

    source.add(policy(), policy())
    query = start_foreach_batch(
        source.stream, write_slowly, str(tmp_path / "progress"), "1 second"
    )
    assert write_started.wait(60)
    stop_gracefully(query)
    assert batch_sizes == [2] and not query.isActive
    assert (tmp_path / "progress/commits/0").exists()


def test_archive_deduplicates_messages_and_can_be_ingested(
    spark, awkward_dir, tmp_path
):
    source = FileStreamSource(spark, tmp_path, MESSAGES_TABLE)
    archive_path = str(tmp_path / "archive")
    archive = MessageArchive(spark, archive_path)
    for run_index, rows in enumerate(shuffled_halves(awkward_dir, MESSAGES_TABLE)):
        source.add(*rows)
        start_archive(
            source.stream, archive, str(tmp_path / f"lost-{run_index}")
        ).awaitTermination()
    messages_df = Dataset(spark, awkward_dir).messages().distinct()
    assert collect_sorted_rows(
        archive.read().select(messages_df.columns)
    ) == collect_sorted_rows(messages_df)

    store = EventStore(spark, tmp_path / "store")
    ingest(spark, archive_path, store.root)
    assert_matches_sql(
        recovery.count_stored_by_topic(store).toArrow(),
        "stream_ingest_restart",
        awkward_dir,
    )


def test_monitor_counts_all_deliveries_and_lag_reaches_zero(spark, sample_dir):
    rows = (
        monitor.run_ingest_progress_monitor(spark, sample_dir)
        .orderBy("batch_id")
        .collect()
    )
    assert all(row.batch_deliveries_per_second > 0 for row in rows)
    for topic, partition, valid_count, error_count, _, next_offset in query_sql_rows(
        "ingest_counters", sample_dir
    ):
        batches = [
            row for row in rows if (row.topic, row.msg_partition) == (topic, partition)
        ]
        lags = [row.offset_lag for row in batches]
        assert [row.batch_id for row in batches] == [0, 1, 2]
        assert sum(row.deliveries for row in batches) == valid_count + error_count
        assert sum(row.errors for row in batches) == error_count
        assert lags == sorted(lags, reverse=True) and lags[-1] == 0
        assert (batches[-1].next_offset, batches[-1].deliveries_behind) == (
            next_offset,
            0,
        )
