"""Tests for event store contents after ingestion, backfill and replay, including idempotency."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from policylake.events import CLAIM, EVENT_TYPES, POLICY, PREMIUM
from policylake.operators import overlap
from policylake.plans.dashboards.search import search_events
from policylake.plans.ingestion.backfill import backfill
from policylake.plans.ingestion.commissions import COMMISSION
from policylake.plans.ingestion.dead_letters import (
    replay,
    route_dead_letters,
    tidy_channel_and_dates,
)
from policylake.plans.ingestion.ingest import ingest
from policylake.plans.ingestion.products import set_up_store, build_standard_products
from policylake.plans.ingestion.publish import get_quarantine_table
from policylake.sources.dataset import Dataset
from policylake.sources.store import EventStore
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    to_payload_fields,
    at,
    claim,
    message,
    policy,
    premium,
    write_rows,
    write_tables,
)


def collect_store_rows(store: EventStore) -> list[list[tuple]]:
    return [
        *(collect_sorted_rows(store.events(event_type)) for event_type in EVENT_TYPES),
        collect_sorted_rows(store.dead_letters()),
    ]


@pytest.fixture
def store(spark, tmp_path) -> EventStore:
    return EventStore(spark, tmp_path / "store")


@pytest.fixture
def deliver(spark, store, tmp_path_factory):
    def ingest_messages(*messages: dict):
        source_path = tmp_path_factory.mktemp("batch") / "messages.parquet"
        write_rows(source_path, "topic_messages", list(messages))
        return ingest(spark, str(source_path), store.root)

    return ingest_messages


@pytest.fixture(scope="module")
def filled(spark, awkward_dir, tmp_path_factory) -> EventStore:
    dataset = Dataset(spark, awkward_dir)
    populated_store = EventStore(spark, tmp_path_factory.mktemp("store"))
    populated_store.import_history(dataset)
    ingest(spark, dataset.messages_path, populated_store.root)
    return populated_store


def test_ingestion_is_idempotent(spark, awkward_dir, filled):
    rows_before = collect_store_rows(filled)
    ingest(spark, Dataset(spark, awkward_dir).messages_path, filled.root)
    assert collect_store_rows(filled) == rows_before


@pytest.mark.parametrize("kind", EVENT_TYPES, ids=lambda kind: kind.name)
def test_ingestion_preserves_history_and_assigns_unique_ids(
    spark, awkward_dir, filled, kind
):
    history_df = Dataset(spark, awkward_dir).events(kind)
    events_df = filled.events(kind)
    imported_df = events_df.filter("source_offset IS NULL").select(history_df.columns)
    assert collect_sorted_rows(imported_df) == collect_sorted_rows(history_df)
    ids, event_ids, ingestion_times = zip(
        *collect_sorted_rows(events_df.select("id", "event_id", "ingested_at"))
    )
    assert len(set(ids)) == len(set(event_ids)) == len(ids) > history_df.count()
    assert None not in ids + ingestion_times


def test_every_file_is_sorted_by_event_time(filled):
    files = list(Path(filled.path(PREMIUM.table)).glob("*/*/event_year=*/*.parquet"))
    assert files
    for file in files:
        timestamps = pq.read_table(file)["event_timestamp"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_copy_preserves_rows_and_compacts_files(filled, tmp_path):
    copied_store = filled.copy_to(tmp_path / "copy")
    assert collect_store_rows(copied_store) == collect_store_rows(filled)
    assert len(copied_store.claims().inputFiles()) < len(filled.claims().inputFiles())


def test_new_store_is_empty_and_seeding_is_idempotent(spark, store):
    for _ in range(2):
        set_up_store(store, build_standard_products(spark))
    assert store.products().count() == 5
    assert collect_store_rows(store) == [[], [], [], []]
    assert "loss_ratio" in store.claims().columns


@pytest.mark.parametrize(
    "broadcast_limit", [100, 1, 0], ids=["hashes", "filter", "shuffle"]
)
def test_deduplication_keeps_first_valid_event_per_table(
    store, deliver, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(overlap, "MAX_BROADCAST_ROWS", broadcast_limit)
    result = deliver(
        message(PREMIUM.topic, premium(event_id="same", amount=3), msg_partition=1),
        message(PREMIUM.topic, premium(event_id="same", amount=0)),
        message(PREMIUM.topic, premium(event_id="same", amount=2)),
    )
    deliver(
        message(
            PREMIUM.topic,
            premium(event_id="same", amount=1, time="2019-01-01"),
            msg_offset=0,
        ),
        message(PREMIUM.topic, premium(event_id="other", amount=4, time="1970-01-20")),
        message(CLAIM.topic, claim(event_id="same")),
    )
    assert (result.processed, result.errors) == (2, 1)
    assert collect_sorted_rows(store.premiums().select("event_id", "amount")) == [
        ("other", 4),
        ("same", 2),
    ]
    assert store.claims().count() == store.dead_letters().count() == 1


def test_uncommitted_files_from_crashed_writer_are_ignored(store, deliver):
    deliver(message(POLICY.topic, policy()))
    table_dir = Path(store.path(POLICY.table))
    (committed_file,) = table_dir.glob("*/*/event_year=*/*.parquet")
    uncommitted_file = (
        table_dir / ".draft-crashed/origin=added/event_year=2024/part-crashed.parquet"
    )
    uncommitted_file.parent.mkdir(parents=True)
    uncommitted_file.write_bytes(committed_file.read_bytes())
    deliver(message(POLICY.topic, policy()))
    assert store.policies().count() == 2


def test_invalid_utf8_in_dead_letters_is_decoded_with_replacement_characters(
    store, deliver
):
    # Synthetic invalid UTF-8: truncated, overlong, a surrogate and an out-of-range code point.
    payloads = [b"a\xe2\x82", b"\xc0\xaf", b"\xed\xa0\x80z", b"\xf4\x90\x80\x80"]
    payloads += [b"\xf0\x9f\x98!\xff"]
    deliver(*(message(CLAIM.topic, payload) for payload in payloads))
    dead_letters = store.dead_letters().orderBy("msg_offset").collect()
    assert [row.raw for row in dead_letters] == [
        p.decode(errors="replace") for p in payloads
    ]
    assert all(row.reason.startswith("json_parse_error: ") for row in dead_letters)


def test_replay_recovers_repairable_events_once(store, deliver):
    deliver(
        message(POLICY.topic, policy(event_id="mendable", channel=" agent")),
        message(
            POLICY.topic, policy(event_id="hopeless", channel="agent", annual_premium=0)
        ),
    )
    recovered_df = replay(store.dead_letters(), store, tidy_channel_and_dates)
    assert collect_sorted_rows(recovered_df.select("event_id", "repaired")) == [
        ("mendable", True)
    ]
    assert store.policies().first().channel == "AGENT"
    failed_df = store.replay_outcomes().filter("stage IS NOT NULL")
    assert collect_sorted_rows(failed_df.select("detail")) == [
        ("annual_premium must be positive",)
    ]

    rows_before = collect_store_rows(store)
    assert replay(store.dead_letters(), store, tidy_channel_and_dates).isEmpty()
    assert collect_store_rows(store) == rows_before


def test_replay_records_latest_failure_reason(store, deliver):
    payload = to_payload_fields(policy(channel="agent")) | {
        "policy_start_date": "2024-02-30"
    }
    deliver(message(POLICY.topic, payload))
    for repair, reason in (
        (None, "business_validation: unknown channel: agent"),
        (tidy_channel_and_dates, "storage_validation: policy_start_date"),
    ):
        replay(store.dead_letters(), store, repair)
        assert collect_sorted_rows(store.replay_outcomes().select("reason")) == [
            (reason,)
        ]
    assert store.dead_letters().count() == 1


def test_routing_publishes_only_new_dead_letters(spark, store, tmp_path, monkeypatch):
    published_counts = []
    monkeypatch.setattr(
        "policylake.plans.ingestion.dead_letters.write_messages",
        lambda messages_df, destination: published_counts.append(messages_df.count()),
    )
    invalid_messages = [message(CLAIM.topic, b"made-up garbage") for _ in range(5)]
    for count in (2, 5):
        data_dir = write_tables(
            tmp_path / str(count), topic_messages=invalid_messages[:count]
        )
        route_dead_letters(
            Dataset(spark, data_dir).messages(), store, "kafka://brokers"
        )
    assert published_counts == [2, 3]


def test_replay_without_repair_leaves_values_unchanged(store, deliver):
    deliver(message(POLICY.topic, policy(channel=" agent")))
    assert replay(store.dead_letters(), store).isEmpty()


def test_backfill_and_quarantine_are_idempotent(spark, awkward_dir, store):
    outbox_df = Dataset(spark, awkward_dir).outbox(PREMIUM)
    assert not backfill(outbox_df, PREMIUM, store).isEmpty()
    quarantined = collect_sorted_rows(get_quarantine_table(store, PREMIUM).read())
    assert backfill(outbox_df, PREMIUM, store).isEmpty()
    assert (
        collect_sorted_rows(get_quarantine_table(store, PREMIUM).read())
        == quarantined
        != []
    )


def test_adding_event_type_does_not_affect_existing_types(spark, awkward_dir, tmp_path):
    source_path = Dataset(spark, awkward_dir).messages_path
    base_store = EventStore(spark, tmp_path / "three")
    extended_store = EventStore(spark, tmp_path / "four", [*EVENT_TYPES, COMMISSION])
    for target in (base_store, extended_store):
        ingest(spark, source_path, target.root, target.event_types)
    assert not extended_store.events(COMMISSION).isEmpty()
    for event_type in EVENT_TYPES:
        expected, actual = (
            collect_sorted_rows(s.events(event_type).select(event_type.column_names))
            for s in (base_store, extended_store)
        )
        assert expected == actual


def test_search_filters_are_optional_and_time_range_is_half_open(store, deliver):
    timestamps = [
        "2023-12-31T23:59:59.999",
        "2024-01-01",
        "2024-12-31T23:59:59.999",
        "2025-01-01",
    ]
    events = [
        premium(time=t, event_id=t, days_overdue=15 * n)
        for n, t in enumerate(timestamps)
    ]
    deliver(*(message(PREMIUM.topic, event) for event in events))

    def search_event_ids(**filters) -> list[str]:
        return sorted(
            row.event_id for row in search_events(store, PREMIUM, **filters).collect()
        )

    assert search_event_ids() == timestamps
    assert (
        search_event_ids(since=at("2024-01-01"), until=at("2025-01-01"))
        == timestamps[1:3]
    )
    assert search_event_ids(is_lapse_risk=[True], event_type=None) == timestamps[2:]
    assert search_event_ids(event_type=[]) == []
