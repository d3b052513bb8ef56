"""Tests for publishing outbox rows and dead letters, with payloads verified in plain Python."""

import json
from collections import Counter

import pytest

from policylake.events import EVENT_TYPES
from policylake.plans.ingestion.dead_letters import route_dead_letters
from policylake.plans.ingestion.publish import (
    encode_events,
    publish,
    run_publish_events,
    validate_outboxes,
)
from policylake.sources.dataset import Dataset
from policylake.sources.messages import read_messages
from policylake.sources.store import EventStore
from tests.support.compare import collect_sorted_rows
from tests.support.tables import to_payload_fields, claim, read_rows, write_tables


def expected_messages(data_dir: str) -> dict:
    expected = {}
    for event_type in EVENT_TYPES:
        for row in read_rows(data_dir, f"{event_type.name}_outbox"):
            message_id = event_type.topic, row.pop("outbox_seq")
            payload = json.dumps(row, separators=(",", ":"), ensure_ascii=False)
            expected[message_id] = row["customer_id"], payload
    return expected


@pytest.fixture
def escapes_dir(tmp_path) -> str:
    # Synthetic text covering every control character and literal backslashes that resemble escapes.
    reasons = [
        "".join(map(chr, range(161))),
        "\\u001F",
        "\\\x1f",
        "\\\\u001F\x1a",
        " 😀",
        None,
    ]
    rows = [
        to_payload_fields(claim(rejection_reason=r)) | {"outbox_seq": n}
        for n, r in enumerate(reasons)
    ]
    return write_tables(tmp_path, claim_outbox=rows)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "escapes_dir"])
def test_serializes_each_row_as_compact_json(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    messages = run_publish_events(spark, data_dir).collect()
    expected = expected_messages(data_dir)
    assert {
        (m.topic, m.outbox_seq): (m.msg_key, m.msg_value) for m in messages
    } == expected
    assert len(messages) == len(expected)


@pytest.mark.parametrize("kind", EVENT_TYPES, ids=lambda kind: kind.name)
def test_keys_map_to_one_partition_and_are_evenly_distributed(spark, large_dir, kind):
    messages_df = encode_events(Dataset(spark, large_dir).outbox(kind), kind)
    assignments = collect_sorted_rows(
        messages_df.select("msg_key", "msg_partition").distinct()
    )
    keys_per_partition = Counter(partition for _, partition in assignments)
    assert len(dict(assignments)) == len(assignments)
    assert set(keys_per_partition) == set(range(kind.partitions))
    assert max(keys_per_partition.values()) < 1.3 * len(assignments) / kind.partitions


def test_publishing_validated_outboxes_to_directory_is_idempotent(
    spark, awkward_dir, tmp_path
):
    validated_dir = str(tmp_path / "screened")
    topics_dir = str(tmp_path / "topics")
    rejected = collect_sorted_rows(
        validate_outboxes(spark, awkward_dir, validated_dir).select(
            "topic", "outbox_seq"
        )
    )
    for _ in range(2):
        publish(spark, validated_dir, topics_dir)
    published = collect_sorted_rows(
        read_messages(spark, topics_dir).select("topic", "msg_offset")
    )
    assert sorted(published + rejected) == sorted(expected_messages(awkward_dir))


def test_dead_letters_are_published_once_with_null_key(spark, awkward_dir, tmp_path):
    store = EventStore(spark, tmp_path / "store")
    topics_dir = str(tmp_path / "topics")
    for _ in range(2):
        route_dead_letters(Dataset(spark, awkward_dir).messages(), store, topics_dir)
    published = read_messages(spark, topics_dir).orderBy("msg_offset").collect()
    dead_letters_df = (
        store.dead_letters()
        .orderBy("letter_id")
        .select("original_topic", "reason", "raw")
    )
    assert [json.loads(m.msg_value) for m in published] == [
        r.asDict() for r in dead_letters_df.collect()
    ]
    assert {(m.topic, m.msg_key) for m in published} == {("dead_letter_events", None)}
