"""End-to-end CLI tests that chain commands as an operator would."""

from pathlib import Path

import pytest

from policylake.catalog import jobs
from policylake.cli import main
from policylake.plans.ingestion.commissions import COMMISSION
from policylake.sources.messages import read_messages
from policylake.sources.store import EventStore
from tests.support.tables import (
    to_payload_fields,
    message,
    policy,
    premium,
    write_rows,
    write_tables,
)


@pytest.fixture
def command(spark, capsys):
    def run(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run


@pytest.fixture
def outboxes(tmp_path) -> str:
    events = [
        policy(product_code="LIFE-WHOLE"),
        policy(policy_number="P2", channel="direct"),
    ]
    rows = [
        to_payload_fields(event) | {"outbox_seq": seq}
        for seq, event in enumerate(events)
    ]
    return write_tables(tmp_path / "outboxes", policy_outbox=rows)


def test_jobs_command_lists_every_job_with_description(command):
    descriptions = dict(line.split(maxsplit=1) for line in command("jobs").splitlines())
    assert descriptions.keys() == jobs().keys()


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in jobs() if f"| `{name}` |" not in readme] == []


def test_job_accepts_only_supported_options(command, tmp_path):
    data_dir = write_tables(tmp_path, raw_policy_events=[policy(time="2030-01-15")])
    output = command(
        "run", "month_end_portfolio", data_dir, "--period", "2030-01-01", "2030-03-01"
    )
    assert "2030-02-01" in output and "2030-03-01" not in output
    with pytest.raises(SystemExit, match="takes no cut_off"):
        command("run", "customer_360", data_dir, "--cut-off", "2030-01-01")


def test_batch_pipeline_from_outbox_to_report(spark, command, outboxes, tmp_path):
    topics, store, output = (tmp_path / name for name in ("topics", "store", "output"))
    command("init", store)
    command("publish", outboxes, topics)
    assert command("ingest", topics, store) == "processed=1 errors=1\n"
    assert "LIFE-WHOLE" in command("sql", store, "SELECT * FROM v_daily_new_policies")
    assert "P2" in command("replay", store, "--repair")
    command("run", "customer_360", store, "--output", output)
    assert spark.read.parquet(str(output)).first().total_policies == 2


def test_streaming_pipeline_from_outbox_to_report(spark, command, outboxes, tmp_path):
    topics = tmp_path / "topics"
    store = tmp_path / "store"
    dead_letters = tmp_path / "letters"
    status = tmp_path / "status"
    command("publish", outboxes, topics)
    command("archive", topics, tmp_path / "archive", tmp_path / "archiving")
    command(
        "stream", tmp_path / "archive", store, tmp_path / "ingesting", "--batch-size", 5
    )
    command("announce", store, dead_letters, tmp_path / "announcing")
    command("maintain", "policy_status", store, status)
    assert "P1" in command("sql", store, "SELECT * FROM v_policy_status_snapshot")
    assert "LIFE-WHOLE" in command("sql", store, "SELECT * FROM v_daily_new_policies")
    assert (
        b"unknown channel: direct"
        in read_messages(spark, str(dead_letters)).first().msg_value
    )
    assert "P1" in command("show", "policy_status", status)


def test_payment_matching_and_monitoring_commands(spark, command, tmp_path):
    events = [
        premium(),
        premium("PREMIUM_PAID"),
        *(premium(amount=0) for _ in range(3)),
    ]
    topics = tmp_path / "topics"
    store = tmp_path / "store"
    matches = tmp_path / "matches"
    messages = [message("premium_events", event) for event in events]
    write_rows(topics / "first.parquet", "topic_messages", messages)
    command("stream", topics, store, tmp_path / "ingesting", "--log", tmp_path / "log")
    assert "premium_events" in command("lag", topics, tmp_path / "log")
    command("maintain", "due_paid_matches", store, tmp_path / "matching")
    command("show", "due_paid_matches", tmp_path / "matching", "--output", matches)
    assert spark.read.parquet(str(matches)).count() == 1
    assert "premium_events" in command("watch", topics, tmp_path / "rates")


def test_stream_command_ingests_custom_event_type(spark, command, tmp_path):
    payload = to_payload_fields(policy()) | {
        "premium_amount": 9,
        "commission_amount": 2,
        "memo": None,
    }
    write_rows(
        tmp_path / "topics/1.parquet",
        "topic_messages",
        [message(COMMISSION.topic, payload)],
    )
    paths = (tmp_path / name for name in ("topics", "store", "progress"))
    command(
        "stream",
        *paths,
        "--event-type",
        "policylake.plans.ingestion.commissions:COMMISSION",
    )
    assert (
        EventStore(spark, tmp_path / "store").events(COMMISSION).first().net_premium
        == 7
    )


def test_screen_backfill_compact_and_copy_commands(spark, command, outboxes, tmp_path):
    assert "unknown channel: direct" in command(
        "screen", outboxes, tmp_path / "screened"
    )
    assert "raw_policy_events: 1 added" in command(
        "backfill", outboxes, tmp_path / "first"
    )
    assert "files_after" in command("compact", tmp_path / "first")
    command("copy", tmp_path / "first", tmp_path / "second")
    command("init", tmp_path / "third", "--history", tmp_path / "second")
    assert EventStore(spark, tmp_path / "third").policies().count() == 1
