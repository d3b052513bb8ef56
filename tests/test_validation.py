"""Tests for per-message validation. All payloads, including corrupted ones, are synthetic."""

import json
import random
from decimal import Decimal

import pytest

from policylake.events import CLAIM, ENVELOPE, EVENT_TYPES, EventType, Field
from policylake.operators.validation import validate_messages, get_field_errors
from policylake.sources.dataset import Dataset
from policylake.sources.store import EventStore
from policylake.streaming.ingest import Retry, ingest_continuously
from tests.support import plain_json
from tests.support.tables import (
    to_payload_fields,
    claim,
    message,
    payload,
    policy,
    premium,
    write_rows,
    write_tables,
)

JSON_PARSE_ERROR = ("json_parse_error", None)
VALID = (None, None)
CLAIM_JSON = payload(claim())


def sent(event: dict, **overrides) -> bytes:
    return json.dumps(to_payload_fields(event) | overrides).encode()


def claim_json_with_overrides(overrides: str) -> bytes:
    """Append raw JSON members to a valid claim payload, overriding fields with the same key."""
    return CLAIM_JSON[:-1] + b"," + overrides.encode() + b"}"


def schema(error_count: int) -> tuple[str, str]:
    return "schema_validation", f"{error_count} error(s)"


def rules(*violations: str) -> tuple[str, str]:
    return "business_validation", "; ".join(violations)


def storage_validation_error(*columns: str) -> tuple[str, str]:
    return "storage_validation", ", ".join(columns)


CASES = {
    "plain": ("claim", CLAIM_JSON, VALID),
    "white space around": ("claim", b" \r\n" + CLAIM_JSON + b"\t\n", VALID),
    "null value": ("claim", None, JSON_PARSE_ERROR),
    "empty value": ("claim", b"", JSON_PARSE_ERROR),
    "cut short": ("claim", CLAIM_JSON[:-1], JSON_PARSE_ERROR),
    "closed as an array": ("claim", CLAIM_JSON[:-1] + b"]", JSON_PARSE_ERROR),
    "two objects": ("claim", CLAIM_JSON + CLAIM_JSON, JSON_PARSE_ERROR),
    "closed twice": ("claim", CLAIM_JSON + b"}", JSON_PARSE_ERROR),
    "forged seal": (
        "claim",
        claim_json_with_overrides('"_seal":1') + b" {}",
        JSON_PARSE_ERROR,
    ),
    "trailing comma": ("claim", claim_json_with_overrides(""), JSON_PARSE_ERROR),
    "in an array": ("claim", b"[" + CLAIM_JSON + b"]", JSON_PARSE_ERROR),
    "single quotes": ("claim", claim_json_with_overrides("'note':1"), JSON_PARSE_ERROR),
    "not a number": (
        "claim",
        claim_json_with_overrides('"note":NaN'),
        JSON_PARSE_ERROR,
    ),
    "raw line break": (
        "claim",
        claim_json_with_overrides('"note":"a\nb"'),
        JSON_PARSE_ERROR,
    ),
    "byte order mark": ("claim", b"\xef\xbb\xbf" + CLAIM_JSON, JSON_PARSE_ERROR),
    "bad byte": ("claim", CLAIM_JSON.replace(b"DEATH", b"D\xc9ATH"), JSON_PARSE_ERROR),
    "utf-16": ("claim", CLAIM_JSON.decode().encode("utf-16-le"), JSON_PARSE_ERROR),
    "unknown topic": ("Claim", CLAIM_JSON, ("unknown_topic", "Claim_events")),
    "parsing comes before the topic": ("Claim", CLAIM_JSON[:-1], JSON_PARSE_ERROR),
    "empty object": ("policy", b"{}", schema(13)),
    "last of two keys is right": (
        "claim",
        b'{"claim_amount":"x",' + CLAIM_JSON[1:],
        VALID,
    ),
    "last of two keys is wrong": (
        "claim",
        claim_json_with_overrides('"claim_amount":"x"'),
        schema(1),
    ),
    "repeated nested keys": (
        "claim",
        claim_json_with_overrides('"claim_id":{"a":1,"a":2}'),
        schema(1),
    ),
    "absent though nullable": (
        "claim",
        CLAIM_JSON.replace(b"rejection_", b"x"),
        schema(1),
    ),
    "number and null for text": (
        "policy",
        sent(policy(), event_id=5, agent_id=None),
        schema(2),
    ),
    "huge number for text": (
        "claim",
        claim_json_with_overrides('"claim_id":1e999'),
        schema(1),
    ),
    "text that looks like a number": ("policy", sent(policy(), event_id="5"), VALID),
    "integer spelt otherwise": (
        "premium",
        sent(premium(), amount="+12", days_overdue=True),
        VALID,
    ),
    "whole numbers": (
        "claim",
        claim_json_with_overrides('"claim_amount":12.0,"days_to_process":1e2'),
        VALID,
    ),
    "fraction and padding": (
        "premium",
        sent(premium(), amount=12.5, days_overdue=" 1"),
        schema(2),
    ),
    "all policy rules": (
        "policy",
        sent(policy(), channel="agent", coverage_amount=0, annual_premium=-1),
        rules(
            "unknown channel: agent",
            "coverage_amount must be positive",
            "annual_premium must be positive",
        ),
    ),
    "unlisted codes": (
        "policy",
        sent(policy("POLICY_REINSTATED"), product_code="?"),
        VALID,
    ),
    "approval of nothing": (
        "claim",
        sent(claim("CLAIM_APPROVED")),
        rules("approved_amount must be positive for CLAIM_APPROVED"),
    ),
    "payment of nothing": ("claim", sent(claim("CLAIM_PAID")), VALID),
    "rejection with an empty reason": (
        "claim",
        sent(claim("CLAIM_REJECTED"), rejection_reason=""),
        rules("rejection_reason required for CLAIM_REJECTED"),
    ),
    "a space is a reason": (
        "claim",
        sent(claim("CLAIM_REJECTED"), rejection_reason=" "),
        VALID,
    ),
    "all premium rules": (
        "premium",
        sent(premium("PREMIUM_PAID"), amount=0, payment_date="", days_overdue=-1),
        rules(
            "amount must be positive",
            "payment_date required for PREMIUM_PAID",
            "days_overdue cannot be negative",
        ),
    ),
    "rules come before storage": (
        "claim",
        sent(claim(), claim_amount=-(10**50)),
        rules("claim_amount must be positive"),
    ),
    "dates that are none": (
        "premium",
        sent(premium(), due_date="2024-02-30", payment_date="2024-2-1"),
        storage_validation_error("due_date", "payment_date"),
    ),
    "largest values": (
        "premium",
        sent(premium(), amount=2**63 - 1, days_overdue=2**31 - 1),
        VALID,
    ),
    "one beyond the largest values": (
        "premium",
        sent(
            premium(),
            event_timestamp=253_402_300_800_000,
            amount=2**63,
            days_overdue=2**31,
        ),
        storage_validation_error("event_timestamp", "amount", "days_overdue"),
    ),
    "loss ratio of 100": (
        "claim",
        sent(claim(), approved_amount=32_000_000),
        storage_validation_error("loss_ratio"),
    ),
    "keys of half characters": ("claim", rb'{"x":{"\ud800":1,"\ud801":2}}', schema(11)),
    "ignored half characters": (
        "claim",
        claim_json_with_overrides(r'"\ud800":"\udc00","\ud801":2'),
        VALID,
    ),
    "half a character in a field": (
        "claim",
        claim_json_with_overrides(r'"event_id":"e\ud800"'),
        schema(1),
    ),
    "half characters where null may be": (
        "claim",
        claim_json_with_overrides(r'"rejection_reason":{"\ud800":1,"\ud801":2}'),
        schema(1),
    ),
    "repeated keys where null may be": (
        "claim",
        claim_json_with_overrides(
            '"rejection_reason":{"a":1,"a":2},"rejection_reason":null'
        ),
        VALID,
    ),
    "ignored long number": (
        "claim",
        claim_json_with_overrides(f'"x":{"9" * 1_001}'),
        VALID,
    ),
    "ignored deep nesting": (
        "claim",
        claim_json_with_overrides(f'"x":{"[" * 9_001}{"]" * 9_001}'),
        VALID,
    ),
    "deep nesting closed wrongly": (
        "claim",
        claim_json_with_overrides(f'"x":{"[" * 1_001}{"]" * 1_000}}}'),
        JSON_PARSE_ERROR,
    ),
    "ignored long key": (
        "claim",
        claim_json_with_overrides(f'"{"k" * 60_000}":1'),
        VALID,
    ),
    "fraction far behind the point": (
        "claim",
        claim_json_with_overrides(f'"claim_amount":12.{1:041}'),
        schema(1),
    ),
    "fractions with exponents": (
        "claim",
        claim_json_with_overrides(
            '"claim_amount":1.00000000000000000001e1,"days_to_process":1e-400'
        ),
        schema(2),
    ),
    "amount of a thousand digits": (
        "claim",
        claim_json_with_overrides(f'"claim_amount":{"7" * 1_001}'),
        storage_validation_error("claim_amount"),
    ),
    "huge amounts with a ratio of 99": (
        "claim",
        claim_json_with_overrides(
            '"claim_amount":1e60,"approved_amount":99e60,"days_to_process":1e99999999999'
        ),
        storage_validation_error("claim_amount", "approved_amount", "days_to_process"),
    ),
    "huge amounts with a ratio of 101": (
        "claim",
        claim_json_with_overrides('"claim_amount":1e60,"approved_amount":101e60'),
        storage_validation_error("claim_amount", "approved_amount", "loss_ratio"),
    ),
}


def create_messages_df(spark, data_dir, rows):
    return Dataset(spark, write_tables(data_dir, topic_messages=rows)).messages()


@pytest.fixture(scope="module")
def verdicts(spark, tmp_path_factory):
    rows = [
        message(f"{name}_events", value, msg_key=case.encode())
        for case, (name, value, _) in CASES.items()
    ]
    validated_df = validate_messages(
        create_messages_df(spark, tmp_path_factory.mktemp("cases"), rows)
    )
    return {
        row.msg_key.decode(): (row.stage, row.detail) for row in validated_df.collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_validation_returns_expected_stage_and_detail(verdicts, case):
    assert verdicts[case] == CASES[case][2]


def test_values_are_parsed_losslessly_in_any_notation(spark, tmp_path):
    amounts = {
        "9007199254740993e0": 9_007_199_254_740_993,
        "9.223372036854775807e18": 2**63 - 1,
        f"12.{0:041}": 12,
        f"0.{12:060}E+61": 120,
        "1200e-2": 12,
        r'"+0012"': 12,
    }
    values = [
        claim_json_with_overrides(rf'"claim_id":"😀\\ud800","claim_amount":{a}')
        for a in amounts
    ]
    rows = [message(CLAIM.topic, value) for value in values]
    validated_df = validate_messages(create_messages_df(spark, tmp_path, rows))
    actual = (
        validated_df.orderBy("msg_offset")
        .select("claim.claim_id", "claim.claim_amount")
        .collect()
    )
    assert actual == [("😀\\ud800", amount) for amount in amounts.values()]


def test_stream_dead_letters_invalid_messages_without_failing(spark, tmp_path):
    rows = [message(f"{name}_events", value) for name, value, _ in CASES.values()]
    write_rows(tmp_path / "topics/cases.parquet", "topic_messages", rows)
    paths = [str(tmp_path / name) for name in ("topics", "store", "progress")]
    ingest_continuously(spark, *paths, retry=Retry(attempts=1)).awaitTermination()
    dead_letters_df = EventStore(spark, paths[1]).dead_letters().orderBy("msg_offset")
    expected_errors = [result for _, _, result in CASES.values() if result != VALID]
    assert dead_letters_df.select("stage", "detail").collect() == expected_errors


def test_loss_ratio_in_payload_is_ignored(spark, tmp_path):
    value = sent(claim("CLAIM_PAID"), approved_amount=10_000, loss_ratio=0.9)
    (row,) = validate_messages(
        create_messages_df(spark, tmp_path, [message(CLAIM.topic, value)])
    ).collect()
    assert row.claim.loss_ratio == Decimal("0.0312")
    assert row.policy is None and row.premium is None


def test_nullable_integer_field_may_be_null_but_not_missing(spark, tmp_path):
    visit = EventType("visit", (*ENVELOPE, Field("minutes", "int", nullable=True)))
    envelope = {"event_id": "e", "event_type": "VISIT", "event_timestamp": 0}
    extras = [
        {"minutes": None},
        {"minutes": "7"},
        {},
        {"minutes": "x"},
        {"minutes": 2**70},
    ]
    rows = [
        message(visit.topic, json.dumps(envelope | extra).encode()) for extra in extras
    ]
    validated_df = validate_messages(
        create_messages_df(spark, tmp_path, rows), [visit]
    ).orderBy("msg_offset")
    assert [
        tuple(row) for row in validated_df.select("stage", "visit.minutes").collect()
    ] == [
        (None, None),
        (None, 7),
        ("schema_validation", None),
        ("schema_validation", None),
        ("storage_validation", None),
    ]


def test_event_type_must_start_with_envelope_fields():
    with pytest.raises(ValueError, match="envelope"):
        EventType("visit", (Field("minutes", "int"),))


def generate_corrupted_messages(count: int) -> list[dict]:
    rng = random.Random(7)
    values = [
        None,
        True,
        0,
        -3,
        2.0,
        2.5,
        10**25,
        "",
        "1",
        "true",
        "[1]",
        "é\n",
        [],
        {"a": None},
    ]
    values += ["\ud800", "😀", {"\ud800": 1, "\ud801": [2, {"a": [[]]}]}, 10**1_001]
    json_literals = [
        *map(json.dumps, values),
        "12e1",
        "1.5E+1",
        "15e-1",
        "9007199254740993e0",
        "-0.0",
    ]
    noise_bytes = [b"", *(bytes([byte]) for byte in b'"\\,:{}[] \n0.\xff')]
    rows = []
    for _ in range(count):
        event_type, make_event = rng.choice(
            list(zip(EVENT_TYPES, (policy, claim, premium)))
        )
        fields = [
            (name, json.dumps(value))
            for name, value in to_payload_fields(make_event()).items()
        ]
        for _ in range(rng.randrange(3)):
            fields.append(
                (
                    rng.choice([*event_type.field_names, "extra"]),
                    rng.choice(json_literals),
                )
            )
        rng.shuffle(fields)
        pairs = (f"{json.dumps(name)}:{value}" for name, value in fields)
        raw_json = f"{{{','.join(pairs)}}}".encode()
        for _ in range(rng.choice([0, 0, 1, 2])):
            pos = rng.randrange(len(raw_json) + 1)
            raw_json = (
                raw_json[:pos]
                + rng.choice(noise_bytes)
                + raw_json[pos + rng.randrange(2) :]
            )
        rows.append(message(event_type.topic, raw_json))
    return rows


def test_validation_of_fuzzed_payloads_matches_python_reference(spark, tmp_path):
    messages_df = create_messages_df(spark, tmp_path, generate_corrupted_messages(6000))
    types_by_topic = {event_type.topic: event_type for event_type in EVENT_TYPES}
    errors_by_offset = {}
    for row in get_field_errors(messages_df).collect():
        errors_by_offset.setdefault(row.msg_offset, {})[row.field] = row.problem

    stages = set()
    for row in validate_messages(messages_df).toArrow().to_pylist():
        event_type, fields = types_by_topic[row["topic"]], plain_json.parse_json_object(
            row["msg_value"]
        )
        expected_errors = (
            {} if fields is None else plain_json.problems(fields, event_type)
        )
        result = row["stage"], row["detail"]
        stages.add(row["stage"])
        assert errors_by_offset.get(row["msg_offset"], {}) == expected_errors, row
        assert (result == JSON_PARSE_ERROR) == (fields is None), row
        assert (result == schema(len(expected_errors))) == bool(expected_errors), row
        if result == VALID:
            for name, value in to_payload_fields(
                {n: row[event_type.name][n] for n in event_type.field_names}
            ).items():
                assert value == (
                    int(fields[name]) if isinstance(value, int) else fields[name]
                )
    assert len(stages) == 5
