"""Generate a small edge-case dataset with ties, boundary values, nulls, duplicates and skewed keys.

All data, including the corrupted payloads, is synthetic.
"""

import json
import random
from datetime import date, timedelta

from policylake import codes
from tests.support.tables import (
    to_payload_fields,
    at,
    claim,
    message,
    payload,
    policy,
    premium,
    make_product,
)

_DAYS = [
    "1969-12-31",
    "1970-01-20",
    "2021-11-20",
    "2022-01-01",
    "2023-01-01",
    "2023-10-01",
]
_DAYS += [
    "2024-01-01",
    "2024-03-01",
    "2024-05-15",
    "2024-07-01",
    "2024-08-10",
    "2024-10-01",
] * 2
_DAYS += ["2025-01-01", "2025-01-01", "2025-07-01"]
_AMOUNTS = [
    -5,
    0,
    1,
    95,
    100,
    1_000,
    10_000,
    49_999,
    50_000,
    160_000,
    200_000,
    320_000,
    2**40,
]
_REASONS = [
    None,
    "",
    " ",
    "FRAUD_SUSPECTED",
    " fraud_suspected ",
    "fraud_ſuspected",
    'a\n"b"\x1f',
]
_CODES = ["TERM", "WHOLE", "CARE", "WARD", "term", "UNLISTED"]
_OTHER_JSON_VALUES = [None, True, "12", 12.0, 12.5, [], 2**70]
_NULLABLE_FIELDS = ("rejection_reason", "payment_date")


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self):
        days = self.pick([0, 0, 0, -1, 1, -10, -28, 30, -30, 31, 60, -60, 90, -90])
        return at(self.pick(_DAYS)) + timedelta(
            days, microseconds=self.pick([0, 0, 0, 1, -1, 999])
        )

    def key(self, prefix: str, num_keys: int) -> str:
        """Sample a key: one hot key gets a third of draws; some differ only in case, padding or byte order."""
        edge_case_keys = [f"{prefix}0 ", f"{prefix.lower()}0", "", "Ａ", "\U0001f600"]
        other_keys = [f"{prefix}{i}" for i in range(1, num_keys)] + edge_case_keys
        return f"{prefix}0" if self.random.random() < 1 / 3 else self.pick(other_keys)

    def shared(self, event_codes: tuple[str, ...], num_policies: int) -> dict:
        return {
            "event_id": f"{self.random.getrandbits(48):012x}",
            "event_type": self.pick(
                [
                    *event_codes,
                    *event_codes,
                    *event_codes[:2],
                    event_codes[0].lower(),
                    "AMENDED",
                ]
            ),
            "event_timestamp": self.time(),
            "ingested_at": self.time(),
            "policy_number": self.key("P", num_policies),
            "customer_id": self.key("C", 40),
        }

    def policy(self) -> dict:
        return policy(
            **self.shared(codes.POLICY_CODES, 70),
            product_code=self.pick(_CODES),
            product_name=self.pick(["壽險", 'The "best"', "Plain"]),
            coverage_amount=self.pick(_AMOUNTS),
            annual_premium=self.pick(_AMOUNTS),
            policy_start_date=self.pick(
                [None, date(2024, 2, 29), date(1, 1, 1), date(2023, 5, 1)]
            ),
            policy_end_date=self.pick([None, date(2024, 2, 28), date(9999, 12, 31)]),
            agent_id=self.pick([None, *(f"A{i}" for i in range(30))]),
            channel=self.pick(
                [None, " agent", *codes.SALES_CHANNELS, *codes.SALES_CHANNELS]
            ),
        )

    def claim(self) -> dict:
        return claim(
            **self.shared((codes.CLAIM_SUBMITTED, *codes.CLAIM_CODES), 80),
            claim_id=self.key("K", 150),
            claim_type=self.pick(["DEATH", "DEATH", "MATURITY", "death"]),
            claim_amount=self.pick([*_AMOUNTS, 94, 95, 100, 100, 105, 106]),
            approved_amount=self.pick(_AMOUNTS),
            rejection_reason=self.pick(_REASONS),
            days_to_process=self.pick([-7, -1, 0, 1, 2, 30]),
        )

    def premium(self) -> dict:
        due_dates = [
            date(2024, 12, 31) - timedelta(age)
            for age in (-1, 0, 29, 30, 59, 60, 89, 90)
        ]
        return premium(
            **self.shared(codes.PREMIUM_CODES, 80),
            due_date=self.pick([None, *due_dates]),
            payment_date=self.pick([None, *due_dates]),
            amount=self.pick(_AMOUNTS),
            payment_method=self.pick([None, "AUTO_DEBIT", "AUTO_DEBIT", "CREDIT_CARD"]),
            days_overdue=self.pick([-1, 0, 0, 0, 0, 4, 5, 15, 29, 30, 45]),
        )

    def history(self, make_event, size: int) -> list[dict]:
        events = [make_event() for _ in range(size)]
        duplicates = self.random.sample(events, 10) + [events[0]] * (size // 10)
        id_columns = ("id", "event_id")
        return events + [
            event | {name: make_event()[name] for name in id_columns}
            for event in duplicates
        ]

    def resent(self, make_event, stored_events: list[dict], size: int) -> list[dict]:
        """Return new and stored events, plus redeliveries with identical or conflicting content."""
        events = [make_event() for _ in range(size)] + self.random.sample(
            stored_events, size // 3
        )
        duplicate_ids = [
            self.pick([events[0], self.pick(events)])["event_id"] for _ in range(size)
        ]
        events += [
            make_event() | {"event_id": event_id} for event_id in duplicate_ids
        ] + events[:10]
        self.random.shuffle(events)
        return events

    def spelling(self, event: dict) -> bytes | None:
        fields = to_payload_fields(event)
        canonical = payload(event)
        field = self.pick(list(fields))
        malformed = [
            None,
            b"",
            b"{}",
            b"[1]",
            canonical + b" x",
            canonical[:-1],
            canonical + b"\xe9\xf0\x9f",
        ]
        variants = [
            json.dumps(fields, sort_keys=True, indent=1).encode(),
            json.dumps({"a.b": [{"x": 1}], "": None, **fields}).encode(),
            json.dumps(fields | {field: self.pick(_OTHER_JSON_VALUES)}).encode(),
            json.dumps(
                {name: value for name, value in fields.items() if name != field}
            ).encode(),
            b'{"event_id":7,' + canonical[1:],
            canonical.replace(b"2024-", b"2024/"),
            self.pick(malformed),
        ]
        return self.pick([canonical] * 7 + variants)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    pick = generator.pick
    tables = {"topic_messages": [], "dead_letter_events": []}
    offset = 0
    event_factories = {
        "policy": generator.policy,
        "claim": generator.claim,
        "premium": generator.premium,
    }
    for name, make_event in event_factories.items():
        topic = f"{name}_events"
        stored_events = tables[f"raw_{topic}"] = generator.history(make_event, 400)
        complete_payloads = [
            to_payload_fields(event)
            for event in generator.resent(make_event, stored_events, 60)
            if all(v is not None or k in _NULLABLE_FIELDS for k, v in event.items())
        ]
        tables[f"{name}_outbox"] = [
            row | {"outbox_seq": 3 * n} for n, row in enumerate(complete_payloads)
        ]
        for event in generator.resent(make_event, stored_events, 90):
            offset += pick([1] * 30 + [2, 2**33])
            topic_message = message(
                pick([topic] * 20 + [topic.upper(), "", "a/b=c"]),
                generator.spelling(event),
                msg_partition=pick([0, 0, 0, 1, 2]),
                msg_offset=offset,
                msg_key=pick(
                    [None, b"", b"\xff", b"\x7f", event["customer_id"].encode()]
                ),
                sent_at=at(pick(["2025-06-30T18:00", "2025-07-01"]))
                - timedelta(microseconds=pick([0, 1])),
            )
            tables["topic_messages"] += [topic_message] * pick([1, 1, 1, 2, 9])
            dead_letter = {
                "letter_id": offset,
                "original_topic": topic_message["topic"],
                "reason": pick(
                    ["json_parse_error: x", "old", "rule: a: b; c", "rule: ", "rule:a"]
                ),
                "raw": (generator.spelling(event) or b"").decode(errors="replace"),
                "rejected_at": generator.time(),
            }
            tables["dead_letter_events"].append(dead_letter)
    for i in range(30):
        commission = {
            **{
                name: generator.policy()[name]
                for name in ("event_type", "event_timestamp")
            },
            "event_id": f"m{i % 20}",
            "policy_number": "P1",
            "customer_id": "C1",
            "agent_id": "A1",
            "premium_amount": 100,
            "commission_amount": pick([0, 7, 100, 101]),
            "memo": pick([None, "", "null"]),
        }
        tables["topic_messages"].append(
            message("commission_events", generator.spelling(commission))
        )
    tables["dim_product"] = [
        make_product("TERM"),
        make_product("WHOLE", is_active=False),
        make_product("CARE", "HEALTH"),
        make_product("WARD", "HEALTH", is_active=False),
        make_product("UNSOLD", "ANNUITY"),
    ]
    feed = [
        make_product("NEW", "PET", None),
        make_product("NEW", is_active=False),
        make_product("TERM "),
    ]
    feed += [
        make_product("TERM", "HEALTH", False),
        make_product("OLD", is_active=False),
    ]
    tables["product_feed"] = [row | {"feed_seq": i} for i, row in enumerate(feed)]
    return tables
