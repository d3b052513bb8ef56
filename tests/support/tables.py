"""Build small synthetic tables and write them as Parquet without Spark."""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from policylake.events import EVENT_TYPES
from policylake.operators.skew import MIN_SLICE_ROWS
from policylake.sources import schemas

# Force large-dataset code paths on small tables: hot-key splitting and shuffle joins.
LARGE_DATASET_CONFIG = {
    MIN_SLICE_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TABLE_SCHEMAS = {
    "topic_messages": schemas.MESSAGES,
    "dead_letter_events": schemas.DEAD_LETTERS,
    "dim_product": schemas.PRODUCTS,
    "product_feed": schemas.PRODUCT_FEED,
    **{
        event_type.table: schemas.raw_event_schema(event_type)
        for event_type in EVENT_TYPES
    },
    **{
        f"{event_type.name}_outbox": schemas.outbox(event_type)
        for event_type in EVENT_TYPES
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    columns = [column.split() for column in TABLE_SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every table in the dataset, leaving unspecified tables empty."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _make_stored_event(event_type: str, time: str, fields: dict) -> dict:
    row_id = next(_id_counter)
    return {
        "id": row_id,
        "event_id": f"e{row_id:07}",
        "event_type": event_type,
        "event_timestamp": at(time),
        **fields,
        "ingested_at": fields.get("ingested_at", at(time)),
    }


def policy(
    event_type: str = "POLICY_ISSUED", time: str = "2024-01-15", **changes
) -> dict:
    defaults = {
        "policy_number": "P1",
        "customer_id": "C1",
        "product_code": "TERM",
        "product_name": "Term life",
        "coverage_amount": 1_000_000,
        "annual_premium": 12_000,
        "policy_start_date": date(2024, 1, 15),
        "policy_end_date": date(2044, 1, 15),
        "agent_id": "A1",
        "channel": "AGENT",
    }
    return _make_stored_event(event_type, time, defaults | changes)


def claim(
    event_type: str = "CLAIM_SUBMITTED", time: str = "2024-03-01", **changes
) -> dict:
    defaults = {
        "claim_id": "K1",
        "policy_number": "P1",
        "customer_id": "C1",
        "claim_type": "DEATH",
        "claim_amount": 320_000,
        "approved_amount": 0,
        "rejection_reason": None,
        "days_to_process": 0,
    }
    return _make_stored_event(event_type, time, defaults | changes)


def premium(
    event_type: str = "PREMIUM_DUE", time: str = "2024-02-01", **changes
) -> dict:
    defaults = {
        "policy_number": "P1",
        "customer_id": "C1",
        "due_date": date(2024, 2, 1),
        "payment_date": date(2024, 2, 2) if event_type == "PREMIUM_PAID" else None,
        "amount": 1_000,
        "payment_method": "AUTO_DEBIT",
        "days_overdue": 0,
    }
    return _make_stored_event(event_type, time, defaults | changes)


def make_product(
    code: str = "TERM", product_type: str = "LIFE", is_active: bool | None = True
) -> dict:
    return {
        "product_code": code,
        "product_name": f"Plan {code}",
        "product_type": product_type,
        "is_active": is_active,
    }


def to_payload_fields(event: dict) -> dict:
    """Return a stored event's payload fields, converted to their wire types."""

    def to_wire_value(value):
        if isinstance(value, datetime):
            return (value - EPOCH) // timedelta(milliseconds=1)
        return value.isoformat() if isinstance(value, date) else value

    return {
        name: to_wire_value(value)
        for name, value in event.items()
        if name not in ("id", "ingested_at")
    }


def payload(event: dict) -> bytes:
    return json.dumps(
        to_payload_fields(event), separators=(",", ":"), ensure_ascii=False
    ).encode()


def message(topic: str, value: dict | bytes | None, **changes) -> dict:
    return {
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": next(_id_counter),
        "msg_key": b"C1",
        "msg_value": payload(value) if isinstance(value, dict) else value,
        "sent_at": at("2025-03-01"),
    } | changes
