"""Explicit schemas for all tables. Schemas are never inferred from files."""

from policylake.events import EventType

# The topic comes last because Spark puts partition columns at the end of the schema.
MESSAGES = (
    "msg_partition int, msg_offset bigint, msg_key binary, msg_value binary, sent_at timestamp,"
    " topic string"
)
# Deduplication key: rows that match on these columns are deliveries of the same message.
MESSAGE_ID = ("topic", "msg_partition", "msg_offset")

PRODUCTS = (
    "product_code string, product_name string, product_type string, is_active boolean"
)
PRODUCT_FEED = f"feed_seq bigint, {PRODUCTS}"

DEAD_LETTERS = "letter_id bigint, original_topic string, reason string, raw string, rejected_at timestamp"
STORED_DEAD_LETTERS = (
    f"{DEAD_LETTERS}, msg_partition int, msg_offset bigint, stage string, detail string"
)
REPLAY_OUTCOMES = (
    "letter_id bigint, original_topic string, stage string, detail string, reason string,"
    " raw string, replayed_at timestamp"
)
WRITE_FAILURES = "failed_at timestamp, batch bigint, attempt int, error string"


def outbox(event_type: EventType) -> str:
    """Return the outbox schema: unvalidated producer events in their payload types."""
    return "outbox_seq bigint, " + ", ".join(
        f"{f.name} {f.sent_as}" for f in event_type.fields
    )


def raw_event_schema(event_type: EventType) -> str:
    """Return the schema of the event table columns that reports depend on."""
    fields = ", ".join(f"{field.name} {field.stored_as}" for field in event_type.fields)
    return f"id bigint, {fields}, ingested_at timestamp"


def stored_event_schema(event_type: EventType) -> str:
    """Return the event table's write schema, with enrichment, lineage and time layout columns."""
    return (
        f"id bigint, {event_type.stored_schema}, ingested_at timestamp,"
        " source_partition int, source_offset bigint, event_month date, event_year int"
    )
