"""Event type definitions: payload schema, validation rules, derived columns and target table.

Publishing, validation and storage are all driven by these definitions, so supporting a new event
type only requires a new ``EventType``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from policylake import codes
from policylake.functions.insurance import LOSS_RATIO_TYPE, is_lapse_risk, loss_ratio

# An event's payload fields, keyed by name.
Event = Mapping[str, Column]
# These expressions also run on invalid events, whose fields can be null or have 38 digits, so any
# arithmetic must use the try_ functions.
EventExpression = Callable[[Event], Column]


@dataclass(frozen=True)
class Field:
    """A payload field. Dates serialize as yyyy-MM-dd strings, timestamps as epoch milliseconds."""

    name: str
    stored_as: Literal["string", "date", "int", "bigint", "timestamp"] = "string"
    nullable: bool = False

    @property
    def sent_as(self) -> str:
        return "string" if self.stored_as in ("string", "date") else "bigint"


@dataclass(frozen=True)
class ValidationRule:
    """A business rule. ``quoting`` names a field whose value is appended to the error message."""

    message: str
    broken_when: EventExpression
    quoting: str | None = None


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed at ingestion. If it evaluates to null, the event cannot be stored."""

    name: str
    stored_as: str
    value: EventExpression


@dataclass(frozen=True)
class EventType:
    """An event type, published to topic ``<name>_events`` and stored in ``raw_<name>_events``.

    ``fields`` must start with ``ENVELOPE``; publishing also requires a ``customer_id`` field.
    ``main_amount`` names the field that is summed for control totals.
    """

    name: str
    fields: tuple[Field, ...]
    rules: tuple[ValidationRule, ...] = ()
    derived: tuple[DerivedColumn, ...] = ()
    listed_codes: tuple[str, ...] = ()
    partitions: int = 4
    main_amount: str | None = None

    def __post_init__(self) -> None:
        if self.fields[: len(ENVELOPE)] != ENVELOPE:
            raise ValueError(
                f"the fields of {self.name} events must start with the envelope"
            )

    @property
    def topic(self) -> str:
        return f"{self.name}_events"

    @property
    def table(self) -> str:
        return f"raw_{self.topic}"

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def column_names(self) -> list[str]:
        """The payload field names followed by the derived column names."""
        return [column.name for column in (*self.fields, *self.derived)]

    @property
    def stored_schema(self) -> str:
        """The storage schema of the payload fields and derived columns, as a DDL string."""
        return ", ".join(
            f"{c.name} {c.stored_as}" for c in (*self.fields, *self.derived)
        )


def must_be_positive(field: str) -> ValidationRule:
    return ValidationRule(f"{field} must be positive", lambda event: event[field] <= 0)


def required_for(field: str, code: str) -> ValidationRule:
    return ValidationRule(
        f"{field} required for {code}",
        lambda event: (event["event_type"] == code)
        & (coalesce(event[field], lit("")) == ""),
    )


ENVELOPE = (
    Field("event_id"),
    Field("event_type"),
    Field("event_timestamp", "timestamp"),
)

# These payload schemas and rejection messages are part of the data contract with producers.
POLICY = EventType(
    name="policy",
    fields=(
        *ENVELOPE,
        Field("policy_number"),
        Field("customer_id"),
        Field("product_code"),
        Field("product_name"),
        Field("coverage_amount", "bigint"),
        Field("annual_premium", "bigint"),
        Field("policy_start_date", "date"),
        Field("policy_end_date", "date"),
        Field("agent_id"),
        Field("channel"),
    ),
    rules=(
        ValidationRule(
            "unknown channel: ",
            lambda event: ~event["channel"].isin(*codes.SALES_CHANNELS),
            quoting="channel",
        ),
        must_be_positive("coverage_amount"),
        must_be_positive("annual_premium"),
    ),
    listed_codes=codes.POLICY_CODES,
    partitions=6,
    main_amount="annual_premium",
)

CLAIM = EventType(
    name="claim",
    fields=(
        *ENVELOPE,
        Field("claim_id"),
        Field("policy_number"),
        Field("customer_id"),
        Field("claim_type"),
        Field("claim_amount", "bigint"),
        Field("approved_amount", "bigint"),
        Field("rejection_reason", nullable=True),
        Field("days_to_process", "int"),
    ),
    rules=(
        must_be_positive("claim_amount"),
        ValidationRule(
            "approved_amount must be positive for CLAIM_APPROVED",
            lambda event: (
                (event["event_type"] == codes.CLAIM_APPROVED)
                & (event["approved_amount"] <= 0)
            ),
        ),
        required_for("rejection_reason", codes.CLAIM_REJECTED),
    ),
    derived=(
        DerivedColumn(
            "loss_ratio",
            LOSS_RATIO_TYPE,
            lambda event: loss_ratio(event["approved_amount"], event["claim_amount"]),
        ),
    ),
    listed_codes=codes.CLAIM_CODES,
    main_amount="claim_amount",
)

PREMIUM = EventType(
    name="premium",
    fields=(
        *ENVELOPE,
        Field("policy_number"),
        Field("customer_id"),
        Field("due_date", "date"),
        Field("payment_date", "date", nullable=True),
        Field("amount", "bigint"),
        Field("payment_method"),
        Field("days_overdue", "int"),
    ),
    rules=(
        must_be_positive("amount"),
        required_for("payment_date", codes.PREMIUM_PAID),
        ValidationRule(
            "days_overdue cannot be negative", lambda event: event["days_overdue"] < 0
        ),
    ),
    derived=(
        DerivedColumn(
            "is_lapse_risk",
            "boolean",
            lambda event: is_lapse_risk(event["days_overdue"]),
        ),
    ),
    listed_codes=codes.PREMIUM_CODES,
    main_amount="amount",
)

EVENT_TYPES = (POLICY, CLAIM, PREMIUM)
