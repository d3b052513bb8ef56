"""A slow, pure-Python reference parser for payloads, used to verify the Spark expressions."""

import json
import re
from decimal import Decimal

from policylake.events import EventType, Field


def _reject_constant(constant: str):
    raise ValueError(constant)


def parse_json_object(value: bytes | None) -> dict | None:
    """Parse UTF-8 bytes as a single standard JSON object, or return None if invalid."""
    try:
        text = (value or b"").decode()
        parsed = json.loads(
            text,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _matches_field_type(value, field: Field) -> bool:
    if field.sent_as == "string":
        return isinstance(value, str) and not re.search("[\ud800-\udfff]", value)
    if isinstance(value, str):
        return re.fullmatch(r"[+-]?[0-9]+", value) is not None
    return (
        isinstance(value, bool | Decimal)
        and value == Decimal(value).to_integral_value()
    )


def problems(payload: dict, event_type: EventType) -> dict[str, str]:
    errors = {}
    for field in event_type.fields:
        if field.name not in payload:
            errors[field.name] = "missing"
        elif payload[field.name] is None:
            if not field.nullable:
                errors[field.name] = "null"
        elif not _matches_field_type(payload[field.name], field):
            errors[field.name] = "wrong_type"
    return errors
