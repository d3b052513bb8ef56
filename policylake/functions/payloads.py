"""Decode an event type's fields from a JSON payload.

Nearly all payloads contain plain strings and integers and take the fast path, a single typed
``from_json``. The rest fall back to a token-based parser, which is slower but reports field errors.

Both paths return a *decoded struct* with ``texts`` (string fields) and ``numbers`` (integer
fields), each in declaration order, plus ``problems``. Each problem names a ``field`` and classifies
its error as 'missing', 'null' or 'wrong_type'.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    get,
    is_variant_null,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from policylake.events import Event, EventType, Field
from policylake.functions import json_tokens, strict_json
from policylake.functions.binding import let


def parse_fields(checksummed_json: Column, event_type: EventType) -> Column:
    """Parse the event type's fields from a checksummed payload, for ``decode_fast_path``."""
    # A typed field cannot distinguish null from missing, so parse nullable fields as variants.
    ddl_fields = [
        f"{f.name} {'variant' if f.nullable else f.sent_as}" for f in event_type.fields
    ]
    return strict_json.parse_with_checksum(checksummed_json, ", ".join(ddl_fields))


def decode_fast_path(parsed: Column, payload: Column, event_type: EventType) -> Column:
    """Return the decoded struct if every field was parsed unambiguously, otherwise null."""
    is_unambiguous = strict_json.is_fully_parsed(parsed, payload)
    values_by_type = {"string": [], "bigint": []}
    for field in event_type.fields:
        value = member = parsed[field.name]
        if field.nullable:
            type_matches = schema_of_variant(member) == field.sent_as.upper()
            value = when(
                ~is_variant_null(member) & type_matches, member.cast(field.sent_as)
            )
            is_unambiguous &= is_variant_null(member) | value.isNotNull()
        elif field.sent_as == "string":
            is_unambiguous &= strict_json.is_unambiguous_string(member)
        else:
            is_unambiguous &= member.isNotNull()
        values_by_type[field.sent_as].append(value)
    decoded = _build_decoded_struct(
        array(*values_by_type["string"]),
        array(
            *(
                number.cast(json_tokens.INTEGER_DECIMAL_TYPE)
                for number in values_by_type["bigint"]
            )
        ),
        expr("CAST(array() AS ARRAY<STRUCT<field STRING, problem STRING>>)"),
    )
    return when(is_unambiguous, decoded)


def decode_from_tokens(
    payload: Column, topic: Column, event_types: Sequence[EventType]
) -> Column:
    """The reading of any one JSON object, which is empty for an unknown topic; else null."""

    def field_to_sql(field: Field) -> str:
        is_text = field.sent_as == "string"
        return f"('{field.name}' AS name, {is_text} AS is_text, {field.nullable} AS nullable)"

    map_entries = ", ".join(
        f"'{event_type.topic}', array({', '.join(map(field_to_sql, event_type.fields))})"
        for event_type in event_types
    )
    fields = coalesce(try_element_at(expr(f"map({map_entries})"), topic), array())

    def build_result(members: Column) -> Column:
        return _build_decoded_struct(
            F.filter(members, lambda member: member["is_text"])["value"],
            let(
                F.filter(members, lambda member: ~member["is_text"])["value"],
                json_tokens.whole_numbers,
            ),
            F.filter(members["fault"], lambda error: error["problem"].isNotNull()),
        )

    def decode_object(parsed: Column) -> Column:
        tokens = transform(
            fields, lambda field: json_tokens.member(parsed, field["name"])
        )
        return when(
            parsed.isNotNull(),
            let(zip_with(tokens, fields, _decode_field), build_result),
        )

    return let(json_tokens.parse_object(payload), decode_object)


def extract_event_fields(decoded: Column, event_type: EventType) -> Event:
    """Return the field values of a decoded struct, keyed by field name."""
    event = {}
    for array_name, wire_type in (("texts", "string"), ("numbers", "bigint")):
        names = [
            field.name for field in event_type.fields if field.sent_as == wire_type
        ]
        event |= {
            name: get(decoded[array_name], index) for index, name in enumerate(names)
        }
    return event


def _decode_field(token: Column, field: Column) -> Column:
    def validate_value(value: Column) -> Column:
        problem = (
            when(value.isNotNull(), None)
            .when(token.isNull(), "missing")
            .when(token != "null", "wrong_type")
            .when(~field["nullable"], "null")
        )
        return struct(
            field["is_text"].alias("is_text"),
            value.alias("value"),
            struct(field["name"].alias("field"), problem.alias("problem")).alias(
                "fault"
            ),
        )

    text = json_tokens.string_value(token)
    digits = json_tokens.integer_value(token)
    return let(when(field["is_text"], text).otherwise(digits), validate_value)


def _build_decoded_struct(texts: Column, numbers: Column, problems: Column) -> Column:
    return struct(
        texts.alias("texts"), numbers.alias("numbers"), problems.alias("problems")
    )
