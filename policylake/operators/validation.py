"""Validation of messages and typed events against their event type, in one pass with no shuffle.

A message is rejected at the first of five stages that fails:

1. ``json_parse_error``: the value is not exactly one JSON object in UTF-8.
2. ``unknown_topic``: no event type is declared for the topic.
3. ``schema_validation``: a field is missing, null or of the wrong JSON type. A string with an
   unpaired surrogate is invalid Unicode and counts as the wrong type.
4. ``business_validation``: the event violates a business rule of its event type.
5. ``storage_validation``: a value cannot be cast to its storage type, such as 30 February.

The larger expressions are expensive to build, so they are cached per process.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline_outer,
    lit,
    struct,
    timestamp_millis,
    when,
)

from policylake.events import EVENT_TYPES, Event, EventType, Field, ValidationRule
from policylake.functions import payloads
from policylake.functions.strict_json import append_checksum

JSON_PARSE_ERROR = "json_parse_error"

# The supported range of years 1 to 9999, as epoch millisecond bounds and as a date regex.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999
_FULL_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_VALIDATION_RESULT_SQL = f"""CASE
    WHEN field_errors IS NULL THEN ('{JSON_PARSE_ERROR}' AS stage, string(NULL) AS detail)
    WHEN NOT topic_known THEN ('unknown_topic' AS stage, topic AS detail)
    WHEN field_errors > 0 THEN ('schema_validation' AS stage, field_errors || ' error(s)' AS detail)
    WHEN rule_errors != '' THEN ('business_validation' AS stage, rule_errors AS detail)
    WHEN unfit_columns != '' THEN ('storage_validation' AS stage, unfit_columns AS detail)
    END"""


def matches_topic(*event_types: EventType) -> Column:
    return col("topic").isin(*(kind.topic for kind in event_types))


def validate_messages(
    messages: DataFrame, event_types: Sequence[EventType] = EVENT_TYPES
) -> DataFrame:
    """Add the validation result and decoded event to each message in a batch or stream.

    ``stage`` and ``detail`` describe the failure and are null for valid messages. Each event type
    adds a struct column of the same name. For valid messages on its topic, the struct holds the
    enriched event cast to its storage types.
    """
    input_cols = messages.columns
    event_names = [kind.name for kind in event_types]
    validated_df = _with_parsed_payload(messages, tuple(event_types)).select(
        *input_cols,
        matches_topic(*event_types).alias("topic_known"),
        # A lambda keeps this wide projection out of whole-stage code generation, where it would
        # become one method too large for the JVM to compile.
        expr(
            "aggregate(reading.problems, 0, (errors, problem) -> errors + 1) AS field_errors"
        ),
        *map(_message_validation_result, event_types),
    )
    results_df = validated_df.selectExpr(
        "*",
        *(
            f"coalesce({', '.join(f'{name}.{error_col}' for name in event_names)}) AS {error_col}"
            for error_col in ("rule_errors", "unfit_columns")
        ),
    )
    return results_df.select(
        *input_cols, *event_names, _expand_struct(expr(_VALIDATION_RESULT_SQL))
    ).selectExpr(
        *input_cols,
        "stage",
        "detail",
        *(f"IF(stage IS NULL, {n}.event, NULL) AS {n}" for n in event_names),
    )


def map_valid_event(
    func: Callable[[EventType, Column], Column],
    event_types: Sequence[EventType] = EVENT_TYPES,
) -> Column:
    """Apply ``func`` to a validated message's event type and decoded event; null if rejected."""
    events = [(kind, col(kind.name)) for kind in event_types]
    return coalesce(
        *(when(event.isNotNull(), func(kind, event)) for kind, event in events)
    )


def get_field_errors(
    messages: DataFrame, event_types: Sequence[EventType] = EVENT_TYPES
) -> DataFrame:
    """Return one row per message and ``field`` failing schema validation, with its ``problem``."""
    return (
        _with_parsed_payload(
            messages.filter(matches_topic(*event_types)), tuple(event_types)
        )
        .select(*messages.columns, inline_outer("reading.problems"))
        .filter("problem IS NOT NULL")
    )


def validate_events(events: DataFrame, kind: EventType) -> DataFrame:
    """Validate rows that already have the payload columns, such as rows from an outbox table.

    Adds ``rule_errors`` and ``unfit_columns`` (each null when its check passes), ``passed``, and
    ``event``, a struct of the enriched event cast to its storage types.
    """
    validated_df = events.withColumn("findings", _row_validation_result(kind))
    return validated_df.select(
        *events.columns, _expand_struct(col("findings"))
    ).selectExpr(
        *events.columns,
        "nullif(rule_errors, '') AS rule_errors",
        "nullif(unfit_columns, '') AS unfit_columns",
        "rule_errors = '' AND unfit_columns = '' AS passed",
        "event",
    )


def enrich(events: DataFrame, kind: EventType) -> DataFrame:
    """Add any of the event type's derived columns that are missing from the stored events."""
    missing_cols = [
        column for column in kind.derived if column.name not in events.columns
    ]
    event = _get_payload_columns(kind)
    return events.withColumns(
        {c.name: c.value(event).try_cast(c.stored_as) for c in missing_cols}
    )


def _expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns, using a generator to block predicate pushdown.

    Otherwise Catalyst would push filters on the projected fields down to the scan and re-evaluate
    the whole struct for each field that a filter references.
    """
    return inline_outer(array(struct_col))


def _with_parsed_payload(
    messages: DataFrame, event_types: tuple[EventType, ...]
) -> DataFrame:
    for columns in _build_parsing_steps(event_types):
        messages = messages.withColumns(columns)
    return messages


@cache
def _build_parsing_steps(event_types: tuple[EventType, ...]) -> list[dict[str, Column]]:
    """Build the chain of dependent projections that decodes the payload into ``reading``."""
    payload = col("msg_value").cast("string")
    parsed_cols, decode_exprs = {}, []
    for kind in event_types:
        name = f"parsed_{kind.name}"
        parsed_cols[name] = when(
            matches_topic(kind), payloads.parse_fields(col("sealed"), kind)
        )
        decode_exprs.append(payloads.decode_fast_path(col(name), payload, kind))
    decode_exprs.append(payloads.decode_from_tokens(payload, col("topic"), event_types))
    return [
        {"sealed": append_checksum(payload)},
        parsed_cols,
        {"reading": coalesce(*decode_exprs)},
    ]


def _get_payload_columns(kind: EventType) -> Event:
    return {name: col(name) for name in kind.field_names}


@cache
def _message_validation_result(kind: EventType) -> Column:
    event = payloads.extract_event_fields(col("reading"), kind)
    return when(matches_topic(kind), _build_validation_result(kind, event)).alias(
        kind.name
    )


@cache
def _row_validation_result(kind: EventType) -> Column:
    return _build_validation_result(kind, _get_payload_columns(kind))


def _build_validation_result(kind: EventType, raw_event: Event) -> Column:
    """Build a struct of ``rule_errors``, ``unfit_columns`` (both empty if valid) and ``event``."""
    storage_cols = {
        field.name: _cast_to_storage_type(raw_event[field.name], field)
        for field in kind.fields
    }
    cast_failures = {
        field.name: raw_event[field.name].isNotNull()
        & storage_cols[field.name].isNull()
        for field in kind.fields
        if field.stored_as != "string"
    }
    for column in kind.derived:
        storage_cols[column.name] = column.value(raw_event).try_cast(column.stored_as)
        cast_failures[column.name] = storage_cols[column.name].isNull()
    rule_errors = [_rule_error_message(rule, raw_event) for rule in kind.rules]
    invalid_cols = [
        when(cast_failed, name) for name, cast_failed in cast_failures.items()
    ]
    return struct(
        concat_ws("; ", *rule_errors).alias("rule_errors"),
        concat_ws(", ", *invalid_cols).alias("unfit_columns"),
        struct(*(value.alias(name) for name, value in storage_cols.items())).alias(
            "event"
        ),
    )


def _rule_error_message(rule: ValidationRule, event: Event) -> Column:
    message = lit(rule.message)
    if rule.quoting:
        message = concat(message, event[rule.quoting])
    return when(rule.broken_when(event), message)


def _cast_to_storage_type(value: Column, field: Field) -> Column:
    """Cast a raw value to the field's storage type, returning null if invalid or out of range."""
    if field.stored_as == "date":
        return when(value.rlike(_FULL_DATE_PATTERN), value.try_cast("date"))
    if field.stored_as == "timestamp":
        millis = value.try_cast("bigint")
        return when(millis.between(_FIRST_MILLI, _LAST_MILLI), timestamp_millis(millis))
    return value if field.stored_as == "string" else value.try_cast(field.stored_as)
