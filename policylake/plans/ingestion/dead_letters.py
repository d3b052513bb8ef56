"""Dead-letter handling: publish, triage, repair and replay rejected messages."""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    regexp_replace,
    sha2,
    split,
    struct,
    substring_index,
    to_json,
    translate,
    unhex,
    when,
)

from policylake.concurrency import run_concurrently
from policylake.events import EventType, Field
from policylake.functions.binding import let
from policylake.functions.json_tokens import member, parse_object, string_value
from policylake.functions.strict_json import to_compact_json
from policylake.functions.text import normalize_code
from policylake.operators.skew import salted_join
from policylake.operators.validation import JSON_PARSE_ERROR, matches_topic
from policylake.plans.ingestion.ingest import (
    validate_for_store,
    new_store,
    write_checked,
)
from policylake.sources.dataset import Dataset, union_event_types
from policylake.sources.folders import (
    cached,
    glob_paths,
    staged,
    work_folder,
    write_file,
)
from policylake.sources.messages import rebalance_if_small, write_messages
from policylake.sources.store import REPLAY_PARTITION, EventStore

DEAD_LETTER_TOPIC = "dead_letter_events"
_DEAD_LETTER_PARTITIONS = 3

# Takes a payload field and its string value in a dead letter, and returns the corrected value.
Repair = Callable[[Field, Column], Column]


def encode_dead_letters(letters: DataFrame) -> DataFrame:
    """Encode each dead letter as an unkeyed JSON message for the dead-letter topic."""
    payload = to_compact_json(struct("original_topic", "reason", "raw"))
    return letters.withColumn("msg_value", payload.cast("binary")).selectExpr(
        f"'{DEAD_LETTER_TOPIC}' AS topic",
        f"pmod(hash(letter_id), {_DEAD_LETTER_PARTITIONS}) AS msg_partition",
        "letter_id AS msg_offset",
        "binary(NULL) AS msg_key",
        "msg_value",
        "rejected_at AS sent_at",
    )


def route_dead_letters(
    messages: DataFrame, store: EventStore, destination: str
) -> None:
    """Store rejected messages as dead letters and publish the new ones. No events are written.

    The store keeps a checkpoint of the last dead-letter batch published to each destination.
    """
    checked = validate_for_store(rebalance_if_small(messages), store)
    with cached(checked.filter("stage IS NOT NULL")) as rejected:
        store.add_dead_letters(rejected)
    checkpoint_dir = (
        f"{store.root}/announced/{hashlib.sha256(destination.encode()).hexdigest()}"
    )
    published_batches = [
        int(path.rpartition("/")[2])
        for path in glob_paths(store.spark, f"{checkpoint_dir}/[0-9]*")
    ]
    first_batch = max(published_batches, default=-1) + 1
    last_batch = store.letter_table.last_batch()
    if first_batch <= last_batch:
        write_messages(
            encode_dead_letters(store.letter_table.added(first_batch, last_batch)),
            destination,
        )
        write_file(store.spark, f"{checkpoint_dir}/{last_batch}", b"")


def summarise_dead_letters(letters: DataFrame) -> DataFrame:
    """Aggregate dead letters by topic, stage and detail.

    Parse errors are grouped together because their details are free-form text.
    """
    with_reason_parts = letters.withColumn("parts", split("reason", ": ", 2))
    return with_reason_parts.groupBy(
        "original_topic",
        expr("parts[0] AS stage"),
        expr(f"IF(parts[0] = '{JSON_PARSE_ERROR}', NULL, get(parts, 1)) AS detail"),
    ).agg(
        count("*").alias("letters"),
        # Count hashes to avoid shuffling potentially large payloads.
        count_distinct(unhex(sha2("raw", 256))).alias("payloads"),
        F.min("rejected_at").alias("first_at"),
        F.max("rejected_at").alias("last_at"),
    )


def dead_letter_resolution(letters: DataFrame, history: Dataset) -> DataFrame:
    """Count dead letters and their distinct events by topic, stage and resolution status.

    ``resolution`` is 'stored_since' if the event was stored after the rejection, and
    'stored_before' if the dead letter is an invalid copy of an already stored event. Otherwise it
    is 'missing', or 'unidentified' if the payload has no event id.
    """
    parsed = parse_object(col("raw"))
    rejected_events = staged(
        letters.select(
            "original_topic",
            substring_index("reason", ": ", 1).alias("stage"),
            let(parsed, lambda obj: string_value(member(obj, "event_id"))).alias(
                "event_id"
            ),
            "rejected_at",
        )
    )
    stored_events = union_event_types(
        lambda kind: history.events(kind).select(
            lit(kind.topic).alias("original_topic"), "event_id", "ingested_at"
        )
    )
    resolution = (
        when(col("event_id").isNull(), "unidentified")
        .when(col("ingested_at").isNull(), "missing")
        .when(col("ingested_at") > col("rejected_at"), "stored_since")
        .otherwise("stored_before")
    )
    return (
        salted_join(
            rejected_events, stored_events, ["original_topic", "event_id"], "left"
        )
        .groupBy("original_topic", "stage", resolution.alias("resolution"))
        .agg(
            count("*").alias("letters"),
            count_distinct("event_id").alias("events"),
            F.min("rejected_at").alias("first_rejected_at"),
        )
    )


def tidy_channel_and_dates(field: Field, text: Column) -> Column:
    """Repair the most common errors: padded or lowercase channels, and slashes in dates."""
    if field.name == "channel":
        return normalize_code(text)
    return translate(text, "/", "-") if field.stored_as == "date" else text


def _build_json_corrections(members: Column, kind: EventType, repair: Repair) -> Column:
    """Concatenate a comma-prefixed JSON member for each string field that ``repair`` changes."""

    def build_field_correction(field: Field) -> Column:
        original = string_value(member(members, field.name))
        repaired = repair(field, original)
        if repaired is original:
            return lit(None).cast("string")
        json_object = to_json(struct(repaired.alias(field.name)))
        return when(
            repaired != original,
            regexp_replace(json_object, r"(?s)\A\{(.*)\}\z", ",$1"),
        )

    return concat_ws("", *map(build_field_correction, kind.fields))


def repair_dead_letters(
    letters: DataFrame, event_types: Sequence[EventType], repair: Repair | None
) -> DataFrame:
    """Convert dead letters back to messages, setting ``repaired`` if ``repair`` changed a value.

    Corrected values are appended to the JSON object. The last value of a duplicate key takes
    precedence, so corrections apply while the original values stay visible if the replay fails.
    """
    messages = letters.selectExpr(
        "original_topic AS topic",
        f"{REPLAY_PARTITION} AS msg_partition",
        "letter_id AS msg_offset",
        "raw",
    )

    def build_corrections(members: Column) -> Column:
        return coalesce(
            *(
                when(
                    matches_topic(kind), _build_json_corrections(members, kind, repair)
                )
                for kind in event_types
            ),
            lit(""),
        )

    corrections = (
        let(parse_object(col("raw")), build_corrections) if repair else lit("")
    )
    return messages.withColumn("added", corrections).selectExpr(
        "topic",
        "msg_partition",
        "msg_offset",
        r"binary(IF(added = '', raw, regexp_replace(raw, r'\}\s*\z', '') || added || '}'))"
        " AS msg_value",
        "added != '' AS repaired",
    )


def replay(
    letters: DataFrame, store: EventStore, repair: Repair | None = None
) -> DataFrame:
    """Re-ingest dead letters under the current validation rules and return the recovered events.

    The dead letters are not modified. For those that still fail, the new rejection reason is
    recorded in the store's ``replay_outcomes``.
    """
    messages = staged(
        repair_dead_letters(rebalance_if_small(letters), store.event_types, repair)
    )
    with cached(validate_for_store(messages.drop("repaired"), store)) as checked:
        write_tasks = [
            partial(write_checked, checked.filter("stage IS NULL"), store),
            partial(store.add_replay_outcomes, checked),
        ]
        ingest_result, _ = run_concurrently(store.spark, write_tasks)
    output_cols = ("event_type", "event_timestamp", "policy_number", "customer_id")

    def get_inserted_events(kind: EventType) -> DataFrame:
        events = store.events_added(kind, ingest_result.batches.get(kind.name))
        return events.selectExpr(
            "source_offset AS msg_offset", "event_id", *output_cols
        )

    recovered = union_event_types(get_inserted_events, store.event_types)
    return recovered.join(messages, "msg_offset").selectExpr(
        "topic AS original_topic",
        "event_id",
        "msg_offset AS letter_id",
        *output_cols,
        "repaired",
    )


def run_route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter rejected messages and return each with its exact reason and original payload."""
    store = new_store(spark)
    route_dead_letters(
        Dataset(spark, data_dir).messages(), store, work_folder(spark, "topics")
    )
    return store.dead_letters().select(
        "original_topic", "msg_partition", "msg_offset", "stage", "detail", "raw"
    )


def run_dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise dead letters by topic, stage and reason."""
    return summarise_dead_letters(Dataset(spark, data_dir).dead_letters())


def run_dead_letter_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected events that producers have since corrected and those still missing."""
    dataset = Dataset(spark, data_dir)
    return dead_letter_resolution(dataset.dead_letters(), dataset)


def run_dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and replay dead letters to recover events missing from the history."""
    dataset = Dataset(spark, data_dir)
    return replay(
        dataset.dead_letters(),
        new_store(spark, history=dataset),
        tidy_channel_and_dates,
    )
