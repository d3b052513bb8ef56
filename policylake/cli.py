"""The command line. A location is a Parquet folder or, for messages, ``kafka://<brokers>``."""

import argparse
import inspect
import logging
import pkgutil
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from policylake import catalog
from policylake.events import CLAIM, EVENT_TYPES, POLICY, PREMIUM, EventType
from policylake.periods import Period
from policylake.plans.dashboards.views import execute_sql
from policylake.plans.ingestion import backfill, dead_letters, ingest, products, publish
from policylake.plans.ingestion.compaction import compact_store
from policylake.session import build_session
from policylake.sources.dataset import Dataset
from policylake.sources.folders import work_scope
from policylake.sources.journal import TARGET_FILE_BYTES
from policylake.sources.messages import KAFKA_PREFIX, MessageArchive, read_messages
from policylake.sources.store import EventStore
from policylake.streaming import reports
from policylake.streaming.archive import start_archive
from policylake.streaming.arrears import ArrearsEpisodes, DuePaidMatches
from policylake.streaming.claim_alerts import OverdueClaimAlerts
from policylake.streaming.ingest import Retry, start_dead_letter_publisher
from policylake.streaming.monitor import IngestMonitor, RejectRates
from policylake.streaming.runtime import stop_gracefully
from policylake.streaming.service import start_ingestion_service

_TOPICS = [kind.topic for kind in EVENT_TYPES]
# The tables that can follow a store, each with the event types that it reads.
_MATERIALIZED_REPORTS = {
    "policy_status": (reports.PolicyStatuses, [POLICY]),
    "daily_new_policies": (reports.DailyNewPolicies, [POLICY]),
    "customer_360": (reports.CustomerOverview, EVENT_TYPES),
    "overdue_claim_alerts": (OverdueClaimAlerts, [CLAIM]),
    "arrears_episodes": (ArrearsEpisodes, [PREMIUM]),
    "due_paid_matches": (DuePaidMatches, [PREMIUM]),
}


def _jobs() -> None:
    """List the jobs and what each is for."""
    for name, job in catalog.jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(
    spark: SparkSession,
    job: str,
    tables: str,
    output: str | None,
    period: list[date] | None,
    **others: object,
) -> None:
    """Run one job on a folder of tables or a store. Its work folders go when it ends."""
    function = catalog.jobs()[job]
    options = others | {"period": Period(*period) if period else None}
    given = {name: value for name, value in options.items() if value is not None}
    if unknown := given.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{job} takes no {' or '.join(sorted(unknown))}")
    with work_scope(spark):
        _write_or_show(function(spark, tables, **given), output)


def _sql(spark: SparkSession, store: str, statement: str, output: str | None) -> None:
    """Answer SQL over the raw tables, dim_product and the five report views."""
    _write_or_show(execute_sql(Dataset(spark, store), statement), output)


def _init(spark: SparkSession, store: str, history: str | None) -> None:
    """Create a store with the standard products, or with the products and events of a history."""
    target = EventStore(spark, store)
    if history is None:
        products.set_up_store(target, products.build_standard_products(spark))
    else:
        source = Dataset(spark, history)
        products.set_up_store(target, source.products())
        target.import_history(source)


def _compact(
    spark: SparkSession, store: str, target_bytes: int, event_type: list[EventType]
) -> None:
    """Merge a store's small files while it stays in use, and list the folders that this frees."""
    target = EventStore(spark, store, event_type)
    _write_or_show(compact_store(target, target_bytes), None)
    print(*target.replaced_folders(), sep="\n")


def _copy(
    spark: SparkSession, store: str, new_store: str, event_type: list[EventType]
) -> None:
    """Copy a store into a new one with few, large files. The old one is left as it is."""
    EventStore(spark, store, event_type).copy_to(new_store)


def _screen(spark: SparkSession, outboxes: str, target: str) -> None:
    """Split outboxes into rows that are fit to publish and quarantined ones."""
    _write_or_show(publish.validate_outboxes(spark, outboxes, target), None)


def _publish(spark: SparkSession, outboxes: str, destination: str) -> None:
    """Publish the three outboxes as JSON messages keyed by customer."""
    publish.publish(spark, outboxes, destination)


def _backfill(spark: SparkSession, outboxes: str, store: str) -> None:
    """Load the three outboxes straight into a store, adding only events that it lacks."""
    source = Dataset(spark, outboxes)
    target = EventStore(spark, store)
    for kind in EVENT_TYPES:
        print(
            f"{kind.table}: {backfill.backfill(source.outbox(kind), kind, target).count()} added"
        )


def _ingest(
    spark: SparkSession, source: str, store: str, event_type: list[EventType]
) -> None:
    """Ingest all messages that a source holds now, into a store that is set up if need be."""
    products.set_up_store(EventStore(spark, store, event_type))
    receipt = ingest.ingest(spark, source, store, event_type)
    print(f"processed={receipt.processed} errors={receipt.errors}")


def _replay(
    spark: SparkSession, store: str, repair: bool, event_type: list[EventType]
) -> None:
    """Ingest a store's dead letters again, and show the events that this recovers."""
    target = EventStore(spark, store, event_type)
    mend = dead_letters.tidy_channel_and_dates if repair else None
    _write_or_show(dead_letters.replay(target.dead_letters(), target, mend), None)


def _stream(
    spark: SparkSession,
    source: str,
    store: str,
    progress: str,
    interval: str | None,
    batch_size: int | None,
    log: str | None,
    attempts: int | None,
    event_type: list[EventType],
) -> None:
    """Set up a store with its views where absent, and ingest a source as a stream."""
    limit = (
        "maxOffsetsPerTrigger"
        if source.startswith(KAFKA_PREFIX)
        else "maxFilesPerTrigger"
    )
    options = {limit: batch_size} if batch_size else {}
    if log:
        options["after_batch"] = IngestMonitor(spark, log).record
    target = EventStore(spark, store, event_type)
    _await_termination(
        start_ingestion_service(
            source, target, progress, interval, retry=Retry(attempts), **options
        )
    )


def _lag(spark: SparkSession, source: str, log: str, output: str | None) -> None:
    """Give a logged stream's rows, errors, pace and lag behind its source, latest batch first."""
    report = IngestMonitor(spark, log).report(read_messages(spark, source, _TOPICS))
    _write_or_show(report.orderBy("batch_id", ascending=False), output)


def _archive(
    spark: SparkSession,
    source: str,
    archive: str,
    progress: str,
    interval: str | None,
    topics: Sequence[str],
) -> None:
    """Stream every message, unparsed, into folders by topic and day."""
    messages = read_messages(spark, source, topics, streaming=True)
    _await_termination(
        start_archive(messages, MessageArchive(spark, archive), progress, interval)
    )


def _announce(
    spark: SparkSession,
    store: str,
    destination: str,
    progress: str,
    interval: str | None,
) -> None:
    """Stream a store's dead letters to the dead-letter topic."""
    _await_termination(
        start_dead_letter_publisher(
            EventStore(spark, store), destination, progress, interval
        )
    )


def _maintain(
    spark: SparkSession, table: str, store: str, folder: str, interval: str | None
) -> None:
    """Keep a report as a table that follows a store's new events."""
    source, (table_type, event_types) = (
        EventStore(spark, store),
        _MATERIALIZED_REPORTS[table],
    )
    inputs = [source.follow_events(kind) for kind in event_types]
    if table_type is reports.DailyNewPolicies:
        inputs.append(source.products())
    _await_termination(table_type(spark, folder).start(*inputs, interval=interval))


def _show(spark: SparkSession, table: str, folder: str, output: str | None) -> None:
    """Give the current rows of a maintained report."""
    table_type, _ = _MATERIALIZED_REPORTS[table]
    _write_or_show(table_type(spark, folder).read(), output)


def _watch(spark: SparkSession, source: str, folder: str) -> None:
    """Bring the topics' reject rates up to date, and show the latest windows that raise alerts."""
    rates = RejectRates(spark, folder)
    _await_termination(
        rates.start(read_messages(spark, source, _TOPICS, streaming=True))
    )
    _write_or_show(
        rates.read().filter("alert").orderBy("window_start", ascending=False), None
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _await_termination(query: StreamingQuery) -> None:
    """Wait for a stream to end. Told to stop, it first finishes the batch under way."""
    stopping = threading.Event()
    earlier = {
        number: signal.signal(number, lambda *_: stopping.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stopping.is_set():
                stop_gracefully(query)
    finally:
        for number, handler in earlier.items():
            signal.signal(number, handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="policylake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    details = {
        "job": {"choices": catalog.jobs(), "metavar": "job"},
        "table": {"choices": _MATERIALIZED_REPORTS},
        "progress": {"help": "a folder that only this stream uses, to resume from"},
        "--output": {
            "help": "write all rows to this new Parquet folder instead of showing some"
        },
        "--period": {
            "type": date.fromisoformat,
            "nargs": 2,
            "metavar": ("FIRST_DAY", "DAY_AFTER"),
        },
        "--cut-off": {
            "type": date.fromisoformat,
            "help": "the first day that is not yet known",
        },
        "--model-dir": {"help": "a new folder for a fitted model and its report"},
        "--history": {"help": "a folder of tables to start from"},
        "--repair": {"action": "store_true", "help": "mend channels and dates first"},
        "--interval": {
            "help": "keep running, with a batch every so often, such as '30 seconds'"
        },
        "--batch-size": {
            "type": int,
            "help": "most files, or Kafka messages, in one batch",
        },
        "--log": {
            "help": "a folder in which to record each batch, for the lag command"
        },
        "--attempts": {
            "type": int,
            "help": "give up a batch after so many; by default, never",
        },
        "--topics": {
            "nargs": "+",
            "default": (),
            "help": "Kafka topics to read; by default, all",
        },
        "--target-bytes": {
            "type": int,
            "default": TARGET_FILE_BYTES,
            "help": "size of a file",
        },
        "--training-half-years": {
            "type": int,
            "help": "how many a lapse model learns from",
        },
        "--event-type": {
            "action": "append",
            "default": list(EVENT_TYPES),
            "type": pkgutil.resolve_name,
            "metavar": "MODULE:NAME",
            "help": "a declared type to take beside the three built-in ones",
        },
    }

    def add(action: Callable[..., None], *arguments: str) -> None:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(action=action)
        for argument in arguments:
            command.add_argument(argument, **details.get(argument, {}))

    add(_jobs)
    job_options = "--period", "--cut-off", "--model-dir", "--training-half-years"
    add(_run, "job", "tables", "--output", *job_options)
    add(_sql, "store", "statement", "--output")
    add(_init, "store", "--history")
    add(_compact, "store", "--target-bytes", "--event-type")
    add(_copy, "store", "new_store", "--event-type")
    add(_screen, "outboxes", "target")
    add(_publish, "outboxes", "destination")
    add(_backfill, "outboxes", "store")
    add(_ingest, "source", "store", "--event-type")
    add(_replay, "store", "--repair", "--event-type")
    stream_options = "--interval", "--batch-size", "--log", "--attempts", "--event-type"
    add(_stream, "source", "store", "progress", *stream_options)
    add(_lag, "source", "log", "--output")
    add(_archive, "source", "archive", "progress", "--interval", "--topics")
    add(_announce, "store", "destination", "progress", "--interval")
    add(_maintain, "table", "store", "folder", "--interval")
    add(_show, "table", "folder", "--output")
    add(_watch, "source", "folder")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, on the given session or on a new one."""
    arguments = vars(_build_parser().parse_args(argv))
    action = arguments.pop("action")
    master = arguments.pop("master")
    if action is _jobs:
        _jobs()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("policylake").setLevel(logging.INFO)
    action(spark or build_session(master), **arguments)
