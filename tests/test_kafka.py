"""Test Kafka reads and writes using a fake connector backed by a local directory."""

import json
import pickle
import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from policylake.events import CLAIM
from policylake.plans.ingestion.ingest import ingest
from policylake.plans.ingestion.publish import encode_events, publish
from policylake.sources import messages
from policylake.sources.dataset import Dataset
from policylake.sources.store import EventStore
from policylake.streaming.ingest import Retry, ingest_continuously
from policylake.streaming.runtime import stop_when_idle
from tests.support.compare import collect_sorted_rows
from tests.support.tables import EPOCH, to_payload_fields, claim, write_tables


@pytest.fixture
def broker(spark, tmp_path_factory, monkeypatch) -> str:
    class FileBackedLog(DataSourceReader, DataSourceWriter):
        def __init__(self, options) -> None:
            self.folder = Path(options["kafka.bootstrap.servers"])
            topic_pattern = options.get("subscribe", "").replace(",", "|")
            self.topics = options.get("subscribePattern", topic_pattern)

        def write(self, records):
            entries = [(r.key, r.value, r.topic, r.partition) for r in records]
            (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(entries))
            return WriterCommitMessage()

        def read(self, partition):
            entries = [
                r
                for file in self.folder.iterdir()
                for r in pickle.loads(file.read_bytes())
            ]
            for offset, record in enumerate(entries):
                if re.fullmatch(self.topics, record[2]):
                    yield *record, offset, EPOCH, 0

    class Consumer(SimpleDataSourceStreamReader):
        def __init__(self, log: FileBackedLog) -> None:
            self.log = log

        def initialOffset(self):
            return {"records": 0}

        def read(self, start):
            records = list(self.log.read(None))
            return iter(records[start["records"] :]), {"records": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.log.read(None))[start["records"] : end["records"]])

    class FolderBroker(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return FileBackedLog(self.options)

        def simpleStreamReader(self, schema):
            return Consumer(FileBackedLog(self.options))

        def writer(self, schema, overwrite):
            return FileBackedLog(self.options)

    spark.dataSource.register(FolderBroker)
    monkeypatch.setattr(messages, "KAFKA_FORMAT", FolderBroker.name())
    return f"kafka://{tmp_path_factory.mktemp('broker')}"


@pytest.fixture
def outboxes(tmp_path) -> str:
    rows = [
        to_payload_fields(claim(customer_id=f"C{n % 3}", claim_amount=n))
        for n in range(60)
    ]
    outbox = [row | {"outbox_seq": row["claim_amount"]} for row in reversed(rows)]
    return write_tables(tmp_path / "outboxes", claim_outbox=outbox)


def test_published_events_are_ingested_from_broker(spark, broker, outboxes, tmp_path):
    store = EventStore(spark, tmp_path / "store")
    publish(spark, outboxes, broker)
    result = ingest(spark, broker, store.root)
    assert (result.processed, result.errors) == (59, 1)
    assert sorted(collect_sorted_rows(store.claims().select("claim_amount"))) == [
        (n,) for n in range(1, 60)
    ]


def test_stream_reads_subscribed_topics_and_archive_reads_all(
    spark, broker, outboxes, tmp_path
):
    messages_df = encode_events(Dataset(spark, outboxes).outbox(CLAIM), CLAIM)
    messages.write_messages(
        messages_df.union(messages_df.replace(CLAIM.topic, "misspelt")), broker
    )
    store = EventStore(spark, tmp_path / "store")
    checkpoint_dir = str(tmp_path / "progress")
    query = ingest_continuously(
        spark, broker, store.root, checkpoint_dir, "1 hour", retry=Retry(1)
    )
    stop_when_idle(query)
    assert (store.claims().count(), store.dead_letters().count()) == (59, 1)
    assert messages.read_messages(spark, broker).count() == 120


def test_records_with_same_key_share_a_partition_in_outbox_order(spark, outboxes):
    outbox_df = Dataset(spark, outboxes).outbox(CLAIM).repartition(4)
    records_df = messages.to_kafka_records(encode_events(outbox_df, CLAIM))
    records = (
        records_df.selectExpr("*", "spark_partition_id() AS task")
        .filter("key = 'C1'")
        .collect()
    )
    assert [json.loads(record.value)["claim_amount"] for record in records] == list(
        range(1, 60, 3)
    )
    assert len({record.task for record in records}) == 1
