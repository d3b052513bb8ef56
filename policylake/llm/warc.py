"""Read and write web pages as Zstandard-compressed WARC archives with deduplicated payloads."""

import io
import string
import uuid
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    make_valid_utf8,
    raise_error,
    sha2,
    substring_index,
    unhex,
    when,
)

from policylake.llm.corpus import (
    MAX_BROADCAST_IDS,
    select_rows_with_id,
    coalesce_to_empty,
    read_table,
)
from policylake.llm.files import (
    create_folder,
    open_file,
    published_file,
    task_file_name,
)
from policylake.llm.tasks import Batches, map_batches
from policylake.llm.warc_format import (
    read_archive,
    serialize_record,
    format_sha1_digest,
    write_archive,
)
from policylake.operators.skew import lookup_join, salted_join
from policylake.sources.folders import delete_staged_tables, staged, work_folder

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> int:
    """Write one record per page to a new folder, one file per task, and return the record count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    ``page_id`` becomes the response record and the others become revisit records. Null HTML is an
    empty payload, and a null or empty URL is written as ``about:blank``. Duplicate rows are all
    written, and empty input produces no files. A payload is never split across frames. Rows without
    an id and extra columns are ignored.
    """
    folder = create_folder(pages.sparkSession, folder)
    url = make_valid_utf8(coalesce_to_empty("url")).alias("url")
    rows = select_rows_with_id(
        pages, "page_id", url, coalesce_to_empty("html").cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    meets_min_size = length("payload") >= min_revisit_bytes
    content_hashes = staged(rows.filter(meets_min_size).select("page_id", "content"))
    originals = (
        content_hashes.groupBy("content")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    revisits = staged(
        salted_join(content_hashes, originals, ["content"])
        .filter("page_id != refers_to")
        .distinct()
    )
    output_rows = lookup_join(
        rows, revisits, ["page_id", "content"], "left", MAX_BROADCAST_IDS // 4
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_counts = map_batches(
        output_rows.drop("content"), partial(_write, folder, date, level), "n long"
    )
    (count,) = record_counts.selectExpr("coalesce(sum(n), 0)").first()
    delete_staged_tables(content_hashes, revisits)
    return count


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read all records from the ``.warc.zst`` files under a path, streaming one file per task.

    Returns ``file``, the frame's ``offset``, the header ``fields`` keyed by lower-case name, the
    ``payload`` without any HTTP header, and ``error``. A record with an invalid frame, version,
    header, length or digest, or over ``max_record_bytes``, yields only its location and the error.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{_SUFFIX}").select(
        "path"
    )
    schema = "file string, offset long, fields map<string, string>, payload binary, error string"
    return map_batches(files, partial(_read, max_record_bytes), schema)


def _record_id(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def _build_page_record(
    date: str, page_id: int, url: str, payload: bytes, refers_to: int | None
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return serialize_record(fields, _HTTP_HEADER % len(payload) + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(refers_to),
    }
    return serialize_record(fields, _HTTP_HEADER % len(payload))


def _write(folder: str, date: str, level: int, batches: Batches) -> Batches:
    records = (
        _build_page_record(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    if first_record := next(records, None):
        with published_file(f"{folder}/{task_file_name(_SUFFIX)}") as file:
            count = write_archive(file, chain([first_record], records), level)
        yield pa.record_batch({"n": [count]})


def _read(max_record_bytes: int, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(open_file(path), 1 << 20) as file:
            for record in read_archive(file, max_record_bytes):
                rows.append({"file": path, **record._asdict()})
                buffered_bytes += len(record.payload or b"") + 1_000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def build_page_inventory(records: DataFrame) -> DataFrame:
    """List each archived page with its payload size and digest, failing on any corrupt record.

    A revisit takes both from the response that it refers to, so they describe bytes that were read.
    """

    def get_field(name: str) -> Column:
        return col("fields")[name]

    corrupt_record_error = raise_error(concat_ws(" ", "file", "offset", "error"))
    page_id = when(col("error").isNull(), get_field("page-id").cast("long")).otherwise(
        corrupt_record_error
    )
    pages = staged(
        records.select(
            page_id.alias("page_id"),
            get_field("warc-type").alias("record_type"),
            coalesce(get_field("warc-refers-to"), get_field("warc-record-id")).alias(
                "response"
            ),
            length("payload").cast("long").alias("payload_bytes"),
            substring_index(get_field("warc-payload-digest"), ":", -1).alias(
                "payload_digest"
            ),
        )
    )
    responses = pages.filter("record_type = 'response'").selectExpr(
        "response", "page_id AS original", "payload_bytes", "payload_digest"
    )
    page_refs = pages.select("page_id", "record_type", "response")
    resolved = salted_join(
        page_refs, responses.dropDuplicates(["response"]), ["response"], "left"
    )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', original, NULL) AS refers_to",
    )


def run_warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the page inventory."""
    folder = work_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder, datetime.now(UTC))
    return build_page_inventory(read_warc(spark, folder))
