"""Test WARC round trips and the reader on hand-built archives. All corruption is synthetic."""

import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import SparkRuntimeException

from policylake.llm import warc
from policylake.llm.warc_format import read_archive, serialize_record, write_archive
from tests.llm.support import frame, generate_text, records, query_sql_records

CAPTURE_TIME = datetime(2024, 5, 1, tzinfo=UTC)
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:1>",
    "WARC-Date": "2024-05-01T00:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
VALID_RECORD = serialize_record(FIELDS, b"hello")
PAYLOADS = [generate_text(seed, 200).encode() for seed in range(60)]


def read(content: bytes, limit: int = 1 << 20) -> list:
    return list(read_archive(io.BytesIO(content), limit))


def test_sample_round_trips_through_warc(spark, sample_dir):
    actual = records(warc.run_warc_round_trip(spark, sample_dir), "page_id")
    assert actual == query_sql_records("archived_pages", sample_dir)


def test_edge_case_pages_and_skewed_payloads_round_trip(spark, as_if_large, tmp_path):
    long_html = "é\r\n\r\nWARC/1.1\r\n" * 50_000
    htmls = [None, "", long_html, *["<p>the same</p>"] * 12]
    pages = [
        {"page_id": n, "url": "http://é/\r\nX: y", "html": h}
        for n, h in enumerate(htmls)
    ]
    pages[0]["url"] = None
    pages_df = frame(spark, [*pages, pages[-1], {"html": "no id"}], "pages")
    output_dir = tmp_path / "a b"
    assert (
        warc.write_warc(pages_df, str(output_dir), CAPTURE_TIME, min_revisit_bytes=1)
        == 16
    )

    archive_df = warc.read_warc(spark, str(output_dir))
    by_id = {int(row.fields["page-id"]): row for row in archive_df.collect()}
    assert [by_id[n].payload.decode() for n in (0, 2, 3, 14)] == [
        "",
        long_html,
        "",
        htmls[-1],
    ]
    assert (
        by_id[0].fields["warc-target-uri"] == "about:blank"
        and "x" not in by_id[1].fields
    )
    inventory = (
        warc.build_page_inventory(archive_df)
        .select("page_id", "payload_bytes", "refers_to")
        .collect()
    )
    duplicates = [(page_id, 15, 14) for page_id in range(3, 14)] + [(14, 15, None)] * 2
    assert sorted(inventory) == [
        (0, 0, None),
        (1, 0, None),
        (2, len(long_html.encode()), None),
        *duplicates,
    ]

    (output_dir / "broken.warc.zst").write_bytes(b"not an archive")
    with pytest.raises(SparkRuntimeException, match="broken.warc.zst"):
        warc.build_page_inventory(warc.read_warc(spark, str(output_dir)))


def test_archive_starts_with_required_zstd_dictionary():
    buffer = io.BytesIO()
    write_archive(
        buffer, (serialize_record(FIELDS, payload) for payload in PAYLOADS), level=3
    )
    content = buffer.getvalue()
    magic, size = struct.unpack_from("<II", content)
    assert (
        magic == 0x184D2A5D and [record.payload for record in read(content)] == PAYLOADS
    )

    dictionary = zstandard.decompress(content[8 : 8 + size])
    frames = content[8 + size :]
    uncompressed = struct.pack("<II", magic, len(dictionary)) + dictionary
    extension = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    last_frame = content[read(content)[-1].offset :]
    assert [
        record.payload for record in read(uncompressed + extension + last_frame)
    ] == PAYLOADS[-1:]
    assert all(record.error.startswith("frame") for record in read(frames))
    assert [record.error[:10] for record in read(content[:20])] == ["dictionary"]


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no WARC version line"),
        (b"WARC-Date:", b"WARC-Date", "a header line is not a named field"),
        (b"WARC-Record-ID", b"Other", "no warc-record-id"),
        (b"WARC-Target-URI", b"Other", "no warc-target-uri"),
        (b"2024-05-01T", b"yesterday", "warc-date is not a UTC time"),
        (b"Length: 5", b"Length: 4", "content-length 4 does not end the record"),
        (b"hello\r\n\r\n", b"hello", "content-length 5 does not end the record"),
        (
            b"hello\r\n\r\n",
            b"hello\r\n\r\n" + VALID_RECORD,
            "content-length 5 does not end the record",
        ),
        (b"hello", b"jello", "wrong warc-block-digest"),
        (
            b"Content-",
            b"WARC-Payload-Digest: md5:00\r\nContent-",
            "wrong warc-payload-digest",
        ),
        (b"WARC-Type: ", b"warc-type:\r\n\t", None),
    ],
)
def test_reader_reports_invalid_record_and_continues(old, new, error):
    actual = read(
        zstandard.compress(VALID_RECORD.replace(old, new))
        + zstandard.compress(VALID_RECORD)
    )
    assert [record.error for record in actual] == [error and f"record: {error}", None]


def test_reader_recovers_from_garbage_bytes_and_oversized_frame():
    valid = zstandard.compress(VALID_RECORD)
    oversized = zstandard.compress(serialize_record(FIELDS, bytes(5_000)))
    actual = read(
        valid + b"garbage" * 999 + valid + oversized + valid + valid[:-3], limit=1_000
    )
    assert [record.payload for record in actual] == [b"hello", None] * 3
    assert [record.error for record in actual[3::2]] == [
        "frame: longer than 1000 bytes",
        "frame: cut short",
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        warc.write_warc(frame(spark, [], "pages"), f"{tmp_path}/none", CAPTURE_TIME)
        == 0
    )
    assert warc.build_page_inventory(
        warc.read_warc(spark, f"{tmp_path}/none")
    ).isEmpty()
