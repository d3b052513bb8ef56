"""Zstandard-compressed WARC 1.1: a dictionary in a skippable frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_HEADER = struct.Struct("<II")
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 1 << 16
_TRAINING_BYTES = 1 << 21
# Zstandard expands data by at most about 32,000x, so one read cannot far exceed the size limit.
_READ_BYTES = 1 << 11


class WarcRecord(NamedTuple):
    """The record at ``offset``: header ``fields`` by lower-case name and a payload, or an error."""

    offset: int
    fields: Mapping[str, str] = {}
    payload: bytes | None = None
    error: str | None = None


def format_sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"\r\n{name}: {value}" for name, value in fields.items())
    return b"WARC/1.1" + header.encode() + _BLANK_LINE + block + _BLANK_LINE


def write_archive(file: BinaryIO, records: Iterable[bytes], level: int) -> int:
    """Write records using a dictionary trained on the initial ones, and return the record count."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dict_size = min(_DICTIONARY_BYTES, sample_bytes // 8)
        dictionary = zstandard.train_dictionary(dict_size, samples, k=256, d=8)
    except zstandard.ZstdError:
        # Too few samples to train on. The format allows a file without a dictionary.
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        file.write(
            _SKIPPABLE_FRAME_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(samples, records), 1):
        file.write(compressor.compress(record))
    return count


def read_archive(file: BinaryIO, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file, resuming at the next frame after a corrupt one."""
    try:
        decompressor = zstandard.ZstdDecompressor(
            _read_dictionary(file, max_record_bytes)
        )
    except (ValueError, zstandard.ZstdError) as error:
        yield WarcRecord(0, error=f"dictionary: {error}")
        return
    while header := file.read(_SKIPPABLE_FRAME_HEADER.size):
        offset = file.tell() - len(header)
        magic, size = _SKIPPABLE_FRAME_HEADER.unpack(
            header.ljust(_SKIPPABLE_FRAME_HEADER.size, b"\0")
        )
        if magic | 0xF == _DICTIONARY_FRAME_MAGIC | 0xF:
            file.seek(size, 1)
            continue
        file.seek(offset)
        try:
            content = _read_frame(file, decompressor, max_record_bytes)
        except (ValueError, zstandard.ZstdError) as error:
            yield WarcRecord(offset, error=f"frame: {error}")
            _seek_frame(file, offset + 1)
            continue
        try:
            yield WarcRecord(offset, *_parse_record(content))
        except ValueError as error:
            yield WarcRecord(offset, error=f"record: {error}")


def _read_dictionary(
    file: BinaryIO, max_bytes: int
) -> zstandard.ZstdCompressionDict | None:
    header = file.read(_SKIPPABLE_FRAME_HEADER.size + len(_FRAME_MAGIC))
    magic, size = _SKIPPABLE_FRAME_HEADER.unpack_from(
        header.ljust(_SKIPPABLE_FRAME_HEADER.size, b"\0")
    )
    if magic != _DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return None
    frame_end = _SKIPPABLE_FRAME_HEADER.size + size
    if size > max_bytes or frame_end > file.seek(0, 2):
        raise ValueError(f"its frame claims {size} bytes")
    file.seek(_SKIPPABLE_FRAME_HEADER.size)
    is_compressed = header.endswith(_FRAME_MAGIC)
    decompressor = zstandard.ZstdDecompressor()
    content = (
        _read_frame(file, decompressor, max_bytes) if is_compressed else file.read(size)
    )
    file.seek(frame_end)
    return zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)


def _read_frame(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    frame = decompressor.decompressobj()
    content = bytearray()
    while not frame.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise ValueError("cut short")
        content += frame.decompress(compressed)
        if len(content) > max_bytes:
            raise ValueError(f"longer than {max_bytes} bytes")
    file.seek(-len(frame.unused_data), 1)
    return bytes(content)


def _seek_frame(file: BinaryIO, start: int) -> None:
    file.seek(start)
    while len(chunk := file.read(_READ_BYTES)) >= len(_FRAME_MAGIC):
        if (index := chunk.find(_FRAME_MAGIC)) >= 0:
            file.seek(index - len(chunk), 1)
            return
        file.seek(1 - len(_FRAME_MAGIC), 1)


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode()).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no WARC version line")
    if not all(matches := list(map(_FIELD.fullmatch, lines))):
        raise ValueError("a header line is not a named field")
    fields = {match[1].lower(): match[2].rstrip(" \t") for match in matches}

    target_fields = ["warc-target-uri"] * (
        fields.get("warc-type") in _TYPES_WITH_TARGET
    )
    if missing := [
        name for name in (*_REQUIRED_FIELDS, *target_fields) if not fields.get(name)
    ]:
        raise ValueError(f"no {missing[0]}")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise ValueError("warc-date is not a UTC time")
    block = body.removesuffix(_BLANK_LINE)
    length = fields["content-length"]
    if (
        not body.endswith(_BLANK_LINE)
        or not length.isdecimal()
        or int(length) != len(block)
    ):
        raise ValueError(f"content-length {length} does not end the record")

    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if (
        fields["warc-type"] in ("response", "resource")
        and "warc-segment-number" not in fields
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise ValueError(f"wrong {name}")
