"""Read and write WARC 1.1 files, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import configure_text_processing, iter_batch_slices
from blotter.llm.containers import (
    parse_files,
    read_block,
    read_files,
    read_record_end,
    split_http_response,
)
from blotter.llm.gzip_members import GZIP_WBITS

RESPONSE = "response"
REVISIT = "revisit"
RESOURCE = "resource"
WARCINFO = "warcinfo"

# Maps column names to WARC header fields. Digests are hex in tables and Base32 in files.
WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = (
    f"path string, {', '.join(f'{name} string' for name in WARC_HEADER_FIELDS)}, "
    "http_header binary, payload binary, problem string"
)

MAX_FILE_BYTES = 256 * 2**20

_BUNDLE_BYTES = 2 * 2**20
_EMPTY_MEMBER = zlib.compress(b"", wbits=GZIP_WBITS)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")


def write_warc(
    records: DataFrame,
    path: str,
    compression_level: int = 3,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write records to a new directory as gzipped WARC files.

    `records` must have the columns in `WARC_HEADER_FIELDS`, plus `http_header` and `payload`.

    Output goes through Spark's text writer, which supports any file system and commits a retried
    task only once, so the files have Spark's part-file names. That writer rolls files by line
    count, so each line passed to it is a bundle of gzip members of known size. Records are never
    split, and only the last record in a file can push it over `max_file_bytes`.
    """
    configure_text_processing(records.sparkSession)
    line_bytes = min(_BUNDLE_BYTES, max_file_bytes)
    if (bundle_bytes := line_bytes - len(_EMPTY_MEMBER)) < 1:
        raise ValueError(f"no record fits a file of {max_file_bytes} bytes")

    def encode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["payload"])
        )
        serialised = (
            serialise_record(record) for chunk in chunks for record in chunk.to_pylist()
        )
        members = (
            zlib.compress(record, compression_level, GZIP_WBITS)
            for record in serialised
        )
        for bundle in _bundle_members(members, bundle_bytes):
            yield pa.record_batch(
                [pa.array([_bundle_to_line(bundle)], pa.binary())], ["line"]
            )

    lines = records.select(*WARC_HEADER_FIELDS, "http_header", "payload").mapInArrow(
        encode_lines, "line binary"
    )
    writer = lines.select(F.col("line").cast("string")).write
    writer.option("maxRecordsPerFile", max_file_bytes // line_bytes).text(
        path, "none", "\0"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, one row per record. Corrupt records have `problem` set."""
    return parse_files(read_files(spark, path), parse_warc, RECORD_SCHEMA)


def get_http_header(name: str) -> Column:
    """Return the first value of the named field in a record's `http_header`, or null."""
    value = F.regexp_extract(
        F.col("http_header").cast("string"), rf"(?i)\n\Q{name}\E: *(.*)", 1
    )
    return F.nullif(value, F.lit(""))


def serialise_record(record: dict) -> bytes:
    block = record["http_header"] + record["payload"]
    fields = {
        field: record[name]
        for name, field in WARC_HEADER_FIELDS.items()
        if record[name] is not None
    }
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = _format_digest(
            bytes.fromhex(record["payload_digest"])
        )
    if record["record_type"] == REVISIT:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Block-Digest"] = _format_digest(hashlib.sha1(block).digest())
    fields["Content-Length"] = len(block)
    header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Parse the records of a WARC stream.

    Each corrupt section yields one row with `problem` set, and parsing resumes at the next record.
    """
    is_resyncing = False
    while line := stream.readline():
        if not line.strip():
            continue
        header_start = stream.tell()
        try:
            if not _VERSION_LINE.fullmatch(line):
                raise ValueError("no WARC version line")
            record = _read_record(stream)
        except ValueError as error:
            if not is_resyncing:
                yield {"problem": f"{error} at byte {header_start - len(line)}"}
            is_resyncing = True
            stream.seek(header_start)
        else:
            is_resyncing = False
            yield record


def _read_record(stream: BinaryIO) -> dict:
    fields = _read_header_fields(stream)
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no Content-Length")
    block = read_block(stream, int(fields["content-length"]))
    read_record_end(stream)
    record = {
        name: fields.get(field.lower()) for name, field in WARC_HEADER_FIELDS.items()
    }
    record["payload_digest"] = _digest_to_hex(record["payload_digest"])
    if _digest_to_hex(fields.get("warc-block-digest")) not in (
        None,
        hashlib.sha1(block).hexdigest(),
    ):
        record["problem"] = "the block doesn't match its digest"
    is_http = record["record_type"] in (RESPONSE, REVISIT)
    return record | (
        split_http_response(block)
        if is_http
        else {"http_header": b"", "payload": block}
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header values keyed by lowercase name. Leading whitespace marks a continuation line."""
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode("utf-8", "replace"):
        if name and line[0] in " \t":
            value = f"{fields[name]} {line.lstrip()}"
        else:
            field, _, value = line.partition(":")
            name = field.lower()
        fields[name] = value.strip(" \t")
    return fields


def _bundle_members(members: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Concatenate gzip members into bundles of at most `max_bytes`.

    An oversized member is emitted on its own, followed by one empty member for each additional
    bundle it would fill, so that the writer's line count still accounts for its size.
    """
    bundle = bytearray()
    for member in members:
        if bundle and len(bundle) + len(member) > max_bytes:
            yield bytes(bundle)
            bundle.clear()
        if len(member) > max_bytes:
            yield member
            yield from [_EMPTY_MEMBER] * (len(member) // max_bytes)
        else:
            bundle += member
    if bundle:
        yield bytes(bundle)


def _bundle_to_line(bundle: bytes) -> bytes:
    """Strip a bundle's trailing zero byte, which the writer adds back as the line separator.

    That byte is the most significant byte of the last record's length in the gzip trailer. If it is
    nonzero, an empty member is appended first.
    """
    return (bundle + _EMPTY_MEMBER if bundle[-1] else bundle)[:-1]


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _digest_to_hex(labelled_digest: str | None) -> str | None:
    """Convert a labelled Base32 or hex SHA-1 digest to plain hex; return None for other algorithms.

    Malformed values are passed through and will not match any block's digest.
    """
    algorithm, _, value = (labelled_digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    is_base32 = re.fullmatch("[A-Za-z2-7]{32}", value)
    return base64.b32decode(value, casefold=True).hex() if is_base32 else value.lower()
