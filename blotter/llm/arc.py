"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A record consists of a header line, a block of the declared length, and a line feed. The first
record, `filedesc:`, declares the version, which determines the fields of the other header lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from blotter.llm.containers import (
    parse_files,
    read_block,
    read_record_end,
    split_http_response,
)

CAPTURE_SCHEMA = (
    "path string, offset long, version int, url string, ip_address string, archive_date string, "
    "content_type string, result_code string, checksum string, location string, "
    "http_header binary, payload binary, problem string"
)

VERSION_BLOCK_PREFIX = "filedesc:"

# Some crawlers wrote URLs and content types containing spaces, and dates without seconds.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>[A-Za-z][A-Za-z0-9+.-]*:.*?) (?P<ip_address>\S+) (?P<archive_date>\d{12,17}) "
    r"(?P<content_type>.*)"
)
_V2_FIELDS_PATTERN = (
    r"(?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
)
_LENGTH_PATTERN = r"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    2: re.compile(
        f"{_COMMON_FIELDS_PATTERN} {_V2_FIELDS_PATTERN} {_LENGTH_PATTERN}", re.ASCII
    ),
    1: re.compile(f"{_COMMON_FIELDS_PATTERN} {_LENGTH_PATTERN}", re.ASCII),
}
_BLANK_LINES = (b"\n", b"\r\n")


def read_captures(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files, given by `path` or `content`, into one row per record.

    Each corrupt section produces one row with its `problem` and `offset`, and parsing resumes at
    the next header line. Null or empty files produce no records.
    """
    return parse_files(archives, parse_arc, CAPTURE_SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    version, is_resyncing = None, False
    while line := stream.readline():
        if line in _BLANK_LINES:
            continue
        block_start = stream.tell()
        offset = block_start - len(line)
        try:
            fields = _parse_header_fields(line.decode("utf-8", "replace"), version)
            block = read_block(stream, int(fields.pop("length")))
            if fields["url"].startswith(VERSION_BLOCK_PREFIX):
                version = _parse_version(block)
            else:
                read_record_end(stream)
        except ValueError as error:
            if not is_resyncing:
                yield {"offset": offset, "problem": str(error)}
            is_resyncing = True
            stream.seek(block_start)
        else:
            is_resyncing = False
            yield {
                "offset": offset,
                "version": version,
                **fields,
                **split_http_response(block),
            }


def _parse_header_fields(line: str, version: int | None) -> dict[str, str | None]:
    """Parse a header line, mapping "-" to None. Version blocks may use either version's format."""
    versions = (
        _HEADER_PATTERNS
        if line.startswith(VERSION_BLOCK_PREFIX)
        else [version] if version else []
    )
    for candidate in versions:
        if match := _HEADER_PATTERNS[candidate].fullmatch(line):
            return {
                name: None if v == "-" else v for name, v in match.groupdict().items()
            }
    raise ValueError(
        f"no version {version} header line" if version else "no version block"
    )


def _parse_version(block: bytes) -> int:
    if not (match := re.match(rb"([12]) ", block)):
        raise ValueError("unknown version")
    return int(match[1])
