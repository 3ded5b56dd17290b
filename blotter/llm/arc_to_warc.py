"""Conversion of legacy ARC files to WARC, with payload deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cluster import materialize
from blotter.llm.arc import VERSION_BLOCK_PREFIX, read_captures
from blotter.llm.corpus import lookup_table
from blotter.llm.warc import (
    MAX_FILE_BYTES,
    RESOURCE,
    RESPONSE,
    REVISIT,
    WARCINFO,
    write_warc,
)
from blotter.sources.outputs import Output, resolve_output_folder

# The URL namespace for name-based UUIDs (RFC 4122).
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")


def convert_archives(
    archives: DataFrame,
    output: Output = None,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> str:
    """Convert ARC files, given by `path` or `content`, to WARC and return the published directory.

    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with
    the lowest `precedence` is written in full and the rest become revisit records. `precedence` is
    an expression over the columns of `to_warc_records` and defaults to the date. Nulls sort last,
    and ties are broken by record id.

    The first pass over the archives shuffles only digests. Payloads are shuffled only if the table
    of duplicates is too large to broadcast. Corrupt sections are listed in the `rejected` table.
    Empty input and null or empty files produce no records. A file that appears more than once
    produces its records again with the same ids.
    """
    output_folder = resolve_output_folder(archives.sparkSession, output)
    records = to_warc_records(read_captures(archives))
    order = F.col("date") if precedence is None else precedence
    is_large_response = (F.col("record_type") == RESPONSE) & (
        F.length("payload") >= min_revisit_bytes
    )
    sort_key = F.struct(
        order.isNull(), order.alias("order"), "record_id", "target_uri", "date"
    )
    index = materialize(
        records.filter(is_large_response | F.col("problem").isNotNull()).select(
            "path", "offset", "problem", "payload_digest", sort_key.alias("original")
        )
    )
    is_valid = F.col("problem").isNull()
    output_folder.write(
        "rejected", index.filter(~is_valid).select("path", "offset", "problem")
    )

    by_digest = index.filter(is_valid).groupBy("payload_digest")
    originals = by_digest.agg(
        F.min("original").alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup_table(originals.filter(F.col("copies") > 1), "payload_digest")
    is_revisit = is_large_response & (F.col("original.record_id") != F.col("record_id"))
    original = F.when(is_revisit, F.col("original"))
    revisit_columns = {
        "record_type": F.when(is_revisit, REVISIT).otherwise(F.col("record_type")),
        "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        "refers_to": original["record_id"],
        "refers_to_uri": original["target_uri"],
        "refers_to_date": original["date"],
    }
    converted = duplicates.join(records.filter(is_valid)).withColumns(revisit_columns)
    with output_folder.publishing("warc") as path:
        write_warc(converted, path, max_file_bytes=max_file_bytes)
    return path


def to_warc_records(captures: DataFrame) -> DataFrame:
    """Map ARC records to WARC records with an id, record type, ISO date and payload digest.

    Version blocks become `warcinfo` records, HTTP responses become `response`, and everything else,
    such as DNS answers, becomes `resource`. The id is a UUIDv5 of the file name, record offset, date
    and URL, so it is stable across reruns and independent of the input directory.
    """
    is_info = F.col("url").startswith(VERSION_BLOCK_PREFIX)
    is_http = F.length("http_header") > 0
    record_type = F.when(is_info, WARCINFO).when(is_http, RESPONSE).otherwise(RESOURCE)
    media_type = F.when(is_http, "application/http; msgtype=response").otherwise(
        F.regexp_replace("content_type", "\r", "")
    )
    record_key = F.concat_ws(
        " ", F.substring_index("path", "/", -1), "offset", "archive_date", "url"
    )
    uri = F.replace(
        F.replace("url", F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
    )
    date = F.regexp_replace(
        F.rpad("archive_date", 14, "0"),
        r"(....)(..)(..)(..)(..)(..)",
        "$1-$2-$3T$4:$5:$6Z",
    )
    date_error = F.when(date.try_cast("timestamp").isNull(), "no such date")
    return captures.select(
        "path",
        "offset",
        record_type.alias("record_type"),
        _uuid5(record_key).alias("record_id"),
        date.alias("date"),
        F.when(~is_info, uri).alias("target_uri"),
        F.when(~is_info, F.nullif("ip_address", F.lit("0.0.0.0"))).alias("ip_address"),
        F.when(~is_info, F.sha1("payload")).alias("payload_digest"),
        media_type.alias("content_type"),
        "http_header",
        "payload",
        F.coalesce("problem", date_error).alias("problem"),
    )


def _uuid5(name: Column) -> Column:
    digest = F.sha1(F.concat(F.lit(_URL_NAMESPACE), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(
        F.overlay(digest, variant, 17), pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )
