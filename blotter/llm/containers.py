"""What ARC and WARC files have in common: records of declared length, often gzipped one by one."""

from __future__ import annotations

import io
import re
import sys
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.batches import configure_text_processing
from blotter.llm.gzip_members import GZIP_MAGIC, GzipMemberReader
from blotter.sources import ranges

_END_OF_HTTP_HEADER = re.compile(rb"\n\r?\n")
_CHUNK_BYTES = 4 * 2**20
_RECORD_OVERHEAD_BYTES = 1000


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` of each file matching a path or glob, partitioned by file size.

    Tasks can't do range reads on file systems that only Hadoop supports. In that case each row also
    includes the file's full `content`, which Spark limits to 2 GiB.
    """
    files = spark.read.format("binaryFile").load(path)
    if all(ranges.is_reachable(file) for (file,) in files.select("path").take(1)):
        return files.select("path")
    return files.select("path", "content")


def parse_files(
    files: DataFrame, parse: Callable[[BinaryIO], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `parse` to each file and return its records along with the file's `path`.

    Without a `content` column, files are streamed using range reads, so a task holds only a few
    records in memory regardless of file size. A corrupt gzip member produces a row with `problem`
    set, and subsequent members are still read. Storage errors fail the task so that it is retried.
    """
    configure_text_processing(files.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, file in _open_files(batch):
                for record in _iter_records(file, parse):
                    rows.append({"path": path, **record})
                    buffered_bytes += _RECORD_OVERHEAD_BYTES + len(
                        record.get("payload", b"")
                    )
                    if buffered_bytes >= _CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    columns = ["path", "content"] if "content" in files.columns else ["path"]
    return files.select(columns).mapInArrow(parse_partition, schema)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes. Check a large block's end first, as `length` may be corrupt."""
    if length > _CHUNK_BYTES:
        start = stream.tell()
        stream.seek(min(start + length - 1, sys.maxsize))
        read_block(stream, 1)
        read_record_end(stream)
        stream.seek(start)
    if len(block := stream.read(length)) < length:
        raise ValueError("the file ends before the record's declared length")
    return block


def read_record_end(stream: BinaryIO) -> None:
    """Consume the line ending after a block. Raise `ValueError` unless it or EOF is found."""
    if stream.readline(2) not in (b"\n", b"\r\n", b"\r", b""):
        raise ValueError("the record doesn't end at its declared length")


def split_http_response(block: bytes) -> dict[str, bytes]:
    """Split a block into `http_header` and `payload`. The header is empty if it isn't an HTTP response."""
    payload_start = 0
    if block.startswith(b"HTTP/"):
        match = _END_OF_HTTP_HEADER.search(block)
        payload_start = match.end() if match else len(block)
    return {"http_header": block[:payload_start], "payload": block[payload_start:]}


def _open_files(batch: pa.RecordBatch) -> Iterator[tuple[str | None, BinaryIO]]:
    for i, path in enumerate(batch["path"].to_pylist()):
        if "content" in batch.column_names:
            yield path, io.BytesIO(batch["content"][i].as_py() or b"")
        elif path is not None:
            with ranges.open_file(path) as file:
                yield path, file


def _iter_records(
    file: BinaryIO, parse: Callable[[BinaryIO], Iterator[dict]]
) -> Iterator[dict]:
    if file.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
        file.seek(0)
        yield from parse(file)
        return
    gzip_reader = GzipMemberReader(file)
    for start, end in gzip_reader.corrupt:
        yield {"problem": f"the packed bytes {start} to {end} are corrupt"}
    try:
        yield from parse(io.BufferedReader(gzip_reader))
    except (EOFError, zlib.error) as error:
        yield {"problem": f"the rest of the file can't be unpacked: {error}"}
