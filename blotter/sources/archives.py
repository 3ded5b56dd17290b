"""Read zip archives of CSV exports from files or from a binary DataFrame column.

For files, only the central directory is read up front. Members are then distributed across tasks,
each streaming only its own byte range, so no row or task has to hold an entire archive.
"""

from __future__ import annotations

import io
import itertools
import lzma
import math
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.cluster import get_default_parallelism, materialize, ship_library
from blotter.sources import ranges
from blotter.sources.csv_files import file_identity

ARCHIVE_LINE_KEY = ["archive_id", "member_name", "line_no"]

_LINES_SCHEMA = "archive_id long, member_name string, line_no long, line_text string, problem string"
_MEMBERS_SCHEMA = "file_name string, member_name string, size double, problem string"

_ROWS_PER_BATCH = 10_000

# Use one task per member, unless the average member size is below this threshold.
_BYTES_PER_TASK = 16 * 2**20

# Raised by the standard library for corrupt or encrypted archives and unsupported compression.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_archives(spark: SparkSession, path: str, by_content: bool = True) -> DataFrame:
    """Recursively list the zip files under `path`, returning `archive_id` and `file_name`.

    The ID is the file's `file_identity`, or a hash of its path if `by_content` is false. On file
    systems that only Hadoop can read, each file is also loaded in full into `zip_bytes`.
    """
    reader = spark.read.format("binaryFile")
    files_df = reader.load(
        path, pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    file_name = F.col("path").alias("file_name")
    path_hash = F.xxhash64("path")
    if not all(
        ranges.is_reachable(file) for (file,) in files_df.select(file_name).take(1)
    ):
        archive_id = (
            file_identity("path", F.col("content")) if by_content else path_hash
        )
        return files_df.select(
            archive_id.alias("archive_id"),
            file_name,
            F.col("content").alias("zip_bytes"),
        )
    if not by_content:
        return files_df.select(path_hash.alias("archive_id"), file_name)
    seeds_df = files_df.select(
        file_name, file_identity("path", F.lit(None)).alias("seed")
    )
    return materialize(
        _map_partitions(
            seeds_df, _compute_archive_ids, "archive_id long, file_name string"
        )
    )


def read_archive_lines(archives: DataFrame) -> DataFrame:
    """Read the numbered lines of every CSV member, from `zip_bytes` or from the listed files.

    An archive that can't be fully read yields a single row with the error in `problem`. A streaming
    validation pass detects corruption before any lines are emitted, without buffering them.
    """
    if "zip_bytes" in archives.columns:
        return _map_partitions(
            archives.select("archive_id", "zip_bytes"),
            _read_in_memory_archives,
            _LINES_SCHEMA,
        )
    entries = materialize(
        _map_partitions(
            archives.select("file_name"), _read_zip_directories, _MEMBERS_SCHEMA
        )
    )
    members = entries.where(F.col("problem").isNull())
    num_members, total_bytes = members.agg(F.count("*"), F.sum("size")).first()
    num_tasks = max(
        min(
            num_members,
            max(
                get_default_parallelism(members),
                math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
            ),
        ),
        1,
    )

    def process_members(df: DataFrame, read: Callable, schema: str) -> DataFrame:
        repartitioned = (
            df.drop("size", "problem")
            .repartition(num_tasks)
            .sortWithinPartitions("file_name")
        )
        return _map_partitions(repartitioned, partial(_map_members, read), schema)

    member_errors = process_members(
        members, _validate_member, "file_name string, problem string"
    )
    all_errors = entries.select(*member_errors.columns).dropna().union(member_errors)
    corrupt_files = materialize(
        all_errors.groupBy("file_name").agg(F.min("problem").alias("problem"))
    )
    valid_members = members.join(corrupt_files, "file_name", "left_anti").join(
        archives, "file_name"
    )
    error_rows = corrupt_files.join(archives, "file_name").drop("file_name")
    lines = process_members(valid_members, _read_member_rows, _LINES_SCHEMA)
    return lines.unionByName(error_rows, allowMissingColumns=True)


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator], Iterable], schema: str
) -> DataFrame:
    """Apply `func` to each partition's row iterator and emit the output in small Arrow batches."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for chunk in itertools.batched(func(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema)


def _compute_archive_ids(files: Iterable[tuple[str, int]]) -> Iterator[tuple[int, str]]:
    """Hash each file's content, seeded with its file name hash to match Spark's `xxhash64`."""
    for file_name, seed in files:
        hasher = xxhash.xxh64(seed=seed % 2**64)
        with ranges.open_file(file_name) as file:
            while chunk := file.read1():
                hasher.update(chunk)
        yield int.from_bytes(hasher.digest(), signed=True), file_name


def _read_zip_directories(files: Iterable[tuple[str]]) -> Iterator[tuple]:
    for (file_name,) in files:
        try:
            with ranges.open_file(file_name) as file, zipfile.ZipFile(file) as archive:
                members = _list_members(archive)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield file_name, None, None, _format_error(error)
        else:
            yield from (
                (file_name, member.filename, float(member.file_size), None)
                for member in members
            )


def _map_members(
    read: Callable[..., Iterable[tuple]], members: Iterable[tuple]
) -> Iterator[tuple]:
    for file_name, file_members in itertools.groupby(members, itemgetter(0)):
        with ranges.open_file(file_name) as file, zipfile.ZipFile(file) as archive:
            for member in file_members:
                yield from read(archive, *member)


def _validate_member(
    archive: zipfile.ZipFile, file_name: str, member: str
) -> Iterator[tuple]:
    if error := _find_read_error(_iter_member_lines(archive, member)):
        yield file_name, error


def _read_member_rows(
    archive: zipfile.ZipFile, _: str, member: str, archive_id: int
) -> Iterator:
    return ((archive_id, *line, None) for line in _iter_member_lines(archive, member))


def _read_in_memory_archives(archives: Iterable[tuple[int, bytes]]) -> Iterator[tuple]:
    def iter_lines(content: bytes) -> Iterator[tuple[str, int, str]]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for member in _list_members(archive):
                yield from _iter_member_lines(archive, member.filename)

    for archive_id, content in archives:
        if error := _find_read_error(iter_lines(content)):
            yield archive_id, None, None, None, error
        else:
            yield from ((archive_id, *line, None) for line in iter_lines(content))


def _list_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    if len(set(archive.namelist())) < len(archive.infolist()):
        raise ValueError("a member name is repeated")
    return archive.infolist()


def _iter_member_lines(
    archive: zipfile.ZipFile, member_name: str
) -> Iterator[tuple[str, int, str]]:
    """Yield the lines of a CSV member. Other members are read only to verify their integrity."""
    with archive.open(member_name) as member:
        if member_name.endswith(".csv"):
            text = io.TextIOWrapper(member, "utf-8", newline="\n")
            for line_no, line in enumerate(text, 1):
                yield member_name, line_no, line.removesuffix("\r\n").removesuffix("\n")
        else:
            while member.read(2**20):
                pass


def _find_read_error(lines: Iterator) -> str | None:
    try:
        deque(lines, maxlen=0)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return _format_error(error)
    return None


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
