"""Read incidents directly from a folder of plain and/or zipped CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import materialize
from blotter.functions.csv_fields import parse_header
from blotter.operators.counts import count_by
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import with_global_row_number
from blotter.sources.archives import list_archives
from blotter.sources.csv_files import (
    LOADED_STATUSES,
    parse_labelled,
    parse_unlabelled,
    read_lines,
)
from blotter.sources.loading import parse_archives, with_id_status
from blotter.sources.outputs import OutputFolder
from blotter.sources.schemas import LABELLED_HEADER, UNLABELLED_HEADER

log = logging.getLogger(__name__)

CSV, ZIP = "csv", "zip"

# Expected header and parser for each table that can be read from exports.
EXPORT_FORMATS = {
    "incidents": (LABELLED_HEADER, parse_labelled),
    "unlabelled_incidents": (UNLABELLED_HEADER, parse_unlabelled),
}

_LINE_LOCATION_COLUMNS = ["file_name", "member_name", "line_no"]


def detect_export_formats(spark: SparkSession, path: str) -> set[str]:
    """Return the formats (CSV, ZIP) found under `path`; raise if mixed with other file types."""
    file_path = F.col("path")
    file_format = F.when(file_path.rlike(r"(?i:\.csv)(\.gz|\.bz2|\.zst)?$"), CSV)
    file_format = file_format.when(file_path.rlike(r"(?i)\.zip$"), ZIP)
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    sample_paths = dict(files_df.groupBy(file_format).agg(F.min(file_path)).collect())
    if None in sample_paths and len(sample_paths) > 1:
        raise ValueError(
            f"{sample_paths[None]} lies among CSV exports, but is neither CSV nor zip"
        )
    return sample_paths.keys() - {None}


def read_exports(
    out: OutputFolder, path: str, formats: Collection[str], table: str
) -> DataFrame:
    """Read incidents from all exports under `path`. Labelled incidents use line position as id.

    Invalid lines are written to the table `rejected_TABLE`. Raises ValueError if a file's header
    doesn't match the table's, or if every data line is rejected.
    """
    header, _ = EXPORT_FORMATS[table]
    lines = _parse_export_lines(out.spark, path, formats, table)
    header_matches = parse_header(F.col("line_text")).eqNullSafe(F.lit(header))
    if bad_header := lines.filter((F.col("line_no") == 1) & ~header_matches).first():
        source = "/".join(filter(None, [bad_header.file_name, bad_header.member_name]))
        raise ValueError(
            f"{source} starts with {bad_header.line_text[:200]!r}, but {table} needs {','.join(header)}"
        )
    if "id" in lines.columns:
        lines = with_id_status(lines, ["position"])
    else:
        lines = lines.withColumnRenamed("position", "id")

    data_lines = lines.filter(F.col("status") != "skipped")
    is_valid = F.col("status").isin(*LOADED_STATUSES)
    rejected_df = data_lines.filter(~is_valid).select(
        *_LINE_LOCATION_COLUMNS, "status", "line_text"
    )
    reject_counts = dict(
        count_by(out.write(f"rejected_{table}", rejected_df), "status").collect()
    )
    valid_df = lines.filter(is_valid)
    if reject_counts:
        summary = f"rejected {reject_counts}; see {out.path}/rejected_{table}"
        if valid_df.isEmpty():
            raise ValueError(f"no line of {path} can be used: {summary}")
        log.warning("%s: %s", path, summary)
    return valid_df


def _parse_export_lines(
    spark: SparkSession, path: str, formats: Collection[str], table: str
) -> DataFrame:
    """Parse all lines and add `position`. Keep raw text only for headers and potential rejects."""
    (_, parse), dfs = EXPORT_FORMATS[table], []
    can_drop_text = (
        F.col("status").isin(*LOADED_STATUSES)
        & (F.col("line_no") > 1)
        & (table == "incidents")
    )
    retained_text = F.when(~can_drop_text, F.col("line_text"))
    if CSV in formats:
        lines = parse(read_lines(spark, path)).withColumn(
            "member_name", F.lit(None).cast("string")
        )
        dfs.append(materialize(lines.withColumn("line_text", retained_text)))
    if ZIP in formats:
        archives = list_archives(spark, path, by_content=False)
        lines = parse_archives(archives, parse).withColumn(
            "line_text", F.coalesce("problem", retained_text)
        )
        joined_df = lookup_join(
            lines, archives.select("archive_id", "file_name"), ["archive_id"]
        )
        numbered_df = with_global_row_number(
            materialize(joined_df), _LINE_LOCATION_COLUMNS, "position"
        )
        offset = sum(df.count() for df in dfs)
        dfs.append(numbered_df.withColumn("position", F.col("position") + offset))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
