"""Read CSV exports as numbered lines and parse them into typed incident records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.cluster import materialize
from blotter.functions import csv_fields
from blotter.operators.joins import lookup_join
from blotter.sources.schemas import LABELLED_FIELDS, UNLABELLED_FIELDS

LINE_KEY = ["file_id", "line_no"]

CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2,.zst}"

# Parse statuses of the lines that are loaded as incidents.
LOADED_STATUSES = ("ok", "bad_value")

# Candidate types for schema inference, narrowest first, mapped to their Spark types.
_INFERRED_TYPES = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz"}


def read_csv(
    spark: SparkSession, path: str, separator: str = ",", infer_types: bool = True
) -> DataFrame:
    """Read a CSV file with a header row, treating NA as null."""
    reader = spark.read.options(sep=separator, escape='"', nullValue="NA")
    return reader.csv(path, header=True, inferSchema=infer_types)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines of CSV files under `path`, numbered from 1 per `file_name`.

    Large files are read in parallel splits. Lines are numbered within each split, then offset by
    the line counts of the file's preceding splits. `position` is the line number across all files.
    """
    raw_lines = materialize(
        spark.read.text(path, pathGlobFilter=CSV_GLOB, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("exported_at"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line_text"),
        )
    )
    splits = raw_lines.groupBy("file_name", "split").agg(
        F.count("*").alias("n"), F.max("counter").alias("last")
    )
    file_cumsum = F.sum("n").over(Window.partitionBy("file_name").orderBy("split"))
    global_cumsum = F.sum("n").over(Window.orderBy("file_name", "split"))
    end_offsets = splits.withColumns({"in_file": file_cumsum, "in_all": global_cumsum})
    lines_to_end = F.col("last") - F.col("counter")
    return lookup_join(raw_lines, end_offsets, ["file_name", "split"], "inner").select(
        (F.col("in_file") - lines_to_end).alias("line_no"),
        "exported_at",
        "line_text",
        "file_name",
        (F.col("in_all") - lines_to_end).alias("position"),
    )


def file_identity(path_col: str, content: Column) -> Column:
    """Return a hash of a file's base name and content.

    A moved file keeps its ID, while a new export that reuses an old name gets a new ID.
    """
    return F.xxhash64(F.substring_index(path_col, "/", -1), content)


def with_file_ids(lines: DataFrame) -> DataFrame:
    """Add the `file_identity` of each line's file as `file_id`."""
    file_id = file_identity("file_name", F.bit_xor(F.xxhash64("line_no", "line_text")))
    file_ids = lines.groupBy("file_name").agg(file_id.alias("file_id"))
    return lookup_join(lines, file_ids, ["file_name"], "inner")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines and sort them by `LINE_KEY` in a single shuffle."""
    range_partitioned = lines.select(*LINE_KEY, "line_text").repartitionByRange(
        *LINE_KEY
    )
    return range_partitioned.distinct().sortWithinPartitions(*LINE_KEY)


def parse_labelled(lines: DataFrame) -> DataFrame:
    """Add `status` and the nine typed fields of a labelled export to each line."""
    return _parse(lines, LABELLED_FIELDS, "Dates")


def parse_unlabelled(lines: DataFrame) -> DataFrame:
    """Add `status` and the seven typed fields of an unlabelled export to each line."""
    return _parse(lines, UNLABELLED_FIELDS, "Id")


def _parse(
    lines: DataFrame, fields: Mapping[str, str], first_column_name: str
) -> DataFrame:
    """Parse each `line_text` independently, so that a malformed line never affects another.

    `status` is 'skipped' (an empty line or a header), 'malformed' (invalid quoting or the wrong
    field count), 'bad_value' (a value failed to cast and was set to null) or 'ok'.
    """
    line = F.col("line_text")
    raw_fields = F.col("_raw")
    is_skipped = (line == "") | csv_fields.is_header(line, first_column_name)
    is_well_formed = F.array_size(raw_fields).eqNullSafe(len(fields))
    string_cols = {
        f"_{name}": F.when(
            is_well_formed, csv_fields.unquote_field(F.get(raw_fields, index))
        )
        for index, name in enumerate(fields)
    }
    typed_cols = {
        name: csv_fields.strict_cast(F.col(f"_{name}"), dtype)
        for name, dtype in fields.items()
    }
    status = F.when(is_skipped, "skipped").when(~is_well_formed, "malformed")
    for name in (name for name, dtype in fields.items() if dtype != "string"):
        status = status.when(
            F.col(f"_{name}").isNotNull() & F.col(name).isNull(), "bad_value"
        )
    return (
        # The explode stops the optimizer from inlining the split into every downstream filter.
        lines.withColumn("_raw", F.explode(F.array(csv_fields.split_raw_fields(line))))
        .withColumns(string_cols)
        .withColumns(typed_cols)
        .select(*lines.columns, status.otherwise("ok").alias("status"), *fields)
    )


def infer_schemas(
    lines: DataFrame, file_key: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Infer each file's column names and types from all of its lines.

    Names come from the header on line 1. Each column gets the narrowest type that fits all of its
    values. Repeated headers and lines that don't parse to the header's field count are ignored.
    """
    key_cols = list(file_key)
    line = F.col("line_text")
    is_first_line = F.col("line_no") == 1
    lines = lines.select(*key_cols, "line_no", "line_text").distinct()
    parsed_header = csv_fields.parse_header(line)
    headers = lines.filter(is_first_line).select(
        *key_cols, parsed_header.alias("names")
    )
    escaped_first_name = F.replace(F.col("names")[0], F.lit('"'), F.lit('""'))
    is_repeated_header = line.contains(escaped_first_name) & parsed_header.eqNullSafe(
        F.col("names")
    )
    values = (
        lookup_join(lines.filter(~is_first_line), headers, key_cols, "inner")
        .filter(~is_repeated_header)
        .withColumn("fields", F.explode(F.array(csv_fields.split_raw_fields(line))))
        .filter(F.array_size("fields") == F.array_size("names"))
        .select(*key_cols, F.posexplode("fields").alias("index", "field"))
        .withColumn("value", csv_fields.unquote_field(F.col("field")))
    )
    type_candidates = [
        F.when(
            F.count(csv_fields.strict_cast(F.col("value"), dtype)) == F.count("value"),
            name,
        )
        for name, dtype in _INFERRED_TYPES.items()
    ]
    column_stats = values.groupBy(*key_cols, "index").agg(
        F.when(F.count("value") > 0, F.coalesce(*type_candidates)).alias(
            "inferred_type"
        ),
        F.count("value").alias("n_values"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
    )
    return (
        headers.select(*key_cols, F.posexplode("names").alias("index", "column_name"))
        .join(column_stats, [*key_cols, "index"], "left")
        .fillna({"inferred_type": "string", "n_values": 0, "n_missing": 0})
        .withColumn("index", F.col("index") + 1)
        .withColumnRenamed("index", "column_no")
    )
