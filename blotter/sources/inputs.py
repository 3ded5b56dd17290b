"""Resolve and load a job's input tables.

Every job takes `inputs`: either a folder that holds each table as `NAME.parquet`, or a mapping
from table names to sources. A source is a DataFrame, a catalog table name prefixed with `table:`,
or a path to Parquet, CSV (with a header row) or zipped CSV files.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import files
from blotter.cluster import ensure_min_partitions
from blotter.sources.archives import list_archives
from blotter.sources.csv_files import read_csv, read_lines, with_file_ids
from blotter.sources.exports import (
    CSV,
    EXPORT_FORMATS,
    ZIP,
    detect_export_formats,
    read_exports,
)
from blotter.sources.outputs import Output, resolve_output_folder
from blotter.sources.schemas import TABLE_SCHEMAS, conform_to_schema

Source = DataFrame | str | os.PathLike
Inputs = Mapping[str, Source] | str | os.PathLike

_CATALOG_PREFIX = "table:"


def load(
    spark: SparkSession,
    inputs: Inputs,
    name: str,
    schema: Mapping[str, str] | None = None,
    rejects: Output = None,
) -> DataFrame:
    """Load an input table and conform it to `schema`, which defaults to `TABLE_SCHEMAS[name]`.

    Invalid lines in CSV exports are written to the `rejects` folder.
    """
    source = _resolve_source(inputs, name)
    df = (
        source if isinstance(source, DataFrame) else _read(spark, source, name, rejects)
    )
    return conform_to_schema(df, schema or TABLE_SCHEMAS[name], name)


def find_archives(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Return the input for `read_archive_lines`: a table of zip archives or a file listing."""
    source = _resolve_source(inputs, name)
    is_path = isinstance(source, str) and not source.startswith(_CATALOG_PREFIX)
    if (
        is_path
        and not source.endswith(".parquet")
        and detect_export_formats(spark, source) == {ZIP}
    ):
        return list_archives(spark, source)
    return ensure_min_partitions(load(spark, inputs, name))


def has_input(spark: SparkSession, inputs: Inputs, name: str) -> bool:
    """Return whether an optional input is present."""
    if isinstance(inputs, Mapping):
        return name in inputs
    return files.exists(spark, _resolve_source(inputs, name))


def load_stream(
    spark: SparkSession, inputs: Inputs, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load an input as a stream from a streaming DataFrame, a catalog table or Parquet files."""
    source = _resolve_source(inputs, name)
    if isinstance(source, DataFrame):
        return conform_to_schema(source, TABLE_SCHEMAS[name], name)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.startswith(_CATALOG_PREFIX):
        return conform_to_schema(
            reader.table(source.removeprefix(_CATALOG_PREFIX)),
            TABLE_SCHEMAS[name],
            name,
        )
    if files.is_file(spark, source):
        # The streaming file source needs a directory or a glob, so match a single file by glob.
        source = f"{source[:-1]}[{source[-1]}]"
    schema_ddl = ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[name].items()
    )
    return reader.schema(schema_ddl).parquet(source)


def fingerprint(*dfs: DataFrame) -> str:
    """Return a digest of the rows, independent of row order, to identify a resumed run's input."""
    digests = []
    for df in dfs:
        # xxhash64 skips nulls, so include a null mask in the hash.
        null_mask = F.array(*[df[name].isNull() for name in df.columns])
        row_hash = F.xxhash64(null_mask, *df.columns).cast("decimal(28)")
        digests.append("{}:{}".format(*df.agg(F.count("*"), F.sum(row_hash)).first()))
    return " ".join(digests)


def _resolve_source(inputs: Inputs, name: str) -> DataFrame | str:
    if not isinstance(inputs, Mapping):
        return f"{os.fspath(inputs).rstrip('/')}/{name}.parquet"
    if name not in inputs:
        raise ValueError(f"this job needs the input {name}")
    return (
        inputs[name] if isinstance(inputs[name], DataFrame) else os.fspath(inputs[name])
    )


def _read(spark: SparkSession, path: str, name: str, rejects: Output) -> DataFrame:
    if path.startswith(_CATALOG_PREFIX):
        return spark.table(path.removeprefix(_CATALOG_PREFIX))
    if path.endswith(".parquet") or not (formats := detect_export_formats(spark, path)):
        return spark.read.parquet(path)
    if name in EXPORT_FORMATS:
        return read_exports(resolve_output_folder(spark, rejects), path, formats, name)
    if formats != {CSV}:
        raise ValueError(
            f"{name} can't be read as a table from the zip files in {path}"
        )
    if "line_text" in TABLE_SCHEMAS.get(name, ()):
        return with_file_ids(read_lines(spark, path))
    return read_csv(spark, path, infer_types=False)
