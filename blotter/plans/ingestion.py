"""Jobs that ingest CSV exports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.selection import union_incident_sources
from blotter.sources.csv_files import LINE_KEY, infer_schemas
from blotter.sources.inputs import Inputs, find_archives, load
from blotter.sources.loading import load_archives, load_labelled, load_unlabelled
from blotter.sources.outputs import Output, resolve_output_folder
from blotter.sources.schemas import LABELLED_FIELDS, UNLABELLED_FIELDS


def ingest_labelled_csv(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Load labelled CSV exports into a typed table and quarantine malformed lines.

    Returns every data line with its status. Reruns are idempotent: they add no rows and preserve
    all ids.
    """
    parsed, _ = load_labelled(
        load(spark, inputs, "incident_lines"), resolve_output_folder(spark, output)
    )
    return parsed.filter(F.col("status") != "skipped").select(
        *LINE_KEY, "status", *LABELLED_FIELDS
    )


def ingest_unlabelled_csv(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Load the CSV exports of incidents to be scored into a table with one row per id.

    Returns every data line with its status. Lines that are malformed or have a missing or
    duplicate id are quarantined.
    """
    parsed = load_unlabelled(
        load(spark, inputs, "unlabelled_lines"), resolve_output_folder(spark, output)
    )
    data_lines = parsed.filter(F.col("status") != "skipped")
    return data_lines.select(*LINE_KEY, "status", *UNLABELLED_FIELDS)


def ingest_zipped_csv(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Load labelled incidents directly from zip archives and quarantine corrupt archives."""
    archives = find_archives(spark, inputs, "incident_archives")
    return load_archives(archives, resolve_output_folder(spark, output))


def csv_schema_inference(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Infer each export's column names and types to detect schema drift."""
    lines = union_incident_sources(
        load(spark, inputs, "incident_lines"), load(spark, inputs, "unlabelled_lines")
    )
    return infer_schemas(lines, ["source", "file_id"])
