"""Streaming ingestion of labelled CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.csv_files import LINE_KEY
from blotter.sources.inputs import Inputs, load_stream
from blotter.sources.loading import (
    INCIDENTS_TABLE,
    QUARANTINE_TABLE,
    LoadBatch,
    load_labelled,
)
from blotter.sources.outputs import Output, OutputFolder, resolve_output_folder
from blotter.streaming.running import run_stream

SKIPPED_LINES_TABLE = "skipped_lines"
LOAD_REPORT_TABLE = "load_report"

_REPORT_METRICS_SCHEMA = (
    "n_loaded long, n_malformed long, n_skipped long, n_undated long, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz"
)


def stream_csv_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest streaming CSV lines exactly once and return a per-file load report.

    A line may be redelivered years later, beyond any watermark. To avoid unbounded stream state,
    each micro-batch is deduplicated against the rows already stored for the same files. This also
    makes replaying a batch after a failure idempotent.
    """
    out = resolve_output_folder(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_out = OutputFolder(batch_df.sparkSession, out.path)
        parsed, batch = load_labelled(batch_df, batch_out)
        skipped = parsed.filter(F.col("status") == "skipped").select(*LINE_KEY)
        batch.append_new(skipped, SKIPPED_LINES_TABLE, LINE_KEY)
        batch_out.append(
            LOAD_REPORT_TABLE,
            _build_load_report(batch).withColumn("batch_no", F.lit(batch_id)),
        )

    lines = load_stream(spark, inputs, "incident_lines", files_per_batch)
    run_stream(lines.writeStream.foreachBatch(process_batch), out, "ingest", every)
    return load_report(out)


def load_report(out: OutputFolder) -> DataFrame:
    """Return each file's cumulative line counts by outcome and its incident timestamp range.

    A batch appends report rows only for its own files, so the latest row per file is used.
    """
    reports = out.read_appended(
        LOAD_REPORT_TABLE, f"file_id long, batch_no int, {_REPORT_METRICS_SCHEMA}"
    )
    latest = F.max_by(F.struct(*reports.columns[2:]), "batch_no").alias("latest")
    return reports.groupBy("file_id").agg(latest).select("file_id", "latest.*")


def _build_load_report(batch: LoadBatch) -> DataFrame:
    outcome_tables = {
        "loaded": INCIDENTS_TABLE,
        "malformed": QUARANTINE_TABLE,
        "skipped": SKIPPED_LINES_TABLE,
    }
    loaded, malformed, skipped = (
        batch.stored(table, "file_id long, ts timestamp_ntz").withColumn(
            "outcome", F.lit(outcome)
        )
        for outcome, table in outcome_tables.items()
    )
    counts = {
        outcome: F.count_if(F.col("outcome") == outcome) for outcome in outcome_tables
    }
    return (
        loaded.unionByName(malformed)
        .unionByName(skipped)
        .groupBy("file_id")
        .agg(
            *[count.alias(f"n_{outcome}") for outcome, count in counts.items()],
            (counts["loaded"] - F.count("ts")).alias("n_undated"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .join(batch.files, "file_id", "left_semi")
    )
