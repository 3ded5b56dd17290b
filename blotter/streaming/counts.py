"""Incrementally maintained incident counts, updated from a stream or from successive batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import create_small_df
from blotter.operators.counts import count_by, top_categories, roll_up_counts
from blotter.operators.selection import filter_not_null
from blotter.sources.csv_files import LINE_KEY, parse_labelled
from blotter.sources.inputs import Inputs, load, load_stream
from blotter.sources.loading import find_load_folders
from blotter.sources.outputs import Output, OutputFolder, resolve_output_folder
from blotter.streaming.running import run_stream, upsert

PERIOD_COUNTS_TABLE = "period_counts"
YEARLY_COUNTS_TABLE = "yearly_counts"

_PERIOD_KEY = ["year", "month", "district", "category"]
_COUNTED_LINES_SCHEMA = "file_id long, line_no long, year int, category string"
_YEARLY_COUNTS_SCHEMA = "year int, category string, n long"


def stream_period_counts(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly counts per district and category from the incident stream.

    There is no watermark, because an incident filed years late must still count towards its own
    month; the state is only one count per key. Micro-batches upsert totals rather than increments,
    so replays are idempotent.
    """
    out = resolve_output_folder(spark, output)
    incidents = load_stream(spark, inputs, "incidents", files_per_batch)
    valid_incidents = filter_not_null(incidents, "ts", "district", "category")
    with_period = valid_incidents.withColumns(
        {"year": F.year("ts"), "month": F.month("ts")}
    )
    counts = count_by(with_period, *_PERIOD_KEY)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert(
            OutputFolder(batch_df.sparkSession, out.path),
            PERIOD_COUNTS_TABLE,
            batch_df,
            _PERIOD_KEY,
        )

    run_stream(
        counts.writeStream.outputMode("update").foreachBatch(upsert_batch),
        out,
        PERIOD_COUNTS_TABLE,
        every,
    )
    if out.latest(PERIOD_COUNTS_TABLE) is None:
        return create_small_df(spark, [], counts.schema)
    return out.read(PERIOD_COUNTS_TABLE)


def yearly_counts_refresh(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Merge CSV exports into the stored yearly category counts, one export year at a time.

    Only batches with uncounted lines are merged, so an interrupted run resumes where it stopped.
    """
    out = resolve_output_folder(spark, output)
    lines = select_countable_lines(load(spark, inputs, "incident_lines"))
    pending = _filter_uncounted_lines(out, lines).withColumn(
        "delivery", F.year("exported_at")
    )
    staged = resolve_output_folder(spark, None).write(
        "pending_lines", pending, ["delivery"]
    )
    for (year,) in sorted(staged.select("delivery").distinct().collect()):
        merge_batch_counts(out, staged.filter(F.col("delivery") == year))
    counts = read_yearly_counts(out)
    top_ten = F.broadcast(top_categories(counts, 10).drop("n"))
    in_top_ten = F.col("category_rank").isNotNull().alias("in_top_ten")
    return counts.join(top_ten, "category", "left").select(*counts.columns, in_top_ten)


def select_countable_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines, keep those with a valid timestamp and a category, and derive the year."""
    parsed = filter_not_null(parse_labelled(lines), "ts", "category")
    return parsed.select(
        *LINE_KEY, F.year("ts").alias("year"), "category", "exported_at"
    )


def merge_batch_counts(out: OutputFolder, batch_df: DataFrame) -> None:
    """Merge a batch from `select_countable_lines` into the counts, skipping lines already counted.

    The updated counts and the newly counted lines are committed atomically as one table version,
    so a failure can never cause a line to be counted twice.
    """
    new_lines = _filter_uncounted_lines(
        out, batch_df.select(*LINE_KEY, "year", "category").distinct()
    )
    existing_counts = read_yearly_counts(out)
    with out.publishing(YEARLY_COUNTS_TABLE) as path:
        new_lines.write.parquet(f"{path}/lines")
        written_lines = out.spark.read.schema(_COUNTED_LINES_SCHEMA).parquet(
            f"{path}/lines"
        )
        written_lines.select("file_id").distinct().write.parquet(f"{path}/files")
        merged = existing_counts.unionByName(
            written_lines.select("year", "category", F.lit(1).alias("n"))
        )
        roll_up_counts(merged, "year", "category").write.parquet(f"{path}/counts")


def read_yearly_counts(out: OutputFolder) -> DataFrame:
    version = out.latest(YEARLY_COUNTS_TABLE)
    if version is None:
        return create_small_df(out.spark, [], _YEARLY_COUNTS_SCHEMA)
    return out.spark.read.schema(_YEARLY_COUNTS_SCHEMA).parquet(
        f"{version.path}/counts"
    )


def _filter_uncounted_lines(out: OutputFolder, lines: DataFrame) -> DataFrame:
    """Drop lines already counted, scanning only the table versions that cover the same files."""
    manifest_paths = [
        f"{version.path}/files" for version in out.editions(YEARLY_COUNTS_TABLE)
    ]
    if not manifest_paths:
        return lines
    version = F.regexp_extract("_metadata.file_path", r"(\d+)/files/[^/]*$", 1)
    manifest = out.spark.read.schema("file_id long").parquet(*manifest_paths)
    version_ids = find_load_folders(manifest.withColumn("folder", version), lines)
    if not version_ids:
        return lines
    counted_paths = [
        f"{out.path}/{YEARLY_COUNTS_TABLE}/{version_id}/lines"
        for version_id in version_ids
    ]
    return lines.join(
        out.spark.read.schema(_COUNTED_LINES_SCHEMA).parquet(*counted_paths),
        LINE_KEY,
        "left_anti",
    )
