"""Load parsed lines into typed tables and quarantine invalid lines.

Each stored row is keyed by the location of its source line, and a load appends only keys that are
not yet in the target table. Loads are therefore idempotent: they can be rerun, or resumed after a
failure at any point, without losing or duplicating rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.cluster import materialize, create_small_df
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import with_sequential_index
from blotter.sources.archives import ARCHIVE_LINE_KEY, read_archive_lines
from blotter.sources.csv_files import (
    LINE_KEY,
    LOADED_STATUSES,
    deduplicate_lines,
    parse_labelled,
    parse_unlabelled,
)
from blotter.sources.outputs import OutputFolder
from blotter.sources.schemas import LABELLED_FIELDS, UNLABELLED_FIELDS

log = logging.getLogger(__name__)

INCIDENTS_TABLE = "incidents"
QUARANTINE_TABLE = "quarantine"
UNLABELLED_TABLE = "unlabelled_incidents"
UNLABELLED_QUARANTINE_TABLE = "unlabelled_quarantine"
ARCHIVED_TABLE = "archived_incidents"
ARCHIVED_QUARANTINE_TABLE = "archived_quarantine"
UNREADABLE_ARCHIVES_TABLE = "unreadable_archives"
_ID_COUNTER = "incident_ids"
_LOAD_MANIFEST_TABLE = "loads_by_file"


class LoadBatch:
    """A batch of source files, loaded into its own partition of each append-only table.

    A manifest records each load's files before any of their rows are written. A batch is
    deduplicated only against loads that share a file with it, so new files need no table scan.
    """

    def __init__(self, out: OutputFolder, file_ids: DataFrame) -> None:
        self._out = out
        self._name = f"load={uuid.uuid4()}"
        self.files = file_ids.toDF("file_id").distinct()
        self._related = [self._name]
        if out.has_appended(_LOAD_MANIFEST_TABLE):
            manifest = out.read_appended(
                _LOAD_MANIFEST_TABLE, "file_id long, folder string"
            )
            self._related += find_load_folders(manifest, self.files)
        out.append(
            _LOAD_MANIFEST_TABLE, self.files.withColumn("folder", F.lit(self._name))
        )

    def stored(self, table: str, schema: str | StructType) -> DataFrame:
        """Read the partitions of `table` that may contain rows from this batch's files."""
        if folders := self._folders(table):
            return self._out.spark.read.schema(schema).parquet(*folders)
        return create_small_df(self._out.spark, [], schema)

    def append_new(self, df: DataFrame, table: str, key_cols: Sequence[str]) -> None:
        """Append rows whose key is not yet in `table`. `key_cols` must include the file id."""
        if self._folders(table):
            df = df.join(
                self.stored(table, df.select(*key_cols).schema),
                list(key_cols),
                "left_anti",
            )
        self._out.append(f"{table}/{self._name}", df)

    def _folders(self, table: str) -> list[str]:
        names = (f"{table}/{name}" for name in self._related)
        return [
            f"{self._out.path}/{name}" for name in names if self._out.has_appended(name)
        ]


def find_load_folders(manifest: DataFrame, df: DataFrame) -> list[str]:
    """Return the folders, one per load, that the manifest lists for any `file_id` in `df`."""
    matched_df = manifest.join(df.select("file_id").distinct(), "file_id", "left_semi")
    return sorted(
        folder for (folder,) in matched_df.select("folder").distinct().collect()
    )


def load_labelled(lines: DataFrame, out: OutputFolder) -> tuple[DataFrame, LoadBatch]:
    """Store well-formed lines as incidents, assigning each a stable surrogate id.

    Returns the deduplicated lines with their status and fields, and the batch that stored them.
    """
    parsed_df = with_sequential_index(
        parse_labelled(deduplicate_lines(lines)), "position"
    )
    batch = LoadBatch(out, parsed_df.select("file_id"))
    status = F.col("status")
    new_id = F.col("position") + _reserve_ids(out, parsed_df.count())
    incidents = parsed_df.filter(status.isin(*LOADED_STATUSES)).withColumn("id", new_id)
    batch.append_new(
        incidents.select(*LINE_KEY, "id", *LABELLED_FIELDS), INCIDENTS_TABLE, LINE_KEY
    )
    malformed_df = parsed_df.filter(status == "malformed").select(
        *LINE_KEY, "status", "line_text"
    )
    batch.append_new(malformed_df, QUARANTINE_TABLE, LINE_KEY)
    return parsed_df.drop("position"), batch


def _reserve_ids(out: OutputFolder, count: int) -> int:
    """Reserve the next `count` ids and return the previous high-water mark.

    Ids are reserved before use, so a failed load leaves a gap but never causes a collision.
    """
    counter = out.latest(_ID_COUNTER)
    last_id = counter.notes["last_id"] if counter else 0
    if count:
        with out.publishing(_ID_COUNTER, last_id=last_id + count):
            log.info("reserved the ids %d to %d", last_id + 1, last_id + count)
    return last_id


def with_id_status(
    parsed_df: DataFrame, order_by: Sequence[str], existing_df: DataFrame | None = None
) -> DataFrame:
    """Mark lines with a null id as 'no_id', and lines with a duplicate id as 'repeated_id'.

    For each id, the line recorded in `existing_df` takes precedence, then the first by `order_by`.
    """
    status = F.col("status")
    location = F.struct(*order_by)

    def select_candidates(df: DataFrame, priority: int) -> DataFrame:
        sort_key = F.struct(F.lit(priority).alias("turn"), location.alias("place"))
        return df.filter(F.col("id").isNotNull()).select("id", sort_key.alias("claim"))

    candidates = select_candidates(parsed_df.filter(status.isin(*LOADED_STATUSES)), 1)
    if existing_df is not None:
        candidates = candidates.unionByName(select_candidates(existing_df, 0))
    duplicate_ids = (
        candidates.groupBy("id")
        .agg(F.min("claim")["place"].alias("_owner"), F.count("*").alias("claims"))
        .filter(F.col("claims") > 1)
        .drop("claims")
    )
    new_status = (
        F.when(~status.isin(*LOADED_STATUSES), status)
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("_owner") != location, "repeated_id")
        .otherwise(status)
    )
    return (
        lookup_join(parsed_df, duplicate_ids, ["id"])
        .withColumn("status", new_status)
        .select(*parsed_df.columns)
    )


def load_unlabelled(lines: DataFrame, out: OutputFolder) -> DataFrame:
    """Store one incident per id and return the deduplicated lines with their status and fields."""
    existing_df = out.read_appended(
        UNLABELLED_TABLE, "id long, file_id long, line_no long"
    )
    parsed_df = with_id_status(
        materialize(parse_unlabelled(deduplicate_lines(lines))), LINE_KEY, existing_df
    )
    status = F.col("status")
    batch = LoadBatch(out, parsed_df.select("file_id"))
    incidents = parsed_df.filter(status.isin(*LOADED_STATUSES)).select(
        *LINE_KEY, *UNLABELLED_FIELDS
    )
    batch.append_new(incidents, UNLABELLED_TABLE, LINE_KEY)
    rejected_df = parsed_df.select(*LINE_KEY, status, "line_text").filter(
        ~status.isin(*LOADED_STATUSES, "skipped")
    )
    batch.append_new(rejected_df, UNLABELLED_QUARANTINE_TABLE, LINE_KEY)
    return parsed_df


def parse_archives(
    archives: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse the lines of all archives. Each corrupt archive yields an 'unreadable' status row."""
    status = F.when(F.col("problem").isNull(), F.col("status")).otherwise("unreadable")
    # Each archive is read by a single task, so rebalance to parse large ones in parallel.
    lines = read_archive_lines(archives).hint("rebalance")
    return parse(lines).withColumn("status", status)


def load_archives(archives: DataFrame, out: OutputFolder) -> DataFrame:
    """Store and return the labelled incidents read from zip archives."""
    parsed_df = materialize(parse_archives(archives, parse_labelled))
    status = F.col("status")
    key_cols = ARCHIVE_LINE_KEY
    batch = LoadBatch(out, parsed_df.select("archive_id"))
    incidents = parsed_df.filter(status.isin(*LOADED_STATUSES)).select(
        *key_cols, *LABELLED_FIELDS
    )
    batch.append_new(incidents, ARCHIVED_TABLE, key_cols)
    malformed_df = parsed_df.filter(status == "malformed").select(
        *key_cols, "status", "line_text"
    )
    batch.append_new(malformed_df, ARCHIVED_QUARANTINE_TABLE, key_cols)
    unreadable_df = parsed_df.filter(status == "unreadable").select(
        "archive_id", "problem"
    )
    batch.append_new(unreadable_df, UNREADABLE_ARCHIVES_TABLE, ["archive_id"])
    return incidents
