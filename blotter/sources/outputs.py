"""Versioned and append-only tables in a job's output folder.

This module never deletes files. Outputs that a rerun replaces are written as numbered versions:
`NAME/00001`, `NAME/00002` and so on. A version is committed once its `_COMMIT` marker is written,
and the latest committed version is the current one. Reruns therefore replace outputs atomically,
a failed run leaves the last good version in place, and readers of older versions are unaffected.
Append-only tables are plain Parquet folders.
"""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter import files
from blotter.cluster import new_scratch_dir, create_small_df

log = logging.getLogger(__name__)

# RFC 4180, preserving leading and trailing whitespace in values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_COMMIT = "_COMMIT"


@dataclass(frozen=True)
class TableVersion:
    number: int
    path: str
    notes: dict[str, Any]


@dataclass(frozen=True)
class OutputFolder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def editions(self, name: str) -> Iterator[TableVersion]:
        """Yield the committed versions of an output, newest first."""
        for number in reversed(self._numbers(name)):
            path = self._edition_path(name, number)
            if files.exists(self.spark, f"{path}/{_COMMIT}"):
                try:
                    metadata = json.loads(files.read(self.spark, f"{path}/{_COMMIT}"))
                except json.JSONDecodeError:
                    log.warning("%s was cut off while it was being committed", path)
                else:
                    yield TableVersion(number, path, metadata)

    def latest(self, name: str) -> TableVersion | None:
        return next(self.editions(name), None)

    def current(self, name: str) -> TableVersion:
        version = self.latest(name)
        if version is None:
            raise FileNotFoundError(f"no complete {name} in {self.path}")
        return version

    @contextmanager
    def publishing(self, name: str, **metadata: Any) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without error."""
        path = self._edition_path(name, max(self._numbers(name), default=0) + 1)
        yield path
        files.create(
            self.spark, f"{path}/{_COMMIT}", json.dumps(metadata, default=str).encode()
        )
        log.info("wrote %s", path)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Write a new version of a Parquet table and return a DataFrame that reads it back."""
        with self.publishing(name, schema=df.schema.jsonValue(), **metadata) as path:
            df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return (
            self.spark.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
        )

    def read(self, name: str) -> DataFrame:
        version = self.current(name)
        schema = StructType.fromJson(version.notes["schema"]).toNullable()
        return self.spark.read.schema(schema).parquet(version.path).to(schema)

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> str:
        """Write a new version as CSV with headers and extra writer `options`; return its path."""
        with self.publishing(name) as path:
            df.write.options(**CSV_OPTIONS, **options).partitionBy(*partition_by).csv(
                path
            )
        return path

    def read_csv(
        self, name: str, schema: str | StructType, header: bool = True
    ) -> DataFrame:
        """Read the current CSV version by column position. `header=False` reads headers as rows."""
        reader = self.spark.read.schema(schema).options(**CSV_OPTIONS)
        return reader.csv(self.current(name).path, header=header, multiLine=True)

    def report(self, name: str, **metrics: Any) -> None:
        """Log summary metrics and write them as a versioned JSON report."""
        log.info("%s: %s", name, metrics)
        with self.publishing(name) as path:
            text = json.dumps(metrics, indent=2, default=str)
            files.create(self.spark, f"{path}/report.json", text.encode())

    def read_report(self, name: str) -> dict[str, Any]:
        return json.loads(
            files.read(self.spark, f"{self.current(name).path}/report.json")
        )

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.path}/{name}")

    def has_appended(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{name}")

    def read_appended(self, name: str, schema: str | StructType) -> DataFrame:
        """Read an append-only table with `schema`; return an empty DataFrame if it is missing."""
        if not self.has_appended(name):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _numbers(self, name: str) -> list[int]:
        children = files.list_dir(self.spark, f"{self.path}/{name}")
        return sorted(int(child) for child in children if child.isdecimal())

    def _edition_path(self, name: str, number: int) -> str:
        return f"{self.path}/{name}/{number:05d}"


Output = OutputFolder | str | os.PathLike | None


def resolve_output_folder(spark: SparkSession, output: Output) -> OutputFolder:
    """Return a job's output folder, defaulting to a new scratch directory on shared storage."""
    if isinstance(output, OutputFolder):
        return output
    path = new_scratch_dir(spark, "output") if output is None else os.fspath(output)
    return OutputFolder(spark, path.rstrip("/"))
