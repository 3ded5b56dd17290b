"""Helpers for running streaming queries that write and checkpoint to an output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from blotter.cluster import materialize
from blotter.sources.outputs import OutputFolder


def run_stream(
    writer: DataStreamWriter, out: OutputFolder, name: str, trigger_interval: str | None
) -> None:
    """Process the available data and stop, or keep running given an interval such as "1 minute"."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.option(
        "checkpointLocation", f"{out.path}/_progress/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert(
    out: OutputFolder, table: str, updates: DataFrame, key_cols: Sequence[str]
) -> None:
    """Upsert `updates` into a summary table on `key_cols` and publish it as a new version."""
    if out.latest(table) is not None:
        updates = materialize(updates)
        updates = updates.unionByName(
            out.read(table).join(updates, list(key_cols), "left_anti")
        )
    out.write(table, updates)
