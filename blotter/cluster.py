"""Cluster utilities used by all jobs: shared storage, reliable checkpoints and size checks."""

from __future__ import annotations

import gc
import io
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter import files

T = TypeVar("T")

type Store = Callable[[DataFrame], DataFrame]

_setup_lock = threading.RLock()
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


class TooLargeError(ValueError):
    """Raised when a table that must fit on one machine, such as model parameters, is too large."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="blotter-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize` for wide tables needed only inside the `with` block.

    The tables are stored as compressed Parquet, so later reads benefit from column pruning.
    """
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:

        def store(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield store


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising `TooLargeError` if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from in-memory rows, using Arrow so that Spark knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(schema)
    arrow_schema = to_arrow_schema(schema)
    arrays = [
        pa.array(column, field.type) for column, field in zip(columns, arrow_schema)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), schema)


def get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before expensive per-row work.

    A large input already has enough partitions and is returned unchanged, avoiding a shuffle.
    """
    if df.rdd.getNumPartitions() > get_default_parallelism(df):
        return df
    return df.repartition(get_default_parallelism(df))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent steps in a thread pool to keep the cluster busy between short Spark jobs."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per SparkContext."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_library:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = f"{new_scratch_dir(spark, 'blotter')}.zip"
        files.create(spark, path, zip_buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _contexts_with_library.add(sc)


@cache
def settle_worker() -> None:
    """Exclude a Python worker's imports so far from garbage collection. Call this inside a task.

    A reused worker runs the GC after every task, and traversing the NumPy, Arrow and pandas modules
    takes longer than a short task itself. Objects allocated later are collected as usual.
    """
    gc.collect()
    gc.freeze()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
