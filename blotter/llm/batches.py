"""Helpers for applying Python functions to a text column in size-bounded batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from blotter.cluster import ship_library
from blotter.llm.corpus import text_or_empty

# Intermediate arrays need tens of bytes per byte of text, so tasks use batches of about this size.
BATCH_BYTES = 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 12 * 2**20


def configure_text_processing(spark: SparkSession) -> None:
    """Ship the library to executors and lower the Arrow batch size unless it is already set.

    Each batch is copied several times on its way to Python, and Spark's default suits narrow rows.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def utf8_text() -> Column:
    """Return the `text` column as binary, treating null as empty."""
    return text_or_empty().cast("binary")


def apply_text_udf(
    spark: SparkSession, batch_fn: Callable[[list[bytes]], Sequence], return_type: str
) -> Column:
    """Apply `batch_fn` to `text` as an Arrow UDF. It must return one `return_type` value per text."""
    configure_text_processing(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def analyse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_batch_slices(texts):
                yield pa.array(batch_fn(texts[rows].to_pylist()), arrow_type)

    return analyse_texts(utf8_text())


def iter_batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes`, not counting the first row. Texts are never split."""
    batch_ids = np.cumsum(pc.binary_length(texts), dtype=np.int64) // max_bytes
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(texts)]))


def to_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [pa.array(column, field.type) for column, field in zip(columns, schema)]
    return pa.record_batch(arrays, schema=schema)


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8, replacing invalid sequences because Spark doesn't validate string encoding."""
    return text.decode("utf-8", "replace")
