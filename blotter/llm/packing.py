"""Pack tokenised documents into training sequences with sum-of-squares online bin packing.

The algorithm (Csirik et al. 2006) considers only the number of open windows (bins) at each fill
level, and places each incoming piece to minimise the sum of the squared counts. This keeps a few
windows open at every level, so most pieces quickly find an exact fit.
"""

from __future__ import annotations

import itertools
import math
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.batches import (
    configure_text_processing,
    to_record_batch,
    iter_batch_slices,
)
from blotter.llm.corpus import text_or_empty
from blotter.llm.tokens import BATCH_BYTES, ID_TYPE, TextEncoder, read_tokenizer

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)

# Each task ends with one partially filled sequence, so coalesce partitions below both thresholds.
_BYTES_PER_TASK = 4 * 2**20
_DOCUMENTS_PER_TASK = 2000

_SEQUENCES_PER_TASK = 2**32

_PIECES_PER_BATCH = 256


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    Each sequence holds at most `capacity` token ids, and `end_id` is appended to every document.

    All open windows are flushed at the end of a task, or when their number reaches `max_open`.
    Before a flush, the emptiest windows are split to fill the others, as needed to keep the padding
    fraction below `max_padding`. With `max_padding=1`, only documents over `capacity` are split.
    """

    capacity: int = 2048
    end_id: int = 1
    max_padding: float = 0.002
    max_open: int = 4096


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, start: int, end: int) -> Piece:
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return self._replace(
            start=self.start + start, length=len(ids) // ID_TYPE.itemsize, ids=ids
        )


type Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    tokenizer_file: str | os.PathLike | None = None,
) -> DataFrame:
    """Tokenise each document and assign every token to exactly one sequence.

    Returns one row per document piece: `doc_id`, `start` (token offset within the document),
    `length`, `ids` (little-endian uint32), `doc_tokens`, `sequence_id` and `offset`.

    Each task streams its own partition through the tokenizer and packer, so there is no shuffle and
    only open windows are held in memory. Rows are sorted within each partition, so task retries
    produce the same sequences. Null text is treated as empty and yields only the end id. Duplicate
    rows are each packed, and null ids are preserved. Empty input returns no rows.
    """
    spark = docs.sparkSession
    configure_text_processing(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    sorted_texts = _coalesce_partitions(texts).sortWithinPartitions(
        F.xxhash64("doc_id"), "text"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))
    return sorted_texts.mapInArrow(
        partial(_pack_partition, tokenizer_broadcast, settings, arrow_schema),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one training row per `sequence_id`, with `ids`, unpadded `length` and `boundaries`.

    Sequences are padded to `capacity` unless their length is a power of two, since those can be
    batched with others of the same length. `boundaries` holds the start offset of each piece.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        capacity - F.col("length")
    )
    pad_hex = F.lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    unpadded_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    ids = F.concat(unpadded_ids, F.unhex(F.repeat(pad_hex, pad_length.cast("int"))))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "length",
        F.col("pieces.offset").alias("boundaries"),
    )


class SumOfSquaresPacker:
    """Online bin packer for one document stream. `add` and `close` yield completed windows."""

    def __init__(self, settings: PackingSettings) -> None:
        self.settings = settings
        self.counts = np.zeros(settings.capacity + 1, np.int64)
        self._at_level: dict[int, list[Window]] = defaultdict(list)
        self._open = self._tokens = self._padding = 0

    def add(self, document: Piece) -> Iterator[Window]:
        capacity = self.settings.capacity
        self._tokens += document.length
        for start in range(0, document.length, capacity):
            yield from self._place(document.part(start, start + capacity))
        if self._open >= self.settings.max_open:
            yield from self.close()

    def best_level(self, size: int, may_open: bool = True) -> int:
        """Return the fill level of the best window for a piece, or 0 to open a new window.

        Moving a window from a level with a windows to one with b changes the sum of squares by
        (2b + 1) - (2a - 1). Empty and full windows are not counted. Ties go to the fullest window.
        """
        source_counts = self.counts[: len(self.counts) - size]
        target_counts = self.counts[size:]
        delta = np.where(
            source_counts > 0, 2 * (target_counts - source_counts + 1), math.inf
        )
        delta[0] = 2 * target_counts[0] + 1 if may_open else math.inf
        delta[-1] -= 1
        return len(delta) - 1 - int(delta[::-1].argmin())

    def close(self) -> Iterator[Window]:
        """Flush all open windows, first redistributing the emptiest while padding exceeds the limit.

        Redistributed pieces are split to fit the largest free space in the remaining windows, then
        placed by the sum-of-squares rule.
        """
        capacity = self.settings.capacity
        max_padding = self.settings.max_padding
        free_space = int(self.counts @ np.arange(capacity, -1, -1))
        while (
            free_space >= capacity
            and (self._padding + free_space) * (1 - max_padding)
            > max_padding * self._tokens
        ):
            free_space -= capacity
            for piece in self._take(self._lowest_level()):
                while piece.length:
                    chunk = piece.part(0, capacity - self._lowest_level())
                    yield from self._place(chunk, may_open=False)
                    piece = piece.part(chunk.length, piece.length)
        self._padding += free_space
        while self._open:
            yield self._take(self._lowest_level())

    def _lowest_level(self) -> int:
        return int(np.flatnonzero(self.counts)[0])

    def _take(self, level: int) -> Window:
        self._count(level, -1)
        return self._at_level[level].pop()

    def _place(self, piece: Piece, may_open: bool = True) -> Iterator[Window]:
        level = self.best_level(piece.length, may_open)
        window = self._take(level) if level else []
        window.append(piece)
        level += piece.length
        if level == self.settings.capacity:
            yield window
        else:
            self._at_level[level].append(window)
            self._count(level, 1)

    def _count(self, level: int, delta: int) -> None:
        self.counts[level] += delta
        self._open += delta


def _coalesce_partitions(texts: DataFrame) -> DataFrame:
    """Coalesce small partitions, conservatively assuming each is as large as the largest."""
    n_partitions = max(texts.rdd.getNumPartitions(), 1)
    if texts.count() >= n_partitions * _DOCUMENTS_PER_TASK:
        return texts
    sizes = texts.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    partitions_per_task = _BYTES_PER_TASK // (sizes.agg(F.max("size")).first()[0] or 1)
    return texts.coalesce(math.ceil(n_partitions / max(partitions_per_task, 1)))


def _pack_partition(
    definition: Broadcast,
    settings: PackingSettings,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Each task has one core and Spark handles parallelism, so default to a single tokenizer thread.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = TextEncoder(definition.value)
    packer = SumOfSquaresPacker(settings)
    end_token = np.array(settings.end_id, ID_TYPE).tobytes()

    def iter_windows() -> Iterator[Window]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], BATCH_BYTES):
                doc_ids, texts = batch[batch_slice].columns
                for doc_id, ids in zip(doc_ids.to_pylist(), encoder.encode(texts)):
                    length = len(ids) // ID_TYPE.itemsize + 1
                    yield from packer.add(
                        Piece(doc_id, 0, length, ids + end_token, length)
                    )
        yield from packer.close()

    def iter_rows() -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for sequence_id, window in enumerate(iter_windows(), first_id):
            offsets = itertools.accumulate(
                (piece.length for piece in window), initial=0
            )
            yield from (
                (*piece, sequence_id, offset) for piece, offset in zip(window, offsets)
            )

    return (
        to_record_batch(rows, layout)
        for rows in itertools.batched(iter_rows(), _PIECES_PER_BATCH)
    )
