"""Token alignment between two tokenizers, as needed for cross-tokenizer distillation.

Each tokenization is a sparse token-by-byte matrix. The product `A @ B.T` has an entry wherever two
tokens overlap. Token boundaries shared by both tokenizers split a text into *groups*, and the
product of the two token-by-group matrices links all tokens in a group. The texts in a batch are
concatenated, so their matrices form a single block-diagonal matrix.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.arrays import build_ragged_list_array
from blotter.cluster import new_scratch_dir
from blotter.llm.batches import configure_text_processing, iter_batch_slices
from blotter.llm.corpus import lookup_table
from blotter.llm.csr import CsrMatrix
from blotter.llm.token_bytes import ByteTokenizer, TokenizerFile
from blotter.llm.tokens import BATCH_BYTES, DEFAULT_TOKENIZER_FILE

LinkMode = Literal["overlap", "end", "group"]

DEFAULT_FILE_B = "piece_bpe_32k.model"

ALIGNMENT_SCHEMA = (
    "doc_id long, ids_a array<int>, ids_b array<int>, cuts array<int>, groups string, "
    "link_a array<int>, link_b array<int>, pairs array<struct<id_a: int, id_b: int, n: int>>"
)

_PAIR_COLUMNS = ["id_a", "id_b"]

# The matrices need on the order of 100 bytes per byte of text, so align in chunks of about this size.
_CHUNK_BYTES = 2**17


def align_tokens(
    docs: DataFrame,
    link: LinkMode = "overlap",
    file_a: str | os.PathLike | None = None,
    file_b: str | os.PathLike | None = None,
) -> DataFrame:
    """Encode each text, prefixed with a space, with two tokenizers and align the tokens.

    `link` selects when two tokens are linked: their bytes `overlap`, they have the same `end`
    offset, or they share a `group`. See `TokenizerFile` for the file arguments. No shuffle is
    needed, and each input row produces:

    - `doc_id` and the token ids `ids_a` and `ids_b`. Special token strings are treated as plain text.
    - `cuts`, the end byte offset of each group, and `groups`, formatted as `a1,a2|b1;a3|b2,b3`.
    - `link_a` and `link_b`, the zero-based positions of the two tokens in each link.
    - `pairs`, each linked pair of ids with its link count `n`.

    The token and alignment columns are empty if the text is null, empty or invalid UTF-8, or if it
    doesn't round-trip through both tokenizers. Long texts are not split, so memory usage grows with
    text length. Duplicate rows produce identical output, and empty input produces no rows.
    """
    if link not in get_args(LinkMode):
        raise ValueError(
            f"tokens can be linked by {', '.join(get_args(LinkMode))}, but not by {link}"
        )
    spark = docs.sparkSession
    configure_text_processing(spark)
    files = TokenizerFile.read(file_a, DEFAULT_TOKENIZER_FILE), TokenizerFile.read(
        file_b, DEFAULT_FILE_B
    )
    is_valid = F.is_valid_utf8("text") & (F.col("text") != "")
    prefixed_text = (
        F.when(is_valid, F.concat(F.lit(" "), "text")).otherwise("").cast("binary")
    )
    texts = docs.select(F.col("doc_id").cast("long"), prefixed_text.alias("text"))
    return texts.mapInArrow(
        partial(_align_partition, spark.sparkContext.broadcast(files), link),
        ALIGNMENT_SCHEMA,
    )


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Return the vocabulary mapping: each linked (`id_a`, `id_b`) pair with its link `count`.

    `is_best` flags the pairs with the highest count for each `id_b`, including ties.
    """
    counts = (
        aligned.select(F.inline("pairs"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("n").alias("count"))
    )
    # Each id_b has at most one row per id_a, so window partitions are bounded by the vocabulary size.
    max_count = F.max("count").over(Window.partitionBy("id_b"))
    return counts.withColumn("is_best", F.col("count") == max_count)


def with_corpus_support(aligned: DataFrame) -> DataFrame:
    """Replace `pairs` with corpus-level support metrics based on `count_token_pairs`.

    `count_sum` is the sum of the corpus counts of a row's links, and `n_best` is the number of its
    links that are a best pair. Both are 0 for rows without links. Duplicate rows are all counted.
    The input is first written to the shared scratch directory to avoid encoding any text twice.
    """
    spark = aligned.sparkSession
    row_struct = F.struct("*").dropFields("pairs").alias("row")
    numbered = aligned.select(
        F.monotonically_increasing_id().alias("row_no"), row_struct, "pairs"
    )
    scratch_dir = new_scratch_dir(spark, "alignment")
    numbered.write.parquet(scratch_dir)
    staged = spark.read.schema(numbered.schema).parquet(scratch_dir)
    metrics = {"n_best": F.col("is_best").cast("long"), "count_sum": F.col("count")}
    support = (
        lookup_table(count_token_pairs(staged), *_PAIR_COLUMNS)
        .join(staged.select("row_no", F.inline("pairs")), "inner")
        .groupBy("row_no")
        .agg(*[F.sum(F.col("n") * term).alias(name) for name, term in metrics.items()])
    )
    row = F.col("row")
    for name in metrics:
        row = row.withField(name, F.coalesce(name, F.lit(0)))
    return (
        staged.join(support, "row_no", "left").select(row.alias("row")).select("row.*")
    )


@dataclass(frozen=True)
class _TokenBatch:
    """Tokens of concatenated texts, with the id, end byte offset and text index of each token."""

    ids: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first_of_text: np.ndarray

    @classmethod
    def of(cls, encoded: Sequence[np.ndarray], tokenizer: ByteTokenizer) -> _TokenBatch:
        ids = np.concatenate(encoded).astype(np.int32)
        counts = np.array(list(map(len, encoded)))
        ends = np.cumsum(pc.binary_length(tokenizer.token_bytes.take(ids)))
        return cls(
            ids, ends, np.arange(len(counts)).repeat(counts), counts.cumsum() - counts
        )

    def by_byte(self, n_bytes: int) -> CsrMatrix:
        return CsrMatrix.incidence(np.append(0, self.ends), np.arange(n_bytes), n_bytes)

    def by_group(self, last_tokens: np.ndarray) -> CsrMatrix:
        group_ids = np.arange(len(last_tokens)).repeat(np.diff(last_tokens, prepend=-1))
        return CsrMatrix.incidence(
            np.arange(len(group_ids) + 1), group_ids, len(last_tokens)
        )

    def per_text(self, indices: np.ndarray | slice, values: np.ndarray) -> pa.Array:
        return build_ragged_list_array(
            self.text[indices], values.astype(np.int32), len(self.first_of_text)
        )

    def places(self, indices: np.ndarray) -> pa.Array:
        return self.per_text(indices, indices - self.first_of_text[self.text[indices]])


class Aligner:
    """Aligns the tokens of the texts in one Spark task."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer, link: LinkMode) -> None:
        self._tokenizers, self._link = (a, b), link
        self._n_ids = max(len(a.token_bytes), len(b.token_bytes))
        id_strings = (
            f"{token_id}{delimiter}"
            for delimiter in (",", "|", ";", "")
            for token_id in range(self._n_ids)
        )
        self._written = pa.array(id_strings, pa.string())

    def align(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Encode the whole batch at once to benefit from repeated words, then align it in chunks."""
        encoded = zip(
            batch["text"],
            *[tokenizer.encode(batch["text"]) for tokenizer in self._tokenizers],
        )
        verified = itertools.starmap(self._verified, encoded)
        for rows in iter_batch_slices(batch["text"], _CHUNK_BYTES):
            encodings = zip(*itertools.islice(verified, rows.stop - rows.start))
            columns = self._aligned(*map(_TokenBatch.of, encodings, self._tokenizers))
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], **columns})

    def _verified(
        self, text: pa.Scalar, *encodings: np.ndarray
    ) -> Sequence[np.ndarray]:
        for ids, tokenizer in zip(encodings, self._tokenizers):
            decoded = tokenizer.token_bytes.take(ids)
            if decoded.buffers()[2][: decoded.total_values_length] != text.as_buffer():
                return ids[:0], ids[:0]
        return encodings

    def _aligned(self, a: _TokenBatch, b: _TokenBatch) -> dict[str, pa.Array]:
        n_bytes = a.ends.max(initial=0)
        overlaps = a.by_byte(n_bytes) @ b.by_byte(n_bytes).transposed()
        has_same_end = a.ends[overlaps.rows] == b.ends[overlaps.columns]
        last_a = overlaps.rows[has_same_end]
        last_b = overlaps.columns[has_same_end]
        groups_a = a.by_group(last_a)
        groups_b = b.by_group(last_b)
        if self._link == "end":
            link_a, link_b = last_a, last_b
        else:
            links = (
                overlaps
                if self._link == "overlap"
                else groups_a @ groups_b.transposed()
            )
            link_a, link_b = links.rows, links.columns

        text_starts = np.append(0, a.ends)[a.first_of_text]
        sort_order = np.argsort(
            np.append(groups_a.columns, groups_b.columns), kind="stable"
        )
        return {
            "ids_a": a.per_text(slice(None), a.ids),
            "ids_b": b.per_text(slice(None), b.ids),
            "cuts": a.per_text(last_a, a.ends[last_a] - text_starts[a.text[last_a]]),
            "groups": self._groups(a, b, last_a, last_b, sort_order),
            "link_a": a.places(link_a),
            "link_b": b.places(link_b),
            "pairs": self._pairs(a, b, link_a, link_b),
        }

    def _groups(
        self,
        a: _TokenBatch,
        b: _TokenBatch,
        last_a: np.ndarray,
        last_b: np.ndarray,
        sort_order: np.ndarray,
    ) -> pa.Array:
        """Format each token id with its trailing delimiter and concatenate the results per text."""
        delimiters_a = np.zeros_like(a.ids)
        delimiters_b = np.zeros_like(b.ids)
        delimiters_a[last_a], delimiters_b[last_b] = 1, 2
        delimiters_b[np.diff(b.text, append=-1) != 0] = 3
        indices = np.append(delimiters_a, delimiters_b) * self._n_ids + np.append(
            a.ids, b.ids
        )
        offsets = np.append(a.first_of_text + b.first_of_text, len(indices)).astype(
            np.int32
        )
        id_strings = pa.ListArray.from_arrays(
            offsets, self._written.take(indices[sort_order])
        )
        return pc.binary_join(id_strings, "")

    def _pairs(
        self, a: _TokenBatch, b: _TokenBatch, link_a: np.ndarray, link_b: np.ndarray
    ) -> pa.Array:
        shape = len(a.first_of_text), self._n_ids, self._n_ids
        link_keys = np.ravel_multi_index(
            (a.text[link_a], a.ids[link_a], b.ids[link_b]), shape
        )
        unique_keys, counts = np.unique(link_keys, return_counts=True)
        text_indices, *ids = np.unravel_index(unique_keys, shape)
        fields = [values.astype(np.int32) for values in (*ids, counts)]
        return build_ragged_list_array(
            text_indices,
            pa.StructArray.from_arrays(fields, [*_PAIR_COLUMNS, "n"]),
            shape[0],
        )


def _align_partition(
    files: Broadcast, link: LinkMode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(*[file.load() for file in files.value], link)
    for batch in batches:
        for rows in iter_batch_slices(batch["text"], BATCH_BYTES):
            yield from aligner.align(batch[rows])
