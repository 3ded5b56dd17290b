"""Exact deduplication with two-pass Bloom filtering, using only built-in DataFrame functions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cluster import get_default_parallelism, materialize
from blotter.llm.bloom import MAX_BITS, WORD_BITS, BloomFilter, bloom_bit_positions
from blotter.llm.corpus import lookup_table, text_or_empty

_NUM_PROBES = 2

# At 32 cells per row, a page holds at most about 16,000 markers.
_PAGE_CELLS = 2**18

# Digests are small, and more rows per task means fuller pages in the shuffle.
_ROWS_PER_TASK = 2**21


def find_exact_duplicates(
    docs: DataFrame, cells_per_row: int = 32, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group identical texts and mark the document with the largest id in each group as kept.

    The texts are scanned once to compute SHA-256 digests. The first pass over the digests builds a
    Bloom filter of duplicate candidates. In the second pass, rows that the filter rejects are
    guaranteed unique and skip the aggregation. Only the candidates are grouped, by full digest, so
    the filter size affects performance but never the result.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`.
    Null text is treated as empty. Duplicate rows are each counted and get the same `kept` value.
    A null id is kept only if its group has no other id. Long texts are hashed in full, and empty
    input produces no rows.
    """
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    digests_df = materialize(docs.select("doc_id", digest.alias("digest")))
    is_candidate = build_duplicate_filter(
        digests_df, cells_per_row, max_bits
    ).might_contain(F.col("digest"))

    unique_df = digests_df.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    candidates_df = digests_df.filter(is_candidate)
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return unique_df.unionByName(
        lookup_table(groups_df, "digest").join(candidates_df)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def build_duplicate_filter(
    digests_df: DataFrame, cells_per_row: int, max_bits: int
) -> BloomFilter:
    """Build a Bloom filter that contains every duplicate `digest`, with few false positives.

    Each row hashes to two cells of a distributed Bloom filter that scales with the table. Few
    cells are hit more than once, so those can be folded into a small, bounded bit array.
    """
    n_rows = digests_df.count()
    n_cells = _next_power_of_two(cells_per_row * n_rows)
    n_partitions = max(
        get_default_parallelism(digests_df), math.ceil(n_rows / _ROWS_PER_TASK)
    )
    cell = F.explode(bloom_bit_positions(F.col("digest"), n_cells, _NUM_PROBES)).alias(
        "cell"
    )
    repeated_df = materialize(
        find_repeated_cells(digests_df.coalesce(n_partitions).select(cell))
    )
    # All sizes are powers of two, so a cell folds onto the same bit that its digest would probe.
    target_bits = _next_power_of_two(cells_per_row * repeated_df.count())
    n_bits = min(n_cells, target_bits, _next_power_of_two(max_bits // 2))
    return BloomFilter.of_cells(repeated_df, n_bits, _NUM_PROBES)


def find_repeated_cells(hits_df: DataFrame) -> DataFrame:
    """Return each `cell` that occurs more than once. A task shuffles one record per page, not per hit.

    Each task sorts its hits and tags them with alternating parity. A cell hit once gets one marker,
    and a cell hit two or more times gets both. Markers also encode the partition id, so a cell is
    repeated if and only if the merged page has at least two markers for it.

    A task hits few of a page's cells, so pages are stored as sparse marker lists. With bitmaps,
    every task would send the whole filter and the shuffle would grow quadratically with the table.
    """
    tag = 2 * F.spark_partition_id().cast("long") + F.monotonically_increasing_id() % 2
    marker = tag * _PAGE_CELLS + F.col("cell") % _PAGE_CELLS
    return (
        hits_df.sortWithinPartitions("cell")
        .select(F.expr(f"cell div {_PAGE_CELLS}").alias("page"), marker.alias("mark"))
        .groupBy("page")
        .agg(F.collect_set("mark").alias("marks"))
        .select("page", F.explode("marks").alias("mark"))
        .groupBy("page", (F.col("mark") % _PAGE_CELLS).alias("place"))
        .count()
        .filter(F.col("count") > 1)
        .select((F.col("page") * _PAGE_CELLS + F.col("place")).alias("cell"))
    )


def _next_power_of_two(n_bits: int) -> int:
    return max(2 ** n_bits.bit_length(), WORD_BITS)
