"""Benchmark contamination detection using Wu-Manber multi-pattern search."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.arrays import concat_ranges
from blotter.cluster import materialize
from blotter.llm.batches import apply_text_udf, utf8_text
from blotter.llm.corpus import to_keyed_rows, lookup_table
from blotter.llm.wu_manber import PatternSet

SHARD_BYTES = 8 * 2**20

_MATCH_SCHEMA = "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark n-gram.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. An n-gram
    is `ngram_size` consecutive words of a benchmark item, or the whole item if it is shorter.

    Returns all input rows and columns, and sets `n_words`, `hit_words` (sorted, zero-based word
    positions) and `item_ids` (sorted string ids of the matching items). Null texts have no words.
    Items that share an id count as one, and a null id is treated as the empty string. Duplicate
    documents get the same result, long texts are not truncated, and either table may be empty.

    The benchmark is sized and then indexed in shards of about `shard_bytes` of text. The corpus is
    scanned once per shard; the usual single-shard case does not shuffle it.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        utf8_text().alias("text"),
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.length("text") + F.octet_length("item_id") + 8)
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    keyed_df = to_keyed_rows(docs).withColumn("text", F.col("row.text"))

    def search_shard(shard_id: int) -> DataFrame:
        index = BenchmarkIndex(items.filter(shard == shard_id).collect(), ngram_size)
        index_bc = docs.sparkSession.sparkContext.broadcast(index)
        matches = apply_text_udf(
            docs.sparkSession, lambda texts: index_bc.value.search(texts), _MATCH_SCHEMA
        )
        # Use a generator so Spark doesn't run the UDF once for a filter and again for the output.
        return keyed_df.select("key", "row", F.inline(F.array(matches)))

    matches_df = search_shard(0)
    if n_shards > 1:
        matches_df = _merge_shard_hits(
            matches_df, (search_shard(i) for i in range(1, n_shards))
        )
    row = F.col("row")
    for name in ("n_words", "hit_words", "item_ids"):
        row = row.withField(name, F.col(name))
    return matches_df.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    matches_df = find_contamination(wrapped_df, benchmark, ngram_size)
    return matches_df.filter(F.size("hit_words") == 0).select("original.*")


class BenchmarkIndex:
    """A search index of benchmark n-grams, stored as patterns of space-delimited words.

    An n-gram shared by many items is matched once, and its items are looked up once per text.
    """

    def __init__(self, items: Sequence[tuple[str, bytes]], ngram_size: int) -> None:
        self.item_ids = np.array([item_id for item_id, _ in items], object)
        normalized, n_words = _normalize_texts([text for _, text in items])
        spaces = _space_positions(normalized).astype(np.int32)
        n_ngrams = np.where(n_words > 0, np.maximum(n_words - ngram_size, 0) + 1, 0)
        item_idx = np.arange(len(items), dtype=np.int32).repeat(n_ngrams)
        self.words_of = np.minimum(n_words, ngram_size).astype(np.int32)[item_idx]
        first_space = concat_ranges(_starts(n_words + 1), n_ngrams)
        starts = spaces[first_space]
        ends = spaces[first_space + self.words_of] + 1
        self.patterns = PatternSet(normalized, starts, ends - starts)
        order = np.argsort(self.patterns.originals, kind="stable")
        self._originals = self.patterns.originals[order]
        self._items = item_idx[order]

    def search(self, texts: list[bytes]) -> list[tuple[int, list[int], list[str]]]:
        """Return the word count, matched word positions and matching item ids for each text."""
        normalized, n_words = _normalize_texts(texts)
        matches = np.fromiter(
            self.patterns.occurrences(normalized), np.dtype((np.int64, 2))
        )
        positions, ngram_ids = matches[matches[:, 0].argsort()].T
        space_idx = np.searchsorted(_space_positions(normalized), positions)
        first_space = _starts(n_words + 1)
        bounds = [*np.searchsorted(space_idx, first_space), len(matches)]

        results = [(n, [], []) for n in n_words]
        for i in np.flatnonzero(np.diff(bounds)):
            span = slice(bounds[i], bounds[i + 1])
            hit_words = _covered_positions(
                space_idx[span] - first_space[i], self.words_of[ngram_ids[span]]
            )
            results[i] = (
                n_words[i],
                hit_words.tolist(),
                self._items_with(ngram_ids[span]),
            )
        return results

    def _items_with(self, ngram_ids: np.ndarray) -> list[str]:
        unique_ids = np.unique(ngram_ids).astype(self._originals.dtype)
        starts, ends = (
            self._originals.searchsorted(unique_ids, side) for side in ("left", "right")
        )
        item_idx = np.unique(self._items[concat_ranges(starts, ends - starts)])
        return sorted(set(self.item_ids[item_idx]))


def _covered_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sorted positions covered by at least one range."""
    end_counts = np.bincount(starts + lengths)
    return np.flatnonzero(
        (np.bincount(starts, minlength=len(end_counts)) - end_counts).cumsum()
    )


def _normalize_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Return one normalized line per text, with spaces around every word, and the word counts."""
    lines = [
        b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b"\n"])
        for text in texts
    ]
    return b"".join(lines), np.array([line.count(b" ") - 1 for line in lines], np.int64)


def _space_positions(text: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))


def _starts(counts: np.ndarray) -> np.ndarray:
    return counts.cumsum() - counts


def _merge_shard_hits(
    matches_df: DataFrame, shard_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Merge in the other shards' hits. Shards run sequentially, so a task holds only one index."""
    hit_dfs = [
        materialize(
            shard_df.filter(F.size("hit_words") > 0).select(
                "key", "hit_words", "item_ids"
            )
        )
        for shard_df in shard_dfs
    ]
    # After deduplication, a document has at most one row per shard.
    grouped = reduce(DataFrame.union, hit_dfs).distinct().groupBy("key")
    array_cols = ("hit_words", "item_ids")
    extra_df = grouped.agg(
        *[F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in array_cols]
    )

    def merge_arrays(name: str) -> Column:
        return F.coalesce(F.sort_array(F.array_union(name, f"more_{name}")), name)

    return (
        lookup_table(extra_df, "key")
        .join(matches_df)
        .withColumns({c: merge_arrays(c) for c in array_cols})
    )
