"""Table schemas for a text corpus, and helpers for joining operator results back to its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bloom import MAX_BITS, BloomFilter
from blotter.operators.joins import LookupTable
from blotter.sources.inputs import Inputs, has_input, load

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "string", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

# Inputs that queries use only when provided.
OPTIONAL_TABLES = {
    "blocklist": {"host": "string"},
    "labelled_tokens": {"token": "string", "is_random": "boolean"},
}

# Executors that hold batches of long texts have less memory available for broadcasts.
BROADCAST_BYTES = 16 * 2**20

# With more keys, even the largest Bloom filter would have a false positive rate above 1/6.
_MAX_BLOOM_FILTER_KEYS = MAX_BITS // 4


def load_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    return load(spark, inputs, name, TABLES[name])


def union_optional_input(df: DataFrame, inputs: Inputs, name: str) -> DataFrame:
    """Union `df` with the named optional input, if it was provided."""
    if not has_input(df.sparkSession, inputs, name):
        return df
    return df.unionByName(load(df.sparkSession, inputs, name, OPTIONAL_TABLES[name]))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Return a join key that tolerates null or reused ids. Only duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in `row` to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def lookup_table(df: DataFrame, *keys: str) -> LookupTable:
    return LookupTable(df, keys, BROADCAST_BYTES)


def intermediate_lookup_table(df: DataFrame, *keys: str) -> LookupTable:
    """Return a `lookup_table` with a lower broadcast threshold, for operators that create dozens.

    A broadcast is built on the driver as a hash table several times the size of its rows, and
    stays in memory until it is garbage collected.
    """
    return LookupTable(df, keys, BROADCAST_BYTES // 16)


class DocumentDecisions(LookupTable):
    """Decisions for a subset of documents, to be joined back to the full rows on `key`.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only
    rows that pass the filter are shuffled; the rest bypass the join.
    """

    def __init__(self, table: DataFrame) -> None:
        super().__init__(table, ["key"], BROADCAST_BYTES)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        if self._is_small or (n_keys := self.table.count()) > _MAX_BLOOM_FILTER_KEYS:
            return super().join(rows, how)
        # Probe on the id only, so the pre-filter doesn't have to hash the text.
        doc_id = F.col("key.doc_id")
        bloom_filter = BloomFilter.of_keys(self.table.select(doc_id), n_keys, 0.01)
        may_match = bloom_filter.might_contain(doc_id)
        joined_df = super().join(rows.filter(may_match), how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(rows.filter(~may_match), allowMissingColumns=True)


def fold(n_folds: int) -> Column:
    """Assign each document to a fold: the CRC-32 of its id as a decimal string, mod `n_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def is_sampled(share: Column | float) -> Column:
    """Return a predicate that deterministically samples about the fraction `share` of documents."""
    return F.pmod(F.xxhash64("doc_id", "text"), 2**53) / 2**53 < share
