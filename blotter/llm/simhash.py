"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming ball search."""

from __future__ import annotations

import itertools
import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.cluster import materialize
from blotter.llm.batches import apply_text_udf
from blotter.llm.components import connected_components
from blotter.llm.corpus import (
    DocumentDecisions,
    document_key,
    to_keyed_rows,
    lookup_table,
)

FINGERPRINT_BITS = 64
SEED = 42

# Limits the fan-out: a Hamming ball has 2,081 members at radius 2, but 43,745 at radius 3.
MAX_DISTANCE = 4

_SHINGLES_PER_CHUNK = 2**16 - 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, `fingerprint` (64 bits as a long) and `component_id`,
    the smallest id in the component. Null and blank texts get fingerprint zero, which is linked
    like any other. Duplicate rows share a component. `component_id` is null only if all ids in the
    component are null. Long texts are not truncated or sampled. Empty input returns no rows.
    """
    grouped = _group_by_fingerprint(docs, shingle_words, max_distance)
    component_key = F.coalesce("first_key", "key")
    return grouped.select(
        "key.doc_id", "fingerprint", component_key["doc_id"].alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `find_near_duplicates`.

    The row with the smallest id is kept. Ties, such as duplicate rows, are broken by a hash.
    """
    members = _group_by_fingerprint(docs, shingle_words, max_distance).filter(
        F.col("first_key").isNotNull()
    )
    key_counts = members.groupBy(
        "key", (F.col("key") == F.col("first_key")).alias("stays")
    ).count()
    affected_keys = DocumentDecisions(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    tied_keys = DocumentDecisions(affected_keys.table.filter("stays"))

    keyed_rows = to_keyed_rows(docs)
    deduplicated = affected_keys.join(keyed_rows, "left_anti")
    if tied_keys.size:
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduplicated = deduplicated.union(
            tied_keys.join(keyed_rows, "left_semi").groupBy("key").agg(min_hash_row)
        )
    return deduplicated.select("row.*")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_similar_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return enough similar pairs to connect all fingerprints within `max_distance` of each other.

    The `fingerprint` column must be distinct. Two similar fingerprints have a midpoint within half
    of `max_distance`, rounded up. Each fingerprint is therefore exploded into all variants within
    that radius, so similar ones share a shuffle key. A variant's bucket is bounded by the size of
    the Hamming ball. Instead of comparing all pairs in a bucket, each fingerprint is compared with
    the hub: the one nearest to the variant, which is similar to both ends of any pair that has the
    variant as its midpoint.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    fp_col = F.col("fingerprint")
    flip_masks = F.lit(_hamming_ball(math.ceil(max_distance / 2)))
    variants = fingerprints.select(fp_col, F.explode(flip_masks).alias("flip")).select(
        fp_col, fp_col.bitwiseXOR(F.col("flip")).alias("variant")
    )
    variant_window = Window.partitionBy("variant").orderBy(
        F.bit_count(fp_col.bitwiseXOR(F.col("variant"))), fp_col
    )
    hub = F.first(fp_col).over(variant_window.rowsBetween(Window.unboundedPreceding, 0))
    candidate_pairs = (
        variants.select(hub.alias("hub"), fp_col)
        .filter(F.col("hub") != fp_col)
        .distinct()
    )
    return candidate_pairs.filter(
        F.bit_count(fp_col.bitwiseXOR(F.col("hub"))) <= max_distance
    )


def _hamming_ball(radius: int) -> np.ndarray:
    """Return all bitmasks with at most `radius` bits set."""
    bit_combinations = (
        itertools.combinations(range(FINGERPRINT_BITS), n) for n in range(radius + 1)
    )
    masks = [
        sum(1 << bit for bit in bits) for bits in itertools.chain(*bit_combinations)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and its group's `first_key` (null for singletons).

    Fingerprints are deduplicated before variants are generated.
    """
    fp_col = apply_text_udf(
        docs.sparkSession,
        lambda texts: [fingerprint(t, shingle_words) for t in texts],
        "long",
    )
    fingerprinted = materialize(
        docs.select(document_key().alias("key"), fp_col.alias("fingerprint"))
    )
    nulls_last = F.struct(F.col("key.doc_id").isNull().alias("is_null"), "key")
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("first"), F.count("*").alias("n")
        )
    )
    edges = materialize(find_similar_pairs(distinct_fingerprints, max_distance))
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    root = F.coalesce("root", F.when(F.col("n") > 1, F.col("fingerprint")))
    members = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", root
    )
    members = materialize(members.filter(F.col("root").isNotNull()))
    first_keys = members.groupBy("root").agg(F.min("first")["key"].alias("first_key"))
    groups = (
        lookup_table(first_keys, "root")
        .join(members)
        .select("fingerprint", "first_key")
    )
    return lookup_table(groups, "fingerprint").join(fingerprinted)
