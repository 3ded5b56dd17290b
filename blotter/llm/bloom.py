"""Blocked Bloom filters, built with an aggregation and probed with a column expression.

All bits for a key fall in one 64-bit word (Putze et al. 2007). This needs a slightly larger array
than a standard Bloom filter, but a lookup reads the array only once. Spark copies the array to each
task once per reference in an expression, so the blocked layout uses far less memory overall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cluster import TooLargeError, materialize

# Filters are copied to every task, so their size is capped at 128 MiB. A capped filter has
# more false positives, which affects performance but not correctness.
MAX_BITS = 2**30

WORD_BITS = 64

# A single 64-bit hash provides this many 6-bit offsets into a word.
_MAX_PROBES = 10

_PAGE_BITS = 2**15  # the size of Spark's bitmap aggregate


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter. `stored` holds the bit array in one row; `bits` reads it as a scalar subquery."""

    stored: DataFrame
    bits: Column
    size: int
    probes: int
    seed: int = 0

    @classmethod
    def of_keys(
        cls,
        keys: DataFrame,
        n_keys: int,
        error_rate: float,
        probes: int = 4,
        seed: int = 0,
    ) -> BloomFilter:
        """Build a filter from a single-column DataFrame with `n_keys` distinct values."""
        n_words = max(math.ceil(n_keys / _max_keys_per_word(error_rate, probes)), 1)
        size = min(n_words * WORD_BITS, MAX_BITS)
        bit_positions = keys.select(
            F.explode(bloom_bit_positions(keys[0], size, probes, seed))
        )
        return cls.of_cells(bit_positions, size, probes, seed)

    @classmethod
    def of_cells(
        cls, bit_positions: DataFrame, size: int, probes: int, seed: int = 0
    ) -> BloomFilter:
        """Build a filter from a column of `bloom_bit_positions` computed for `size` or a multiple."""
        position = bit_positions[0] % size
        all_pages = bit_positions.sparkSession.range(
            0, math.ceil(size / _PAGE_BITS), 1, 1
        )
        pages = (
            bit_positions.select(F.floor(position / _PAGE_BITS), position % _PAGE_BITS)
            .union(all_pages.select("id", F.lit(None)))
            .toDF("page", "bit")
            .groupBy("page")
            .agg(F.bitmap_construct_agg("bit").alias("bits"))
        )
        bitmap = F.expr("listagg(bits) WITHIN GROUP (ORDER BY page)")
        bitmap_df = materialize(
            pages.agg(F.substring(bitmap, 1, math.ceil(size / 8)).alias("bits"))
        )
        return cls(bitmap_df, bitmap_df.scalar(), size, probes, seed)

    def as_literal(self) -> BloomFilter:
        """Inline the bits as a literal for use in lambda functions. This lengthens query plan text."""
        return replace(self, bits=F.lit(self.stored.first().bits))

    def might_contain(self, key: Column) -> Column:
        word_index, bit_offsets = _word_index_and_bit_offsets(
            key, self.size, self.probes, self.seed
        )
        word_bytes = F.substring(self.bits, (8 * word_index + 1).cast("int"), F.lit(8))
        word = F.conv(F.hex(word_bytes), 16, -10).cast("long")
        # The word is parsed as big-endian, so reverse the byte order of each offset.
        shifts = [offset.bitwiseXOR(56).cast("int") for offset in bit_offsets]
        bits = [
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        ]
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return F.bitwise_not(word).bitwiseAND(mask) == 0


def bloom_bit_positions(key: Column, size: int, probes: int, seed: int = 0) -> Column:
    """Return the distinct bit positions for a key. `size` must be a multiple of `WORD_BITS`."""
    word_index, bit_offsets = _word_index_and_bit_offsets(key, size, probes, seed)
    return F.array_distinct(
        F.array(*[word_index * WORD_BITS + offset for offset in bit_offsets])
    )


def _word_index_and_bit_offsets(
    key: Column, size: int, probes: int, seed: int
) -> tuple[Column, list[Column]]:
    if not 1 <= probes <= _MAX_PROBES:
        raise ValueError(
            f"a key can set from 1 to {_MAX_PROBES} bits, but not {probes}"
        )
    word_hash, offset_hash = (
        F.xxhash64(F.lit(seed), F.lit(salt), key) for salt in range(2)
    )
    bit_offsets = [
        F.shiftright(offset_hash, 6 * i).bitwiseAND(WORD_BITS - 1)
        for i in range(probes)
    ]
    return F.pmod(word_hash, F.lit(size // WORD_BITS)), bit_offsets


def _max_keys_per_word(error_rate: float, probes: int) -> float:
    """Estimate the highest mean keys per word that meets `error_rate`, assuming Poisson loads."""

    def false_positive_rate(mean_load: float) -> float:
        probability, total = math.exp(-mean_load), 0.0
        for load in range(1, 2 * WORD_BITS):
            probability *= mean_load / load
            total += (
                probability * (1 - (1 - 1 / WORD_BITS) ** (load * probes)) ** probes
            )
        return total

    mean_load = WORD_BITS / probes
    while false_positive_rate(mean_load) > error_rate:
        mean_load *= 0.95
    return mean_load


@dataclass(frozen=True)
class BloomCascade:
    """Filter cascade for exact set membership over a known key universe (Larisch et al. 2017).

    The first level contains the members. The second contains the first level's false positives,
    the third contains the members that pass the second, and so on until a level has no false
    positives. The first level that rejects a key determines whether it is a member.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        error_rate: float = 0.01,
        max_bits: int = MAX_BITS,
    ) -> BloomCascade:
        """Build a cascade from two single-column DataFrames, which may contain duplicates and nulls.

        Only universe keys that pass the first level are shuffled. Each level has a false positive
        rate of at most `error_rate` and at most about as many false positives as keys, so the
        cascade needs a few bytes per member regardless of universe size. Raises `TooLargeError` if
        it would exceed `max_bits`.
        """
        included = materialize(members.toDF("key").dropna().distinct())
        excluded = universe.toDF("key").dropna()
        n_included = included.count()
        n_excluded = excluded.count()
        levels = []
        while n_included:
            rate = min(error_rate, n_included / max(n_excluded, 1))
            probes = min(math.ceil(-math.log2(rate)), 8)
            levels.append(
                BloomFilter.of_keys(included, n_included, rate, probes, len(levels))
            )
            if sum(level.size for level in levels) > max_bits:
                raise TooLargeError(
                    f"the list needs a cascade of more than {max_bits:,} bits"
                )
            false_positives = excluded.filter(levels[-1].might_contain(F.col("key")))
            if len(levels) == 1:
                false_positives = false_positives.distinct().join(
                    included, "key", "left_anti"
                )
            included, excluded = materialize(false_positives), included
            n_included, n_excluded = included.count(), n_included
        return cls(tuple(levels))

    def as_literal(self) -> BloomCascade:
        return BloomCascade(tuple(level.as_literal() for level in self.levels))

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for members and universe keys; other keys may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
