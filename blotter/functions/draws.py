"""Deterministic random draws that depend only on a seed and a row's key.

Unlike `rand`, they are independent of row order and partitioning, so a task that is retried after
an executor failure produces the same values.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Poisson(1) count exceeds this less than once in 10^14 draws.
_MAX_POISSON_COUNT = 16

# Only counts below this, which cover all but 1 in 1,700 draws, get their own CASE branch. With a
# branch for every count, the method generated for a row's resamples is too long for the JVM to
# compile.
_COMMON_POISSON_COUNTS = 6


def random_bits(seed: int | str, *key_cols: Column | str) -> Column:
    """Hash the key to 64 uniform bits. Distinct values of a single bigint key never collide."""
    return F.xxhash64(F.lit(str(seed)), *key_cols)


def uniform(seed: int | str, *key_cols: Column | str) -> Column:
    """Draw a uniform value from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(seed, *key_cols), 12) + 0.5) / 2.0**52


def bootstrap_count(seed: int, resample_no: int, key_col: str) -> Column:
    """Draw a row's Poisson(1) count in a bootstrap resample, which needs no row count or sort."""
    hash_sql = f"xxhash64('bootstrap {seed:d} {resample_no:d}', `{key_col}`)"
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT))
    thresholds = [f"{int(2**64 * cdf) - 2**63}L" for cdf in itertools.accumulate(pmf)]
    when_sql = " ".join(
        f"WHEN {hash_sql} < {thresholds[n]} THEN {n}"
        for n in range(_COMMON_POISSON_COUNTS)
    )
    tail_sql = (
        f"size(filter(array({', '.join(thresholds)}), _limit -> _limit <= {hash_sql}))"
    )
    return F.expr(f"CASE {when_sql} ELSE {tail_sql} END")
