"""Exact-size random splits, folds and samples, and row selection by position.

Rows are ordered randomly by a hash of their unique key. Splitting that order at an exact rank
only requires the hash at that rank. Each row is then assigned by comparing its own hash with
that threshold, so the table itself is never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cluster import get_default_parallelism, create_small_df
from blotter.functions.draws import random_bits
from blotter.functions.levels import array_literal
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import values_at_ranks, with_global_row_number

DEFAULT_SEED = 120

_SKETCH_ACCURACY = 10_000
_POSITION_BUCKET_SIZE = 2**16


def assign_random_splits(
    df: DataFrame,
    boundaries_fn: Callable[[Column], Sequence[Column]],
    seeds: Sequence[int | str],
    by: Sequence[str] = (),
    key: str = "id",
) -> DataFrame:
    """Randomly assign each group's rows to splits of exact sizes, once per seed.

    `boundaries_fn` maps a group's size to the number of rows before each split boundary. Adds
    `parts`, the row's 0-based split index for each seed, and `group_rows`, the group size.
    """
    num_boundaries = len(boundaries_fn(F.lit(0)))
    row_hashes = [random_bits(seed, key) for seed in seeds]
    # Use a few hundred hash ranges per core so that the few ranges that get sorted stay small.
    range_bits = get_default_parallelism(df).bit_length() + 7
    hashed = df.select(
        *by, F.posexplode(F.array(*row_hashes)).alias("draw", "value")
    ).withColumns({"_range": F.shiftright("value", 64 - range_bits), "n": F.lit(1)})
    # Also request rank 1, so that a group with no row after any boundary still reports its size.
    boundary_hashes = values_at_ranks(
        hashed,
        [*by, "draw"],
        lambda n: F.array(*[boundary + 1 for boundary in boundaries_fn(n)], F.lit(1)),
    )
    seed_thresholds = F.array(
        *[F.col("picks")[i] for i in range(num_boundaries)]
    ).alias("starts")
    thresholds = boundary_hashes.groupBy(*by).agg(
        F.max("n").alias("group_rows"),
        F.array_sort(F.collect_list(F.struct("draw", seed_thresholds)))["starts"].alias(
            "_starts"
        ),
    )
    if by:
        group_key = F.struct(*by).alias("_group")
        with_thresholds = lookup_join(
            df.select("*", group_key),
            thresholds.select(group_key, "*").drop(*by),
            ["_group"],
        )
    else:
        row_count, threshold_values = thresholds.first()
        with_thresholds = df.withColumn("group_rows", F.lit(row_count).cast("long"))
        with_thresholds = with_thresholds.withColumn(
            "_starts", array_literal(threshold_values, "array<long>")
        )

    def get_split_index(seed_index: int) -> Column:
        conditions = (
            row_hashes[seed_index] >= F.get(F.get("_starts", seed_index), i)
            for i in range(num_boundaries)
        )
        return sum(
            (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
        )

    split_indices = F.array(
        *[get_split_index(seed_index) for seed_index in range(len(seeds))]
    )
    return with_thresholds.select(
        *df.columns, "group_rows", split_indices.alias("parts")
    )


def _floor_share(n: Column, fraction: float | Fraction) -> Column:
    """Compute floor(fraction * n) in integer arithmetic, so 0.29 * 100 is 29 and not 28.999."""
    ratio = Fraction(fraction).limit_denominator(10**6)
    if not 0 <= ratio <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return F.call_function("div", n * ratio.numerator, F.lit(ratio.denominator))


def with_holdout(
    df: DataFrame, train_fraction: float = 0.75, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `held_out`, which is false for exactly floor(train_fraction * n) random rows."""
    split_df = assign_random_splits(
        df, lambda n: [_floor_share(n, train_fraction)], [f"holdout {seed}"]
    )
    return split_df.select(*df.columns, (F.col("parts")[0] == 1).alias("held_out"))


def with_stratified_holdout(
    df: DataFrame,
    label_col: str,
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
    key: str = "id",
) -> DataFrame:
    """Add the class size `class_rows` and a stratified `held_out` flag.

    `held_out` is false for exactly ceil(train_fraction * n) random rows of a class of size n.
    """
    split_df = assign_random_splits(
        df,
        lambda n: [n - _floor_share(n, 1 - train_fraction)],
        [f"holdout {seed}"],
        [label_col],
        key,
    )
    held_out = (F.col("parts")[0] == 1).alias("held_out")
    return split_df.select(
        *df.columns, F.col("group_rows").alias("class_rows"), held_out
    )


def with_folds(
    df: DataFrame,
    num_folds: int,
    num_repeats: int = 1,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `folds`, the row's 1-based cross-validation fold for each repeat.

    Within each group of `by`, fold sizes differ by at most one row. Fold numbers are rotated by a
    random offset per group, so that remainder rows don't accumulate in the same fold.
    """
    seeds = [f"folds {seed} {repeat}" for repeat in range(num_repeats)]
    fractions = [Fraction(fold, num_folds) for fold in range(1, num_folds)]
    split_df = assign_random_splits(
        df, lambda n: [_floor_share(n, fraction) for fraction in fractions], seeds, by
    )
    fold_numbers = [
        (
            F.col("parts")[repeat]
            + F.pmod(random_bits(repeat_seed, *by), F.lit(num_folds))
        )
        % num_folds
        + 1
        for repeat, repeat_seed in enumerate(seeds)
    ]
    return split_df.select(
        *df.columns, F.array(*fold_numbers).cast("array<int>").alias("folds")
    )


def with_bags(
    df: DataFrame, num_bags: int, fraction: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `bags`, a 0/1 membership flag per bag; each has exactly floor(fraction * n) random rows."""
    seeds = [f"bag {seed} {bag_index}" for bag_index in range(num_bags)]
    split_df = assign_random_splits(df, lambda n: [_floor_share(n, fraction)], seeds)
    return split_df.select(
        *df.columns,
        F.transform("parts", lambda split_index: 1 - split_index).alias("bags"),
    )


def sample_rows(df: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return exactly `size` random rows, or all rows if there are fewer."""
    split_df = assign_random_splits(df, lambda n: [F.lit(size)], [f"sample {seed}"])
    return split_df.filter(F.col("parts")[0] == 0).select(*df.columns)


def take_first_rows(df: DataFrame, limit: int, key: str = "id") -> DataFrame:
    """Return the `limit` rows with the lowest unique numeric `key`, with a 1-based `row_position`.

    A quantile sketch first finds a guaranteed upper bound on their keys, so that only a small
    fraction of a large table is sorted.
    """
    fraction = limit / max(df.count(), 1) + 3 / _SKETCH_ACCURACY
    if fraction < 1:
        upper_bound = df.agg(
            F.percentile_approx(key, fraction, _SKETCH_ACCURACY)
        ).first()[0]
        # Pad the bound because the sketch stores doubles, which round keys above 2^53.
        df = df.filter(
            F.col(key)
            <= upper_bound + min(abs(upper_bound) // 2**50, 2**63 - 1 - upper_bound)
        )
    return with_global_row_number(df, [key], "row_position").filter(
        F.col("row_position") <= limit
    )


def select_by_position(
    df: DataFrame, positions: Iterable[int | tuple[int, int]], key: str = "id"
) -> DataFrame:
    """Select rows by 1-based positions or inclusive (first, last) ranges, in `key` order.

    Adds `pick_no`, the 1-based index in the expanded list of positions, and `row_position`. A
    repeated position returns its row again; a position past the end of the table is ignored.
    """
    ranges, num_selected = [], 0
    for entry in positions:
        first, last = (entry, entry) if isinstance(entry, int) else entry
        if not 1 <= first <= last:
            raise ValueError(f"positions count upwards from 1, unlike {entry}")
        ranges.append((first, last, num_selected + 1 - first))
        num_selected += last - first + 1

    def get_bucket(position_col: str) -> Column:
        return F.floor(F.col(position_col) / _POSITION_BUCKET_SIZE)

    ranges_df = create_small_df(
        df.sparkSession, ranges, "_first long, _last long, _shift long"
    )
    ranges_df = ranges_df.withColumn(
        "_bucket", F.explode(F.sequence(get_bucket("_first"), get_bucket("_last")))
    )
    first_rows = take_first_rows(
        df, max((last for _, last, _ in ranges), default=0), key
    )
    position = F.col("row_position")
    return (
        first_rows.withColumn("_bucket", get_bucket("row_position"))
        .join(ranges_df, "_bucket")
        .filter(position.between(F.col("_first"), F.col("_last")))
        .select((position + F.col("_shift")).alias("pick_no"), position, *df.columns)
    )


def take_with_class_coverage(
    df: DataFrame, label_col: str, limit: int, key: str = "id"
) -> DataFrame:
    """Return the first `limit` rows, plus the first row of each class missing from them.

    `reason` is 'prefix' for the former and 'added' for the latter.
    """
    first_rows = take_first_rows(df, limit, key).drop("row_position")
    missing_class_rows = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(F.min(key).alias(key))
        .join(first_rows.select(label_col).distinct(), label_col, "left_anti")
    )
    if set(df.columns) != {label_col, key}:
        missing_class_rows = lookup_join(
            df, missing_class_rows.select(key), [key], "left_semi"
        )
    return first_rows.withColumn("reason", F.lit("prefix")).unionByName(
        missing_class_rows.withColumn("reason", F.lit("added"))
    )
