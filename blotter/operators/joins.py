"""Joins of a large table with a derived one whose size is not known in advance."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from blotter.cluster import get_default_parallelism, materialize

BROADCAST_BYTES = 64 * 2**20

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000


class LookupTable:
    """A materialized lookup table with one or a few rows per join key and a measured size.

    A small table is broadcast, which avoids shuffling the other side of the join. Otherwise
    both sides are shuffled, and the other side's most frequent keys are salted to reduce skew.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        self.table = materialize(table)
        self.keys = list(keys)
        self.size = size_in_bytes(self.table)
        self._is_small = self.size <= broadcast_bytes

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        if self._is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join `rows` with `table` through a single-use `LookupTable`."""
    return LookupTable(table, keys, broadcast_bytes).join(rows, how)


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two tables that both grow with the input, so neither is broadcast.

    Spark would broadcast a side whose compressed files or shuffle blocks look small, even though
    it is many times larger once the driver has collected it and built its hash table.
    """
    return left.join(right.hint("merge"), list(keys), how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Shuffle join with salting, spreading each hot key over as many tasks as there are cores.

    Only the hot keys' rows in `table` are replicated. `how` is inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    n_salts = get_default_parallelism(rows)
    key_counts = (
        rows.groupBy(*keys).agg(F.count("*").alias("_hot")).orderBy(F.desc("_hot"))
    )
    hot_keys = F.broadcast(materialize(key_counts.limit(MAX_HOT_KEYS)))
    max_salt = F.when(F.col("_hot").isNotNull(), n_salts - 1).otherwise(0)
    hashable_columns = [
        name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
    ]
    # Include the input partition ID in the hash so that even duplicate rows can get different salts.
    row_hash = F.hash(*hashable_columns, F.spark_partition_id())
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(row_hash, max_salt + 1)
    )
    replicated = table.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    joined = shuffle_join(
        salted.drop("_hot"), replicated.drop("_hot"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def cogroup_tables(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_partitions: int
) -> PandasCogroupedOps:
    """Cogroup two tables by `keys` in a fixed number of partitions.

    Otherwise Spark would coalesce partitions by size, regardless of each group's compute cost.
    `toDF` re-aliases the columns to avoid ambiguous references when both sides share a source.
    """
    left_grouped, right_grouped = (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped)


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of the table by scanning its rows."""
    row_bytes = _bytes_of(F.struct(*table.columns), table.schema)
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _bytes_of(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size as one 8-byte word plus its variable-length payload."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        variable_fields = [
            field for field in data_type if not _is_fixed_width(field.dataType)
        ]
        fixed_bytes = F.lit(8 * (len(data_type) - len(variable_fields)))
        payload_bytes = sum(
            (_bytes_of(value[field.name], field.dataType) for field in variable_fields),
            fixed_bytes,
        )
    elif isinstance(data_type, ArrayType) and _is_fixed_width(data_type.elementType):
        payload_bytes = (
            2 if data_type.elementType == ShortType() else 8
        ) * F.array_size(value)
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        payload_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _bytes_of(x, element_type)
        )
    else:
        payload_bytes = F.octet_length(value.cast("string"))
    return F.coalesce(payload_bytes, F.lit(0)) + 8


def _is_fixed_width(data_type: DataType) -> bool:
    fixed_width_types = (
        NumericType,
        BooleanType,
        DateType,
        TimestampType,
        TimestampNTZType,
    )
    return isinstance(data_type, fixed_width_types)
