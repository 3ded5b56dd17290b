"""String expressions that derive labels from addresses and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def address_type(address: Column) -> Column:
    """Classify an address as an intersection if it has exactly one slash, ignoring a trailing one."""
    is_intersection = address.rlike(r"\A[^/]*+/(?!\z)[^/]*+/?\z")
    return F.when(is_intersection, "Intersection").otherwise("Non-Intersection")


def sanitize_identifier(label: Column) -> Column:
    """Convert `label` to a non-numeric identifier of letters, digits, dots and underscores."""
    has_valid_start = label.rlike(r"\A(?:\p{L}|\.(?![0-9]))")
    prefixed = F.when(has_valid_start, label).otherwise(F.concat(F.lit("X"), label))
    return F.regexp_replace(prefixed, r"[^\p{L}0-9._]", ".")


def safe_dir_name(name: Column) -> Column:
    """Return `name` if it is short and safe on any file system, otherwise its SHA-256 hash."""
    return F.when(name.rlike(r"\A[a-z][a-z0-9_-]{0,60}\z"), name).otherwise(
        F.sha2(name, 256)
    )


def token(*parts: Column | str, separator: str = " ") -> Column:
    """Concatenate literals and columns into one categorical level, or null if any part is null."""
    exprs = [
        expr
        for part in parts
        for expr in (F.lit(separator), F.lit(part).cast("string"))
    ]
    return F.concat(*exprs[1:])
