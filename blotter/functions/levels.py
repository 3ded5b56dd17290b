"""Encoding and decoding of categorical columns with a fixed list of levels."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal without a Py4J call per element. Spark constant-folds the result."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def encode_level(value: Column, levels: Sequence, level_type: str = "string") -> Column:
    """Return the 1-based index of `value` in `levels`, or null if it is null or not listed."""
    position = F.array_position(array_literal(levels, level_type), value)
    return F.nullif(position, F.lit(0)).cast("int")


def decode_level(code: Column, levels: Sequence[str]) -> Column:
    """Return the level for a 1-based code. The inverse of `encode_level`."""
    return F.get(array_literal(levels, "string"), code - 1)
