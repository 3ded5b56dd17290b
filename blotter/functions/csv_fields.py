"""Column expressions for strict RFC 4180 CSV parsing.

Spark's CSV reader repairs malformed quoting and accepts partial dates. Ingestion has to detect
such lines in order to quarantine them, so records and values are validated with regexes here.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are parsed as null.
NULL_VALUES = ("", "NA")

# Possessive quantifiers keep matching linear in time and constant in stack depth on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# The accepted format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Inf",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]",
}


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, r"\A\uFEFF", "")


def is_header(line: Column, first_column: str) -> Column:
    escaped_name = re.escape(first_column)
    return line.rlike(rf'\A\uFEFF?(?:{escaped_name}|"{escaped_name}")(?:,|\z)')


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields)


def unquoted(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(inner_text, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_header(line: Column) -> Column:
    """Parse the column names from a header line. Return null if the quoting is malformed."""
    return F.transform(split_raw_fields(strip_bom(line)), unquoted)


def unquote_field(field: Column) -> Column:
    """Unquote a raw field without trimming it. `NULL_VALUES`, quoted or not, become null."""
    is_missing = field.isin(*NULL_VALUES, *[f'"{text}"' for text in NULL_VALUES])
    return F.when(~is_missing, unquoted(field))


def strict_cast(text: Column, type_name: str) -> Column:
    """Cast `text` to `type_name`, returning null unless it exactly matches the type's format."""
    if type_name == "string":
        return text
    return F.when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[type_name]})\z"), text.try_cast(type_name)
    )
