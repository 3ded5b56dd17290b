"""Input table schemas, as mappings from column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields of the two CSV export formats, in file order.
LABELLED_FIELDS = {
    "ts": "timestamp_ntz",
    "category": "string",
    "description": "string",
    "day_of_week": "string",
    "district": "string",
    "resolution": "string",
    "address": "string",
    "x": "double",
    "y": "double",
}
UNLABELLED_FIELDS = {
    "id": "bigint",
    "ts": "timestamp_ntz",
    "day_of_week": "string",
    "district": "string",
    "address": "string",
    "x": "double",
    "y": "double",
}

# Expected header row of each export format.
LABELLED_HEADER = (
    "Dates,Category,Descript,DayOfWeek,PdDistrict,Resolution,Address,X,Y".split(",")
)
UNLABELLED_HEADER = "Id,Dates,DayOfWeek,PdDistrict,Address,X,Y".split(",")

_LINE_FIELDS = {
    "file_id": "bigint",
    "line_no": "bigint",
    "exported_at": "timestamp_ntz",
    "line_text": "string",
}

TABLE_SCHEMAS = {
    "incidents": {"id": "bigint", **LABELLED_FIELDS},
    "unlabelled_incidents": UNLABELLED_FIELDS,
    "incident_lines": _LINE_FIELDS,
    "unlabelled_lines": _LINE_FIELDS,
    "incident_archives": {
        "archive_id": "bigint",
        "file_name": "string",
        "zip_bytes": "binary",
    },
    "categories": {"category": "string", "collar": "string"},
    "score_sheets": {
        "incident_id": "bigint",
        "model_name": "string",
        "probabilities": "array<double>",
    },
    "tuning_predictions": {
        "incident_id": "bigint",
        "model_name": "string",
        "setting": "string",
        "resample": "string",
        "observed": "string",
        "predicted": "string",
    },
    "stored_models": {
        "model_id": "bigint",
        "model_name": "string",
        "kind": "string",
        "last_round": "int",
    },
    "stored_weights": {
        "model_id": "bigint",
        "category": "string",
        "feature": "string",
        "weight": "double",
    },
    "stored_tree_nodes": {
        "model_id": "bigint",
        "round_no": "int",
        "category": "string",
        "path": "string",
        "split_feature": "string",
        "threshold": "double",
        "leaf_value": "double",
    },
}


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select and cast the columns in `schema`; raise ValueError listing any that are missing."""
    actual_types = dict(df.dtypes)
    missing = [name for name in schema if name not in actual_types]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")
    return df.select(
        *[
            name if actual_types[name] == dtype else F.col(name).cast(dtype)
            for name, dtype in schema.items()
        ]
    )
