"""Synthetic incident tables for a small town, including malformed rows, for use in tests.

The data is skewed: about a third of the incidents share one location. Categories correlate with
district and hour so that models have a signal to learn, and every kind of edge case is included.
"""

from __future__ import annotations

import csv
import io
import math
import zipfile
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from blotter.sources.schemas import LABELLED_FIELDS, TABLE_SCHEMAS, UNLABELLED_FIELDS

COLLAR_BY_CATEGORY = {
    "24-HOUR LINE": None,
    "ASSAULT": "BLUE COLLAR",
    'CAFÉ, "STALL" ': None,
    "FRAUD": "WHITE COLLAR",
    "LARCENY/THEFT": "BLUE COLLAR",
    "NEVER SEEN": "WHITE COLLAR",
    "ROBBERY": "BLUE COLLAR",
    "WARRANTS": None,
}
DEFAULT_LOCATION = (-122.42, 37.76)
LABELLED_HEADER = "Dates,Category,Descript,DayOfWeek,PdDistrict,Resolution,Address,X,Y"
UNLABELLED_HEADER = "Id,Dates,DayOfWeek,PdDistrict,Address,X,Y"

_DISTRICT_CENTRES = {
    "HILL": (-122.45, 37.78),
    "QUAY": (-122.39, 37.77),
    "ÖRE": (-122.43, 37.72),
}
_COMMON_CATEGORIES = [
    "ASSAULT",
    "FRAUD",
    "LARCENY/THEFT",
    "ROBBERY",
    "WARRANTS",
    "24-HOUR LINE",
]
_ADDRESSES = [
    "1 Block of A ST",
    "A ST / B AV",
    "",
    " A ST ",
    "/B",
    "A /",
    "A/B/",
    "A/B/C",
    "//",
]
_EDGE_CASE_INCIDENTS = [
    {"ts": None},
    {
        "ts": None,
        "district": None,
        "day_of_week": None,
        "address": None,
        "x": None,
        "y": None,
    },
    {"ts": datetime(2002, 12, 31, 12)},
    {"ts": datetime(2012, 3, 11, 2, 30)},
    {"ts": datetime(2012, 2, 29, 11, 59, 59)},
    {"category": None},
    {"category": "Assault"},
    {"category": 'CAFÉ, "STALL" '},
    {"category": 'CAFÉ, "STALL" ', "x": -122.4},
    {"category": ".5 ODD"},
    {"district": None},
    {"district": "Quay"},
    {"day_of_week": "FRIDAY"},
    {"x": math.nan},
    {"x": -math.inf},
    {"y": math.inf},
    {"x": -122.0, "y": 38.25},
    {"x": -122.4125, "y": 37.7475},
]
_STORED_MODEL_TABLES = {
    "stored_models": [
        (1, "a", "logistic", None),
        (2, "b", "boosted", 2),
        (3, "c", "boosted", 1),
    ],
    "stored_weights": [
        *[(1, "A", "intercept", 0.5)] * 2,
        (1, "A", "district_year=HILL|2015", 1.0),
        (1, "A", "district=NOWHERE", 9.0),
        (1, "A", "colour", 9.0),
        (1, "B", "y", 2.0),
        (1, "B", "weekday=Monday", -1.0),
        (1, "a", "hour=7", math.nan),
        (2, "A", "month=5", 0.125),
    ],
    "stored_tree_nodes": [
        (2, 1, "A", "", "x", 1.0, None),
        (2, 1, "A", "0", None, None, -1.0),
        (2, 1, "A", "1", "hour=7", 0.5, None),
        *[(2, 1, "A", "11", None, None, 2.0)] * 2,
        (2, 1, "B", "", None, None, 0.25),
        (2, 2, "B", "", "day", None, None),
        (2, 2, "B", "1", None, None, 0.5),
        (2, 2, "A", "0", None, None, 9.0),
        (2, 3, "C", "", None, None, 9.0),
    ],
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def write(output_dir: Path) -> Path:
    for name in TABLE_SCHEMAS:
        pq.write_table(_tables()[name], output_dir / f"{name}.parquet")
    return output_dir


def rows(table_name: str) -> pd.DataFrame:
    return _tables()[table_name].to_pandas()


def labelled() -> pd.DataFrame:
    return (
        rows("incidents").dropna(subset="category").sort_values("id", ignore_index=True)
    )


def unlabelled() -> pd.DataFrame:
    return rows("unlabelled_incidents").sort_values("id", ignore_index=True)


def to_csv_text(
    records: list[dict], header: str = LABELLED_HEADER, quote_all: bool = False
) -> str:
    fields = LABELLED_FIELDS if header == LABELLED_HEADER else UNLABELLED_FIELDS
    special_values = {"None": "NA", "nan": "NaN", "inf": "Inf", "-inf": "-Inf"}
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    writer = csv.writer(buffer, lineterminator="\n", quoting=quoting)
    writer.writerow(header.split(","))
    writer.writerows(
        [special_values.get(str(row[f]), row[f]) for f in fields] for row in records
    )
    return buffer.getvalue()


def make_zip_archive(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def incidents(count: int, seed: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    records = []
    for index in rng.permutation(count):
        day = datetime(2011, 1, 1) + timedelta(days=int(rng.integers(3 * 365)))
        ts = day.replace(hour=int(rng.choice([0, 4, 5, 9, 12, 13, 18, 23])))
        district_index = int(rng.integers(len(_DISTRICT_CENTRES)))
        district = list(_DISTRICT_CENTRES)[district_index]
        use_default_location = rng.random() < 1 / 3
        x, y = (
            DEFAULT_LOCATION
            if use_default_location
            else rng.normal(_DISTRICT_CENTRES[district], 0.01).tolist()
        )
        category_index = (
            (district_index + 3 * (ts.hour >= 13))
            if rng.random() < 0.55
            else rng.integers(6)
        )
        records.append(
            {
                "id": 3 * int(index) - 40,
                "ts": ts,
                "category": _COMMON_CATEGORIES[category_index],
                "description": 'SEEN, "TWICE"',
                "day_of_week": ts.strftime("%A"),
                "district": district,
                "resolution": "OPEN",
                "address": _ADDRESSES[
                    0 if use_default_location else rng.integers(len(_ADDRESSES))
                ],
                "x": x,
                "y": y,
            }
        )
    for row, overrides in zip(records, _EDGE_CASE_INCIDENTS):
        row.update(overrides)
    return [*records, {**records[-1], "id": 2**40}]


def _make_raw_line_rows(header: str) -> list[dict]:
    valid_lines = to_csv_text(incidents(40, 3), header).splitlines()
    last_line = valid_lines[-1]
    is_labelled = header == LABELLED_HEADER
    timestamp = last_line.split(",")[0 if is_labelled else 1]
    edge_case_lines = [
        "",
        header,
        last_line,
        last_line + ",one too many",
        last_line.rsplit(",", 1)[0],
        last_line.replace(",", ',"', 1),
        last_line.replace(",", ',a"b', 1),
        last_line.rsplit(",", 2)[0] + ',"37,75",1e2',
        last_line.rsplit(",", 2)[0] + ', 1.5,"NA"',
        last_line.rsplit(",", 2)[0] + ",0x10,Infinity",
        "," + last_line.split(",", 1)[1],
        "9223372036854775808," + last_line.split(",", 1)[1],
        last_line.replace(timestamp, "2013-02-29 01:00:00"),
        last_line.replace(timestamp, "2013-02-03"),
        last_line.replace(timestamp, "2013-02-03 24:00:00"),
    ]
    csv_files = [
        ["\N{BYTE ORDER MARK}" + header, *valid_lines[1:], *edge_case_lines],
        to_csv_text(incidents(60, 4), header, quote_all=True).splitlines(),
        [header],
        ['"no header', last_line],
    ]
    records = [
        dict(
            zip(
                TABLE_SCHEMAS["incident_lines"],
                (file_id, line_no, datetime(2012 + file_id % 2, 6, 1), line),
            )
        )
        for file_id, lines in enumerate(csv_files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return records + records[::7]


def _make_score_sheets(scored_incidents: list[dict]) -> list[dict]:
    rng = np.random.default_rng(5)
    n_categories = len(COLLAR_BY_CATEGORY)
    scores = [
        {"incident_id": row["id"], "model_name": model, "probabilities": list(values)}
        for row in scored_incidents
        for model, values in zip(
            ["oak", "é/b=c %"], rng.dirichlet(np.ones(n_categories), 2).round(1)
        )
    ]
    zeros = [0.0] * (n_categories - 1)
    invalid_probabilities = [
        None,
        [],
        zeros,
        [None, *zeros],
        [math.nan, *zeros],
        [-0.1, *zeros],
        [50.0, *zeros],
    ]
    return [
        *scores,
        scores[0],
        {**scores[1], "probabilities": [1.0, *zeros]},
        {**scores[2], "incident_id": -1},
        {**scores[3], "model_name": ""},
        {**scores[4], "probabilities": zeros},
        *[
            {**scores[5], "model_name": "broken", "probabilities": values}
            for values in invalid_probabilities
        ],
    ]


def _make_tuning_predictions(scored_incidents: list[dict]) -> list[dict]:
    rng = np.random.default_rng(6)
    predictors = {
        ("oak", "constant"): lambda row: "FRAUD",
        ("oak", "random"): lambda row: rng.choice(
            [*_COMMON_CATEGORIES, "UNLISTED", None]
        ),
        ("yew", "b"): lambda row: row["category"],
        ("yew", "a"): lambda row: row["category"],
    }
    predictions = [
        {
            "incident_id": row["id"],
            "model_name": model,
            "setting": setting,
            "resample": f"fold {index % 3}",
            "observed": row["category"],
            "predicted": predict(row),
        }
        for (model, setting), predict in predictors.items()
        for index, row in enumerate(scored_incidents)
    ]
    correct_prediction = {
        **predictions[0],
        "model_name": "ash",
        "observed": "FRAUD",
        "predicted": "FRAUD",
    }
    return [*predictions, predictions[1], correct_prediction]


@cache
def _tables() -> dict[str, pa.Table]:
    labelled_rows = incidents(900, 1)
    unlabelled_rows = incidents(200, 2)
    unlabelled_rows[-2].update(district="NEWTOWN", ts=datetime(2016, 1, 5, 7))
    archive = make_zip_archive(("a.csv", to_csv_text(incidents(30, 7))))
    rows_by_table = {
        "incidents": labelled_rows,
        "unlabelled_incidents": unlabelled_rows,
        "incident_lines": _make_raw_line_rows(LABELLED_HEADER),
        "unlabelled_lines": _make_raw_line_rows(UNLABELLED_HEADER),
        "incident_archives": [
            {"archive_id": 1, "file_name": "whole.zip", "zip_bytes": archive},
            {"archive_id": 2, "file_name": "cut.zip", "zip_bytes": archive[:-30]},
        ],
        "categories": [
            {"category": name, "collar": COLLAR_BY_CATEGORY[name]}
            for name in reversed(COLLAR_BY_CATEGORY)
        ],
        "score_sheets": _make_score_sheets(labelled_rows[:60]),
        "tuning_predictions": _make_tuning_predictions(labelled_rows[:60]),
        **{
            name: [dict(zip(TABLE_SCHEMAS[name], row)) for row in table_rows]
            for name, table_rows in _STORED_MODEL_TABLES.items()
        },
    }
    return {
        name: pa.Table.from_pylist(
            rows_by_table[name],
            pa.schema({c: _ARROW_TYPES[data_type] for c, data_type in columns.items()}),
        )
        for name, columns in TABLE_SCHEMAS.items()
    }
