"""Test exact jobs on small synthetic inputs against manually calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pytest import approx

from blotter.plans import exploration, ingestion, maps, preparation
from blotter.sources.schemas import TABLE_SCHEMAS
from blotter.spatial.density import Grid
from tests.tables import table, collect_sorted_tuples

MORNING = datetime(2011, 5, 23, 9)
NOON = datetime(2002, 12, 31, 12)
TWO_CATEGORY_ROWS = [{"category": "B"}, {"category": "A"}]


@pytest.fixture(scope="module")
def run(spark):
    """Return a job runner that takes partial rows by table name; omitted tables are empty."""
    empty_tables = {name: table(spark, name, []) for name in TABLE_SCHEMAS}

    def run_job(job, *columns, options=None, **rows_by_table):
        input_tables = {
            name: table(spark, name, rows) for name, rows in rows_by_table.items()
        }
        return collect_sorted_tuples(
            job(spark, empty_tables | input_tables, **options or {}), *columns
        )

    return run_job


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


TUNING_PREDICTIONS = [
    {"model_name": "m", **row}
    for row in make_rows(
        "setting resample observed predicted", *"s1AA s1AB s1BB s1BB s2AA t1AB".split()
    )
]


def test_schema_inference_uses_all_lines(run):
    records = ["1,2,2015-02-28 00:00:00,", '"NA",Inf,2015-02-29 00:00:00,NA']
    csv_lines = ["n,v,t,e", *records, "too short", "n,v,t,e"]
    rows = [
        {"file_id": 1, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(csv_lines, 1)
    ]
    assert [
        row[2:] for row in run(ingestion.csv_schema_inference, incident_lines=rows * 2)
    ] == [
        (1, "n", "bigint", 1, 1),
        (2, "v", "double", 2, 0),
        (3, "t", "string", 2, 0),
        (4, "e", "string", 0, 2),
    ]


def test_derives_calendar_labels_numeric_features_and_tokens(run):
    edge_case_row = {
        "ts": NOON,
        "day_of_week": "Friday",
        "address": "A/B/",
        "x": 0.0125,
        "y": math.inf,
    }
    rows = [
        edge_case_row,
        {"ts": MORNING, "day_of_week": "SAT", "address": "A /", "x": -1.0, "y": 0.0},
    ]
    assert run(preparation.enrich_incidents, incidents=rows) == [
        (
            "labelled",
            1,
            "2002",
            "12",
            "31",
            "12",
            "2002-12",
            5,
            "Weekend",
            "Intersection",
        ),
        (
            "labelled",
            2,
            "2011",
            "05",
            "23",
            "09",
            "2011-05",
            None,
            "Weekday",
            "Non-Intersection",
        ),
    ]
    assert run(preparation.calendar_numbers, incidents=rows) == [
        (1, None, 12, 31, 12, date(2003, 1, 1), 5),
        (2, 2011, 5, 23, 9, date(2011, 5, 23), None),
    ]
    assert run(preparation.context_tokens, unlabelled_incidents=rows) == [
        (1, "A 2002", "M 12", "D 31", "DD 3", "MORNING", 2, None, None),
        (2, "A 2011", "M 05", "D 23", "DD 2", "MORNING", -200, 0, "-200 0"),
    ]
    assert run(
        preparation.finite_feature_matrix, incidents=[edge_case_row, {"y": 0.0}]
    ) == [
        (1, [0.0125, 0, 2002, 12, 12, 31], 1),
        (2, [0] * 6, 5),
    ]


def test_treatment_design_uses_friday_and_first_district_as_reference_levels(run):
    labelled_rows = make_rows(
        "day_of_week district", ("Friday", "a"), ("Sunday", "B"), ("Sun", "C")
    )
    unlabelled_rows = make_rows("day_of_week district", ("Monday", "D"))
    actual = run(
        preparation.treatment_design,
        incidents=labelled_rows,
        unlabelled_incidents=unlabelled_rows,
    )
    expected = ["00000001", "00100000", "00000010", "10000000"]
    assert ["".join(map(str, row[2])) for row in actual] == expected


def test_label_codes_are_ordered_by_code_point(run):
    rows = make_rows("category", ["é/b"], [".5"], [None])
    assert run(preparation.label_codes, incidents=rows) == [
        (1, "é/b", 2, 2, "é.b"),
        (2, ".5", 1, 2, "X.5"),
        (3, None, None, 2, None),
    ]


def test_level_coverage_denominator_includes_null_levels(run):
    labelled_rows = make_rows("district", *"AAB", [None])
    unlabelled_rows = make_rows("district", *"BC")
    assert run(
        preparation.level_coverage_report,
        incidents=labelled_rows,
        unlabelled_incidents=unlabelled_rows,
    ) == [
        ("district", "A", 2, 0, 0.5, 0.0, "labelled_only"),
        ("district", "B", 1, 1, 0.25, 0.5, "both"),
        ("district", "C", 0, 1, 0.0, 0.5, "unlabelled_only"),
    ]


def test_column_profile_interpolates_quartiles(run):
    actual = run(
        preparation.column_profile,
        incidents=make_rows("x", *zip([1, 2, 4, 9, math.nan])),
    )
    assert ("labelled", "x", 5, 1, 1, 1.75, 3, 4, 5.25, 9) in actual
    assert ("labelled", "y", 5, 5, *[None] * 6) in actual


def test_violent_time_counts_exclude_missing_values_per_facet(run):
    records = [
        ("ASSAULT", "Monday", None),
        ("ROBBERY", "MON", MORNING),
        ("Assault", "Monday", NOON),
    ]
    rows = make_rows("category day_of_week ts", *records)
    actual = run(exploration.violent_time_counts, incidents=rows)
    assert [row[1:] for row in actual if row[0] == "ALL"] == [
        ("hour", None, 9, None, 1),
        ("month", None, None, 5, 1),
        ("none", None, None, None, 2),
        ("weekday", 1, None, None, 1),
    ]
    assert len(actual) == 9


def test_counts_by_year_and_month(run):
    records = [
        ("SUICIDE", NOON),
        ("LARCENY/THEFT", NOON),
        ("SUICIDE", MORNING),
        ("A", None),
    ]
    rows = make_rows("category ts", *records, ("WARRANTS", datetime(2005, 1, 1)))
    assert run(exploration.category_year_crosstab, incidents=rows) == [
        ("LARCENY/THEFT", 2002, 1),
        ("LARCENY/THEFT", 2011, 0),
        ("SUICIDE", 2002, 1),
        ("SUICIDE", 2011, 1),
    ]
    assert run(exploration.chosen_monthly_counts, incidents=rows) == [
        (2002, 12, 2),
        (2011, 5, 1),
    ]
    monthly_counts = run(
        exploration.category_monthly_counts, "year", "month", "n", incidents=rows * 2
    )
    assert monthly_counts == [(2002, 12, 2), (2002, 12, 2), (2005, 1, 2), (2011, 5, 2)]


def test_seasonal_zscores_ignore_missing_periods(run):
    rows = make_rows(
        "category ts", *[("A", MORNING.replace(hour=int(hour))) for hour in "122333"]
    )
    assert run(
        exploration.seasonal_zscores, "facet", "period", "n", "z", incidents=rows
    ) == [
        ("hour", 1, 1, -1),
        ("hour", 2, 2, 0),
        ("hour", 3, 3, 1),
        ("month", 5, 6, None),
    ]


def test_addresses_are_ranked_within_their_district(run):
    rows = make_rows(
        "district address", ("D", "a/b"), ("D", "a/b"), ("D", ""), "DZ", ("D", None)
    )
    assert run(exploration.address_pareto, incidents=rows) == [
        ("D", "", "Non-Intersection", 1, 2, 0.75),
        ("D", "Z", "Non-Intersection", 1, 3, 1.0),
        ("D", "a/b", "Intersection", 2, 1, 0.5),
    ]


def test_top_categories_map_excludes_second_most_frequent_category(run):
    geocoded_rows = make_rows("category x y", ("C", 1, 2), ("A", 3, 4), ("B", 500, 6))
    assert run(
        maps.top_categories_map_points, incidents=[*geocoded_rows, {"category": "C"}]
    ) == [
        (1, "C", 1, 1, 2),
        (3, "B", 3, 500, 6),
    ]


def test_grid_cell_profile_breaks_ties_by_lowest_category_and_hour(run):
    tied_records = [(0.0125, 0, "a", NOON), (0.01, 0, "B", MORNING)]
    records = [*tied_records, (1, 1, None, None), (181, 0, "B", NOON)]
    assert run(
        maps.grid_cell_profile, incidents=make_rows("x y category ts", *records)
    ) == [
        (2, 0, 2, "B", 0.5, 9),
        (200, 200, 1, None, None, None),
    ]


def test_histograms_and_contours_for_selected_category(run):
    corners = [("A", x, y) for x in (-1, 1) for y in (-1, 1)]
    rows = make_rows("category x y", *corners, ("B", 50, 50))
    category_filter = {"categories": ["A"]}
    histograms = run(
        maps.coordinate_histograms,
        options={"bins": 2, **category_filter},
        incidents=rows,
    )
    assert histograms[:2] == [("x", 1, -1, 0, 2), ("x", 2, 0, 1, 2)]
    # Only the centre node has nonzero density, so the half-peak contour is midway to each neighbour.
    options = {
        "levels": 1,
        "grid": Grid(3, (-100, 100), (-100, 100)),
        **category_filter,
    }
    endpoint_columns = "x1", "y1", "x2", "y2"
    segments = run(
        maps.density_contour_segments,
        *endpoint_columns,
        options=options,
        incidents=rows,
    )
    assert segments == [
        (-50, 0, 0, 50),
        (0, -50, -50, 0),
        (50, 0, 0, -50),
        (50, 0, 0, 50),
    ]
