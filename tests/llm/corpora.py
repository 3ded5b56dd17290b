"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import create_small_df

# Synthetic languages, each defined by a list of syllables. The first two partially overlap.
SYLLABLES = {
    "aa": "ka ri to mo su na ke shi ta no".split(),
    "bb": "brun ost vel dra ik ulm ta no zwe gür".split(),
    "cc": "ла ми ро ве ту ща ен ось".split(),
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key row digest line line_no lines tokens leaf form dropped fingerprint root first_key count "
    "n_words hit_words features text_hash findings language passage rank start length ids score "
    "host path rule verdict keep_id n_lines original col pos"
).split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{language} {seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of ids and texts, plus columns operators must tolerate."""
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("mine") for name in CLASHING_COLUMNS} | {
        "a.b": F.create_map(F.lit(1), F.lit(2))
    }
    return df.repartition(3).withColumns(extra_columns)


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a duplicate row, a duplicate id and a null id."""
    texts = [
        None,
        "",
        " \n\t ",
        "𝒳 €5 ✓",
        generate_text(-1, 200_000),
        generate_text(-2, 30),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(-3, 30)),
        (None, generate_text(-4, 30)),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sorted as `tests.tables.tuples` sorts."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
