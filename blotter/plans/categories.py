"""Category groupings used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.cluster import create_small_df
from blotter.sources.inputs import Inputs, has_input, load

# Offences against the person.
VIOLENT_CATEGORIES = ("ASSAULT", "ROBBERY", "SEX OFFENSES FORCIBLE")

# Categories too generic to map to an offence type.
CATCH_ALL_CATEGORIES = ("OTHER OFFENSES", "NON-CRIMINAL", "WARRANTS")

# Default for jobs with configurable categories: one rare and one common category.
DEFAULT_CATEGORIES = ("SUICIDE", "LARCENY/THEFT")

# Fallback mapping from offence type to categories, used when no `categories` table is provided.
CATEGORIES_BY_COLLAR = {
    "WHITE COLLAR": (
        "BAD CHECKS",
        "BRIBERY",
        "EMBEZZLEMENT",
        "EXTORTION",
        "FORGERY/COUNTERFEITING",
        "FRAUD",
        "SUSPICIOUS OCC",
    ),
    "BLUE COLLAR": (
        "ARSON",
        "ASSAULT",
        "DISORDERLY CONDUCT",
        "DRIVING UNDER THE INFLUENCE",
        "KIDNAPPING",
        "LARCENY/THEFT",
        "LIQUOR LAWS",
        "RECOVERED VEHICLE",
        "ROBBERY",
        "STOLEN PROPERTY",
        "TRESPASS",
        "VANDALISM",
        "VEHICLE THEFT",
    ),
}
DEFAULT_COLLAR = "OTHER"


def load_collar_taxonomy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the `category` to `collar` lookup table, falling back to the built-in mapping."""
    if has_input(spark, inputs, "categories"):
        return load(spark, inputs, "categories")
    rows = [
        (category, collar)
        for collar, categories in CATEGORIES_BY_COLLAR.items()
        for category in categories
    ]
    return create_small_df(spark, rows, "category string, collar string")
