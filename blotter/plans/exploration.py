"""Exploratory analysis jobs for incident frequencies and time patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.cluster import materialize, run_concurrently
from blotter.features.enrichment import enrich
from blotter.features.labels import MAX_CLASSES
from blotter.functions.calendar import weekday_number
from blotter.functions.text import address_type
from blotter.operators import contexts
from blotter.operators.counts import (
    get_most_frequent,
    count_by,
    crosstab_levels,
    facet_counts,
    filter_top_categories,
    melt_crosstab,
    with_pareto_stats,
    roll_up_counts,
    wide_crosstab,
    explode_facets,
    explode_scopes,
)
from blotter.operators.selection import (
    filter_not_null,
    filter_categories,
    labelled,
    exclude_categories,
    with_taxonomy,
)
from blotter.operators.summaries import box_stats, with_outliers, with_zscores
from blotter.plans.categories import (
    CATCH_ALL_CATEGORIES,
    DEFAULT_CATEGORIES,
    DEFAULT_COLLAR,
    VIOLENT_CATEGORIES,
    load_collar_taxonomy,
)
from blotter.sources.inputs import Inputs, load
from blotter.sources.outputs import Output, resolve_output_folder

DEFAULT_TOP_N = 10


def category_pareto(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank categories by frequency, with their cumulative share of labelled incidents."""
    return _rank_categories(
        count_by(labelled(load(spark, inputs, "incidents")), "category")
    )


def address_pareto(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank each district's addresses by incident count, with their cumulative share."""
    keys = ["district", "address"]
    counts = count_by(filter_not_null(load(spark, inputs, "incidents"), *keys), *keys)
    return with_pareto_stats(counts, "address", by=["district"]).select(
        *keys,
        address_type(F.col("address")).alias("address_type"),
        "n",
        F.col("rank").alias("address_rank"),
        "cumulative_share",
    )


def chosen_monthly_counts(
    spark: SparkSession, inputs: Inputs, categories: Sequence[str] = DEFAULT_CATEGORIES
) -> DataFrame:
    """Count incidents in `categories`, combined, by year and month to compare seasonality."""
    incidents = filter_categories(
        filter_not_null(load(spark, inputs, "incidents"), "ts"), categories
    )
    return _count_by_calendar(incidents, "year", "month")


def category_monthly_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count incidents by category, year and month, for the trend charts and box plots."""
    incidents = filter_not_null(load(spark, inputs, "incidents"), "category", "ts")
    return _count_by_calendar(incidents, "category", "year", "month")


def violent_time_counts(
    spark: SparkSession, inputs: Inputs, categories: Sequence[str] = VIOLENT_CATEGORIES
) -> DataFrame:
    """Count violent offences by weekday, hour, month and weekday-hour, overall and per category."""
    violent_incidents = filter_categories(load(spark, inputs, "incidents"), categories)
    counts = _count_by_calendar(
        violent_incidents, "category", "weekday_no", "hour", "month"
    )
    facets = {
        "none": [],
        "weekday": ["weekday_no"],
        "hour": ["hour"],
        "month": ["month"],
        "weekday_hour": ["weekday_no", "hour"],
    }
    return facet_counts(explode_scopes(counts), facets, by=["scope"])


def category_year_crosstab(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Cross-tabulate categories by year, excluding catch-all categories.

    Writes the table in wide format and returns it in long format, including zero counts.
    """
    output_folder = resolve_output_folder(spark, output)
    crosstab, years = _pivot_category_by_year(
        load(spark, inputs, "incidents", rejects=output_folder)
    )
    saved_crosstab = output_folder.write("category_by_year", crosstab)
    return melt_crosstab(saved_crosstab, "year", years)


def collar_yearly_totals(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Count white-collar, blue-collar and other offences by year."""
    output_folder = resolve_output_folder(spark, output)
    crosstab, years = _pivot_category_by_year(
        load(spark, inputs, "incidents", rejects=output_folder)
    )
    taxonomy = load_collar_taxonomy(spark, inputs)
    counts = with_taxonomy(
        melt_crosstab(crosstab, "year", years), taxonomy, "collar", DEFAULT_COLLAR
    )
    return roll_up_counts(
        output_folder.write("collar_counts", counts), "collar", "year"
    )


def calendar_box_stats(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Compute box plot statistics of monthly counts for each weekday, calendar month and hour."""
    output_folder = resolve_output_folder(spark, output)
    incidents = load(spark, inputs, "incidents", rejects=output_folder)
    counts = _count_by_calendar(incidents, "year", "month", "weekday_no", "hour")
    monthly_counts = output_folder.write(
        "monthly_counts", _monthly_counts_by_period(counts)
    )
    return box_stats(monthly_counts, ["facet", "period"])


def top_category_year_box_stats(
    spark: SparkSession, inputs: Inputs, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute yearly box plot statistics of monthly counts for the most frequent categories."""
    incidents = labelled(load(spark, inputs, "incidents"))
    counts = _count_by_calendar(incidents, "category", "year", "month")
    return _yearly_box_stats(filter_top_categories(materialize(counts), top))


def seasonal_zscores(
    spark: SparkSession, inputs: Inputs, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute z-scores of the monthly and hourly counts of the most frequent categories."""
    incidents = labelled(load(spark, inputs, "incidents"))
    counts = _count_by_calendar(incidents, "category", "month", "hour")
    return _seasonal_profiles(filter_top_categories(materialize(counts), top))


def daily_context_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count incidents by category, district, part of the day and date."""
    return contexts.daily_counts(load(spark, inputs, "incidents"))


def contexts_to_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the patrol contexts of unlabelled incidents, with each one's labelled incident count."""
    unlabelled_counts = contexts.context_counts(
        load(spark, inputs, "unlabelled_incidents")
    )
    labelled_counts = contexts.context_counts(
        labelled(load(spark, inputs, "incidents"))
    )
    history = labelled_counts.withColumnRenamed("n", "n_labelled")
    return unlabelled_counts.join(
        history, list(contexts.CONTEXT_COLUMNS), "left"
    ).fillna(0, ["n_labelled"])


def dominant_category_by_context(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the category with the highest single-day count in each patrol context."""
    return contexts.dominant_categories(load(spark, inputs, "incidents"))


def yearly_top_counts_export(
    spark: SparkSession, inputs: Inputs, output: Output = None, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Export the top categories' yearly counts to CSV for the trend chart, and read them back.

    The file has an unnamed row-number column followed by Years, Category and count. It has at most
    `top` rows per year, so it is numbered and written in a single partition.
    """
    output_folder = resolve_output_folder(spark, output)
    incidents = labelled(load(spark, inputs, "incidents", rejects=output_folder))
    counts = _count_by_calendar(incidents, "category", "year")
    top_counts = filter_not_null(
        filter_top_categories(materialize(counts), top), "year"
    )
    row_number = F.row_number().over(Window.orderBy("year", "category"))
    export_df = top_counts.select(row_number, "year", "category", "n")
    output_folder.write_csv(
        "yearly_top_counts", export_df.toDF("", "Years", "Category", "count")
    )
    return output_folder.read_csv(
        "yearly_top_counts", "row_no long, year int, category string, n long"
    )


def exploration_report(
    spark: SparkSession, inputs: Inputs, output: Output = None, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Write the exploratory analysis tables and return each top category's peak month and hour.

    All summaries are rolled up from a single aggregation of the incidents.
    """
    output_folder = resolve_output_folder(spark, output)
    incidents = load(spark, inputs, "incidents", rejects=output_folder)
    group_cols = "category", "year", "month", "weekday_no", "hour"
    counts = materialize(_count_by_calendar(incidents, *group_cols))
    top_counts = filter_top_categories(counts, top)
    calendar_stats = box_stats(_monthly_counts_by_period(counts), ["facet", "period"])
    ranking, profiles, *_ = run_concurrently(
        spark,
        [
            lambda: output_folder.write(
                "category_pareto", _rank_categories(labelled(counts))
            ),
            lambda: output_folder.write(
                "seasonal_zscores", _seasonal_profiles(top_counts)
            ),
            lambda: output_folder.write("enriched_incidents", enrich(incidents)),
            lambda: output_folder.write("calendar_box_stats", calendar_stats),
            lambda: output_folder.write(
                "top_category_year_box_stats", _yearly_box_stats(top_counts)
            ),
        ],
    )
    summary = ranking.filter(F.col("category_rank") <= top).select(
        "category", "category_rank", "n", "cumulative_share"
    )
    for facet in ("month", "hour"):
        peaks = get_most_frequent(
            profiles.filter(F.col("facet") == facet), ["category"], "period", "z"
        )
        renamed_peaks = peaks.drop("n").toDF("category", f"peak_{facet}", f"{facet}_z")
        summary = summary.join(renamed_peaks, "category", "left")
    return summary


def _count_by_calendar(incidents: DataFrame, *keys: str) -> DataFrame:
    calendar_cols = {
        "year": F.year("ts"),
        "month": F.month("ts"),
        "hour": F.hour("ts"),
        "weekday_no": weekday_number(F.col("day_of_week")),
    }
    return count_by(incidents.withColumns(calendar_cols), *keys)


def _rank_categories(counts: DataFrame) -> DataFrame:
    rank = F.col("rank").cast("int").alias("category_rank")
    ranked = with_pareto_stats(
        roll_up_counts(counts, "category"), "category", few=MAX_CLASSES
    )
    return ranked.select("category", "n", rank, "share", "cumulative_share")


def _pivot_category_by_year(incidents: DataFrame) -> tuple[DataFrame, list[int]]:
    filtered = exclude_categories(
        filter_not_null(incidents, "ts"), CATCH_ALL_CATEGORIES
    )
    counts = materialize(_count_by_calendar(filtered, "category", "year"))
    years = crosstab_levels(counts, "year")
    return wide_crosstab(counts, "category", "year", years), years


def _monthly_counts_by_period(counts: DataFrame) -> DataFrame:
    periods = {
        "weekday": F.col("weekday_no"),
        "month": F.col("month"),
        "hour": F.col("hour"),
    }
    faceted = explode_facets(filter_not_null(counts, "year"), periods)
    return with_outliers(
        roll_up_counts(faceted, "facet", "period", "year", "month"), ["facet", "period"]
    )


def _yearly_box_stats(counts: DataFrame) -> DataFrame:
    keys = ["category", "year"]
    return box_stats(
        with_outliers(
            roll_up_counts(filter_not_null(counts, "year"), *keys, "month"), keys
        ),
        keys,
    )


def _seasonal_profiles(counts: DataFrame) -> DataFrame:
    faceted = explode_facets(counts, {"month": F.col("month"), "hour": F.col("hour")})
    return with_zscores(
        roll_up_counts(faceted, "category", "facet", "period"), ["category", "facet"]
    )
