"""Jobs that derive, validate and profile model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import create_small_df
from blotter.features import enrichment
from blotter.features.indicators import IndicatorDesign, compute_level_coverage
from blotter.features.labels import with_label_codes
from blotter.features.scaling import PLACE_AND_TIME, Scaler, finite_values
from blotter.functions.text import sanitize_identifier
from blotter.models.resampling import single_class_resamples
from blotter.models.training import TrainingSet
from blotter.operators.selection import union_incident_sources
from blotter.operators.summaries import profile
from blotter.sources.inputs import Inputs, load
from blotter.sources.outputs import Output, resolve_output_folder


def enrich_incidents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add the calendar labels, weekend flag and address type used by reports and models."""
    incidents = union_incident_sources(*_load_incident_tables(spark, inputs))
    return _select_added_columns(
        incidents, enrichment.enrich(incidents), "source", "id"
    )


def calendar_numbers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive numeric calendar columns and the timestamp rounded to the nearest date."""
    incidents = load(spark, inputs, "incidents")
    return _select_added_columns(
        incidents, enrichment.with_calendar_numbers(incidents), "id"
    )


def context_tokens(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive calendar tokens, day part and grid cell for each unlabelled incident."""
    unlabelled = load(spark, inputs, "unlabelled_incidents")
    enriched = enrichment.with_grid_cell(enrichment.with_tokens(unlabelled))
    return _select_added_columns(unlabelled, enriched, "id")


def finite_feature_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assemble location and time features into an array with no missing or infinite values."""
    incidents = load(spark, inputs, "incidents")
    return _select_added_columns(
        incidents, enrichment.with_finite_features(incidents), "id"
    )


def label_codes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Encode each incident's category as a class index and as a valid column name."""
    encoded = with_label_codes(
        load(spark, inputs, "incidents").select("id", "category")
    )
    return encoded.withColumn("safe_label", sanitize_identifier(F.col("category")))


def onehot_design(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """One-hot encode both incident tables using a design fitted on the labelled incidents.

    Each row holds the active column index for each block. Also writes the design's column names.
    """
    incidents, unlabelled = _load_incident_tables(spark, inputs)
    design = IndicatorDesign.fit(incidents)
    column_names = create_small_df(
        spark, enumerate(design.names), "column_index int, name string"
    )
    resolve_output_folder(spark, output).write(
        "design_columns", column_names.coalesce(1)
    )
    indices = [
        index.alias(f"{block}_index") for block, index in design.indices().items()
    ]
    encoded = design.encode(union_incident_sources(incidents, unlabelled))
    return encoded.select("source", "id", *indices, F.lit(design.width).alias("width"))


def treatment_design(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Dummy-encode weekday and district without reference levels, keeping coordinates and hour."""
    incidents, unlabelled = _load_incident_tables(spark, inputs)
    design = IndicatorDesign.fit_treatment(incidents)
    indicators = design.indicators().alias("indicators")
    encoded = design.encode(union_incident_sources(incidents, unlabelled))
    return encoded.select(
        "source", "id", indicators, "x", "y", F.hour("ts").alias("hour")
    )


def standardize_features(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Fit and save a scaler on labelled incidents, and z-score location and time in both tables."""
    incidents, unlabelled = _load_incident_tables(spark, inputs)
    scaler = Scaler.fit(incidents)
    resolve_output_folder(spark, output).write(
        "scaler", scaler.to_table(spark).coalesce(1)
    )
    zscores = [
        zscore.alias(f"{feature}_z") for feature, zscore in scaler.zscores().items()
    ]
    return union_incident_sources(incidents, unlabelled).select(
        "source", "id", *zscores
    )


def level_coverage_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the categorical levels and their proportions in both tables before scoring."""
    return compute_level_coverage(*_load_incident_tables(spark, inputs))


def column_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute missing counts, exact quartiles, mean and range of both tables' numeric features."""
    tables = dict(zip(("labelled", "unlabelled"), _load_incident_tables(spark, inputs)))
    return profile(tables, finite_values(PLACE_AND_TIME))


def pca_variance_shares(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the explained variance of each principal component of the scaled design matrix."""
    with TrainingSet.of(
        single_class_resamples(load(spark, inputs, "incidents"))
    ) as training:
        variances = training.moments[0].principal_variances()
    percents = 100 * variances / variances.sum()
    return create_small_df(
        spark,
        zip(range(1, len(variances) + 1), variances, percents, percents.cumsum()),
        "component int, variance double, percent_variance double, cumulative_percent double",
    )


def _load_incident_tables(
    spark: SparkSession, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    return load(spark, inputs, "incidents"), load(spark, inputs, "unlabelled_incidents")


def _select_added_columns(
    original_df: DataFrame, enriched_df: DataFrame, *key_cols: str
) -> DataFrame:
    return enriched_df.select(
        *key_cols,
        *[name for name in enriched_df.columns if name not in original_df.columns],
    )
