"""Streaming inference on unlabelled incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.features.indicators import PATROL_CONTEXT
from blotter.models.bayes import categorical_bayes
from blotter.models.classifiers import predict
from blotter.models.fitting import fit
from blotter.models.resampling import whole
from blotter.models.storage import MODEL_NAME, load_model, save_model
from blotter.models.training import TrainingSet
from blotter.operators.contexts import with_context_columns
from blotter.operators.selection import filter_not_null
from blotter.sources.inputs import Inputs, load, load_stream
from blotter.sources.outputs import Output, resolve_output_folder
from blotter.streaming.running import run_stream

PREDICTIONS_TABLE = "predictions"


def stream_bayes_scoring(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append a predicted category for each incoming incident, using a saved naive Bayes model.

    The model is trained and saved on the first run, so predictions are consistent across restarts.
    The file sink's metadata log guarantees exactly-once output.
    """
    out = resolve_output_folder(spark, output)
    if out.latest(MODEL_NAME) is None:
        incidents = load(spark, inputs, "incidents", rejects=out)
        training_df = with_context_columns(
            filter_not_null(incidents, "category", "district", "ts")
        )
        with TrainingSet.of(whole(training_df), PATROL_CONTEXT) as training_set:
            save_model(out, fit(training_set, categorical_bayes)[0])
    unlabelled_stream = load_stream(
        spark, inputs, "unlabelled_incidents", files_per_batch
    )
    predictions = predict(
        load_model(out), with_context_columns(unlabelled_stream)
    ).select("id", "predicted", F.col("p_predicted").alias("probability"))
    writer = predictions.writeStream.format("parquet").option(
        "path", f"{out.path}/{PREDICTIONS_TABLE}"
    )
    run_stream(writer, out, PREDICTIONS_TABLE, every)
    return out.read_appended(PREDICTIONS_TABLE, predictions.schema)
