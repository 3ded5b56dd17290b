"""Model evaluation on held-out rows, and selection of the best hyperparameter setting."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.arrays import batch_to_numpy, list_array_to_numpy, batch_by_size
from blotter.cluster import materialize, ship_library, create_small_df
from blotter.functions.levels import decode_level
from blotter.models.classifiers import Classifier
from blotter.models.fitting import PASS_BYTES
from blotter.models.training import CellBlock, TrainingSample, TrainingSet
from blotter.operators.metrics import (
    accuracy_kappa,
    summarize_resample_metrics,
    flag_best_setting,
)

METRICS_KEY = ["setting_no", "resample_no"]


@dataclass(frozen=True)
class SettingComparison:
    """The result of comparing hyperparameter settings.

    `grades` has n_held_out, accuracy, kappa and is_best per setting_no and resample_no.
    `best` is the 0-based index of the best setting in the grid.
    """

    grades: DataFrame
    best: int
    confusion_of_best: DataFrame


def held_out_confusion(
    training: TrainingSet,
    models: Sequence[Sequence[Classifier]],
    model_attrs: Sequence[str] = (),
) -> DataFrame:
    """Return confusion counts per setting and resample (both 1-based), with `model_attrs` columns.

    Scores cells rather than rows, and batches the models so each pass stays within its byte budget.
    """
    indexed_models = [
        (resample, model) for fits in models for resample, model in enumerate(fits)
    ]
    count_fns = (
        partial(_count_held_out_confusion, batch)
        for batch in batch_by_size(indexed_models, PASS_BYTES)
    )
    counts = np.array(
        [matrix for count_fn in count_fns for matrix in training.total(count_fn)]
    )
    attr_values = {
        name: [[getattr(model, name) for model in fits] for fits in models]
        for name in model_attrs
    }
    return build_confusion_table(
        training, counts.reshape(len(models), -1, *counts.shape[1:]), **attr_values
    )


def training_confusion(sample: TrainingSample, model: Classifier) -> DataFrame:
    """Return a model's confusion counts on its training rows."""
    resample = sample.index
    counts = sample.training.total(
        lambda block: _compute_block_confusion(model, block.drawn[resample], block)
    )
    return build_confusion_table(sample.training, counts[None, None]).drop(*METRICS_KEY)


def compare_settings(
    confusion: DataFrame,
    n_settings: int,
    resamples: int,
    pruned: Mapping[int, int] | None = None,
) -> SettingComparison:
    """Evaluate every setting on every resample and select the highest mean accuracy.

    Ties go to the first setting. `pruned` maps the index of each setting that was stopped early
    to the number of resamples it completed; those settings cannot be selected.
    """
    pruned = pruned or {}
    fit_keys = [
        (s + 1, r + 1)
        for s in range(n_settings)
        for r in range(pruned.get(s, resamples))
    ]
    group_columns = confusion.drop("predicted", "observed", "n").columns
    metrics = materialize(
        create_small_df(
            confusion.sparkSession, fit_keys, "setting_no int, resample_no int"
        )
        .join(accuracy_kappa(confusion, group_columns), METRICS_KEY, "left")
        .fillna(0, ["n", "n_right"])
    )
    completed = summarize_resample_metrics(metrics, ["setting_no"]).filter(
        F.col("resamples") == resamples
    )
    best_row = flag_best_setting(completed, "setting_no").filter("is_best").first()
    best_no = best_row.setting_no if best_row else 1
    is_best = F.col("setting_no") == best_no
    return SettingComparison(
        metrics.withColumnRenamed("n", "n_held_out").withColumn("is_best", is_best),
        best_no - 1,
        confusion.filter(is_best),
    )


def held_out_predictions(
    training: TrainingSet, models: Sequence[Classifier]
) -> DataFrame:
    """Return id, resample_no, observed, predicted and p_predicted per held-out row and resample."""
    ship_library(training.spark)
    design = training.design
    resamples = training.resamples
    sc = training.spark.sparkContext
    encoded_df = design.encode(resamples.rows).select(
        "id", "category", "draws", *design.encoded
    )
    scored_dfs = [
        encoded_df.mapInArrow(
            partial(
                _score_held_out,
                sc.broadcast(model_batch),
                design.encoded,
                resamples.count,
            ),
            "id long, category string, resample_no int, number int, p_predicted double",
        )
        for model_batch in batch_by_size(enumerate(models), PASS_BYTES)
    ]
    scored = reduce(DataFrame.union, scored_dfs)
    return scored.select(
        "id",
        "resample_no",
        F.col("category").alias("observed"),
        decode_level(F.col("number"), training.classes).alias("predicted"),
        "p_predicted",
    )


def build_confusion_table(
    training: TrainingSet, counts: np.ndarray, **model_attrs: Sequence
) -> DataFrame:
    """Convert counts indexed by setting, resample, predicted and observed class to long format.

    Each of `model_attrs` adds a column, with values indexed by setting and resample.
    """
    setting, resample, predicted, observed = nonzero_indices = np.nonzero(counts)
    classes = pa.array(training.classes)
    columns = {
        "setting_no": pa.array(setting + 1, pa.int32()),
        "resample_no": pa.array(resample + 1, pa.int32()),
        "predicted": classes.take(predicted),
        "observed": classes.take(observed),
        "n": counts[nonzero_indices].astype(np.int64),
        **{
            name: np.array(values)[setting, resample]
            for name, values in model_attrs.items()
        },
    }
    return training.spark.createDataFrame(pa.table(columns))


def _count_held_out_confusion(
    models: list[tuple[int, Classifier]], block: CellBlock
) -> list[np.ndarray]:
    return [
        _compute_block_confusion(model, block.held_out[resample], block)
        for resample, model in models
    ]


def _compute_block_confusion(
    model: Classifier, row_counts: np.ndarray, block: CellBlock
) -> np.ndarray:
    """Return the (predicted, observed) confusion matrix, weighting each entry by `row_counts`."""
    n_classes = block.n_classes
    entries = np.flatnonzero(row_counts)
    if not len(entries):
        return np.zeros((n_classes, n_classes))
    cells, inverse = np.unique(block.cell[entries], return_inverse=True)
    flat_indices = (
        model.winners(model.scores(block.codes[cells]))[inverse] * n_classes
        + block.label[entries]
    )
    return np.bincount(flat_indices, row_counts[entries], n_classes**2).reshape(
        n_classes, n_classes
    )


def _score_held_out(
    models: Broadcast,
    encoded: list[str],
    resamples: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch_to_numpy(batch, encoded)
        draws = list_array_to_numpy(batch["draws"], resamples)
        for resample, model in models.value:
            held_out_rows = np.flatnonzero(draws[:, resample] == 0)
            if not len(held_out_rows):
                continue
            scores = model.scores(codes[held_out_rows])
            predicted = model.winners(scores)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(held_out_rows),
                    "category": batch["category"].take(held_out_rows),
                    "resample_no": np.full(len(held_out_rows), resample + 1, np.int32),
                    "number": (predicted + 1).astype(np.int32),
                    "p_predicted": model.outputs(scores)[
                        np.arange(len(held_out_rows)), predicted
                    ],
                }
            )
