"""Save and load fitted models, together with their designs, for later scoring.

A model is stored as JSON alongside a NumPy archive of its arrays. Unlike unpickling, loading a
model executes no code from the file.
"""

from __future__ import annotations

import dataclasses
import io
import json
from collections.abc import Mapping
from typing import Any

import numpy as np

from blotter import files
from blotter.features.binning import BinnedDesign
from blotter.features.indicators import Factor, Factors, IndicatorDesign
from blotter.features.scaling import Scaler
from blotter.models.bayes import KernelBayes, QuadraticClassifier
from blotter.models.classifiers import Classifier, LinearClassifier
from blotter.models.discriminant import MixtureClassifier
from blotter.models.kernel_svm import KernelDesign
from blotter.models.neural import Network
from blotter.models.trees import Booster
from blotter.sources.outputs import OutputFolder

MODEL_NAME = "model"

_DESIGN_TYPES = (BinnedDesign, Factor, Factors, IndicatorDesign, KernelDesign, Scaler)
_MODEL_TYPES = (
    Booster,
    KernelBayes,
    LinearClassifier,
    MixtureClassifier,
    Network,
    QuadraticClassifier,
)
_TYPES_BY_NAME = {cls.__name__: cls for cls in (*_DESIGN_TYPES, *_MODEL_TYPES)}


def save_model(output: OutputFolder, model: Classifier, name: str = MODEL_NAME) -> None:
    arrays: dict[str, np.ndarray] = {}
    model_json = json.dumps(_serialize(model, arrays))
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    with output.publishing(name) as path:
        files.create(output.spark, f"{path}/model.json", model_json.encode())
        files.create(output.spark, f"{path}/arrays.npz", buffer.getvalue())


def load_model(output: OutputFolder, name: str = MODEL_NAME) -> Classifier:
    path = output.current(name).path
    with np.load(io.BytesIO(files.read(output.spark, f"{path}/arrays.npz"))) as arrays:
        return _deserialize(
            json.loads(files.read(output.spark, f"{path}/model.json")), arrays
        )


def _serialize(value: Any, arrays: dict[str, np.ndarray]) -> Any:
    if isinstance(value, np.ndarray):
        arrays[name := f"array_{len(arrays)}"] = value
        return {"array": name}
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {"type": type(value).__name__, **_serialize(fields, arrays)}
    if isinstance(value, Mapping):
        return {"items": {key: _serialize(item, arrays) for key, item in value.items()}}
    if isinstance(value, (list, tuple)):
        return [_serialize(item, arrays) for item in value]
    return value


def _deserialize(value: Any, arrays: Mapping[str, np.ndarray]) -> Any:
    if isinstance(value, list):
        return [_deserialize(item, arrays) for item in value]
    if not isinstance(value, dict):
        return value
    if "array" in value:
        return arrays[value["array"]]
    items = {key: _deserialize(item, arrays) for key, item in value["items"].items()}
    return _TYPES_BY_NAME[value["type"]](**items) if "type" in value else items
