"""Job registry for the CLI and for schedulers that launch jobs by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from blotter import plans, streaming

JOB_MODULES = (
    "plans.ingestion",
    "plans.preparation",
    "plans.exploration",
    "plans.maps",
    "plans.subsets",
    "plans.linear",
    "plans.neighbours",
    "plans.bayes",
    "plans.support_vectors",
    "plans.networks",
    "plans.boosting",
    "plans.grading",
    "plans.studies",
    "plans.rescoring",
    "streaming.ingest",
    "streaming.counts",
    "streaming.scoring",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the job modules' public functions taking `(spark, inputs, ...)`."""
    modules = [importlib.import_module(f"{__package__}.{name}") for name in JOB_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "inputs"]
    }


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference query for each job whose result can be specified exactly.

    The queries favour simplicity over scalability. The tests check each job against its query.
    """
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in (plans, streaming)
        for file in sorted(
            (resources.files(package) / "sql").iterdir(), key=lambda f: f.name
        )
    }
