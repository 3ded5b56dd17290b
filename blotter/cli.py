"""Command-line interface for running a job by name."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from blotter.catalog import jobs
from blotter.session import build_session
from blotter.sources.inputs import has_input
from blotter.sources.outputs import resolve_output_folder
from blotter.sources.schemas import TABLE_SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    registry = jobs()
    parser = _build_parser(registry)
    args = parser.parse_args(argv)
    job = registry[args.job]
    if unknown := dict(args.input).keys() - TABLE_SCHEMAS.keys():
        parser.error(
            f"no input is called {min(unknown)}; there are {', '.join(TABLE_SCHEMAS)}"
        )
    try:
        options = _parse_options(job, dict(args.set))
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master)
    inputs = _discover_tables(spark, args.data) | dict(args.input)
    output = resolve_output_folder(spark, args.output)
    if "output" in inspect.signature(job).parameters:
        options["output"] = output
    output.write("result", job(spark, inputs, **options)).show(truncate=40)


def _build_parser(registry: Mapping[str, Callable]) -> argparse.ArgumentParser:
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in registry.items()
    )
    parser = argparse.ArgumentParser(
        prog="blotter",
        description="Run one job. Its main table is written to OUTPUT/result.",
        epilog="jobs:\n" + "\n".join(sorted(job_help)),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    repeatable = {"action": "append", "default": [], "type": _assignment}
    parser.add_argument("job", choices=registry, metavar="JOB")
    parser.add_argument(
        "--data", help="a folder that holds each input table as NAME.parquet"
    )
    parser.add_argument(
        "--input",
        metavar="NAME=SOURCE",
        help="one input: Parquet, CSV or zip files, or table:CATALOG_NAME",
        **repeatable,
    )
    parser.add_argument("--output", required=True, help="the folder to write to")
    parser.add_argument(
        "--set", metavar="OPTION=JSON", help="a parameter of the job", **repeatable
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _discover_tables(spark: SparkSession, data_dir: str | None) -> dict[str, str]:
    table_names = [
        name for name in TABLE_SCHEMAS if data_dir and has_input(spark, data_dir, name)
    ]
    return {name: f"{data_dir}/{name}.parquet" for name in table_names}


def _parse_options(job: Callable, raw_options: Mapping[str, str]) -> dict[str, Any]:
    """Parse job options as JSON, falling back to plain text.

    If the default is a dataclass, such as a grid, a JSON object overrides the fields it names.
    """
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {}
    for name, text in raw_options.items():
        if name not in parameters:
            raise ValueError(f"{job.__name__} has no option {name}")
        try:
            value = json.loads(text)
        except json.JSONDecodeError:
            value = text
        default = parameters[name].default
        if dataclasses.is_dataclass(default):
            value = dataclasses.replace(default, **value)
        options[name] = value
    return options
