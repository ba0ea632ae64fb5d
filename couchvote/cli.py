"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from couchvote.models.settings import STANDARD, Settings
from couchvote.plans import (
    exploration,
    fitting,
    groups,
    ingestion,
    list_quality,
    maintenance,
    ml_pipelines,
    model_quality,
    recommendations,
    splits,
    strategies,
    streams,
    training,
)
from couchvote.runtime import build_session

_MODULES = (
    groups,
    exploration,
    ingestion,
    splits,
    fitting,
    training,
    ml_pipelines,
    recommendations,
    strategies,
    list_quality,
    model_quality,
    maintenance,
    streams,
)


def jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` keyword arguments for a parameter from its type annotation."""
    annotation = parameter.annotation

    def settings(text: str) -> Settings:
        return replace(parameter.default, **json.loads(text))

    def grid(text: str) -> Sequence[Settings]:
        return STANDARD.grid(json.loads(text))

    if annotation is Settings:
        return {
            "type": settings,
            "help": f"JSON that overrides {parameter.default.describe()}",
        }
    if annotation == Sequence[Settings]:
        return {
            "type": grid,
            "help": 'JSON such as {"penalty": [0.02, 0.1]}; default: full grid',
        }
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"help": f"default: {parameter.default}"}
    if get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    return {**kwargs, "type": next(iter(get_args(annotation)), annotation)}


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        "couchvote", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_argparse_kwargs(parameter)
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one job from ``modules``, then write its result to Parquet or show the first rows."""
    args = vars(build_parser(modules).parse_args(argv))
    job = jobs(modules)[args.pop("job")]
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("couchvote").setLevel(logging.INFO)
    result = job(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
