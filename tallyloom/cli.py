"""Command-line interface: `python -m tallyloom <job> --<parameter> <value> ...`.

Every job is a function in `tallyloom.jobs`, and its options are that function's parameters.
"""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType
from typing import Annotated, Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from tallyloom.jobs import (
    activity,
    backfill,
    fans,
    ingest,
    leaderboards,
    live_boards,
    live_windows,
    model_selection,
    prediction,
    quarantine,
    reports,
    retraining,
    serving,
    split,
    tables,
    topics,
    training,
    words,
)
from tallyloom.jobs.common import Report
from tallyloom.session import get_session
from tallyloom.sources.files import Paths

_JOB_MODULES = (
    words,
    fans,
    ingest,
    topics,
    leaderboards,
    live_boards,
    live_windows,
    backfill,
    quarantine,
    activity,
    tables,
    split,
    training,
    model_selection,
    retraining,
    prediction,
    serving,
    reports,
)


def find_jobs() -> dict[str, Callable[..., Report]]:
    """Find the public functions that return a `Report`, keyed by command name."""
    return {
        name.replace("_", "-"): function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function).get("return") is Report
    }


def _get_job_parameters(job: Callable[..., Report]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _get_argparse_kwargs(hint: Any) -> dict[str, Any]:
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin is Annotated or hint == Paths:
        return {"nargs": "+", "metavar": "PATH"}
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", "type": type_args[0]}
    if NoneType in type_args:
        return _get_argparse_kwargs(type_args[0])
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if hint is date else hint}


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(hint):
        for field_name, field_hint in get_type_hints(hint).items():
            _add_option(parser, field_name, field_hint, getattr(default, field_name))
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, **_get_argparse_kwargs(hint))
    else:
        parser.add_argument(
            flag,
            default=default,
            help="default: %(default)s",
            **_get_argparse_kwargs(hint),
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, given: dict[str, Any]
) -> Any:
    hint = parameter.annotation
    if dataclasses.is_dataclass(hint):
        return hint(
            **{field.name: given[field.name] for field in dataclasses.fields(hint)}
        )
    if get_origin(hint) is Annotated:
        reader = get_args(hint)[1]
        return reader(spark, given[parameter.name])
    return given[parameter.name]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its metrics as JSON."""
    args = vars(build_parser().parse_args(argv))
    job = args["job"]
    spark = get_session(f"tallyloom {job.__name__}")
    report = job(
        spark,
        *(
            _resolve_argument(spark, parameter, args)
            for parameter in _get_job_parameters(job)
        ),
    )
    print(json.dumps(report.figures))
