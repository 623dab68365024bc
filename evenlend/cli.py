"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from evenlend.plans import (
    audits,
    deployment,
    evaluation,
    exploration,
    follow_ups,
    intake,
    mitigation,
    monitoring,
    panel,
    preparation,
    scoring,
    streams,
    studies,
    training,
)
from evenlend.runtime import build_session

JOB_MODULES = (
    intake,
    panel,
    exploration,
    preparation,
    training,
    evaluation,
    audits,
    scoring,
    studies,
    follow_ups,
    mitigation,
    deployment,
    monitoring,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``JOB_MODULES`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="evenlend", description="Credit scoring and fair-lending audits on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result", metavar="PATH", help="write the returned table here as Parquet"
        )
        subparser.add_argument(
            "--master",
            help="such as local[*]; by default the one given to spark-submit",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    if parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    parser.add_argument(
        flag,
        type=next(iter(get_args(parameter.annotation)), parameter.annotation),
        nargs="+" if get_origin(parameter.annotation) is tuple else None,
        required=required,
        default=parameter.default,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    master = options.pop("master")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("evenlend").setLevel(logging.INFO)

    result = job(build_session(master), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(50, truncate=40)
