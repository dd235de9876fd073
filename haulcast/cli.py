"""The command line: ``python -m haulcast JOB --data-dir IN --output-dir OUT``.

A job's options are the keyword arguments of its function, so the two cannot drift apart.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from haulcast.errors import HaulcastError
from haulcast.functions.months import Month
from haulcast.jobs import all_jobs
from haulcast.runtime import start_session
from haulcast.sources.releases import publishing

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Month: Month.parse,
}
_REQUIRED_OPTIONS = ("data_dir", "output_dir")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print the first rows of its result. Return exit code 1 if it raises ``HaulcastError``."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = all_jobs()[args["job"].replace("-", "_")]
    try:
        job_kwargs = {
            param.name: _resolve_option_value(param, args)
            for param in _get_job_parameters(job)
        }
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("haulcast").setLevel(logging.INFO)
    spark = start_session()
    try:
        result_df = job(spark, **job_kwargs)
        if "output_dir" not in job_kwargs and args["output_dir"]:
            with publishing(spark, args["output_dir"]) as release:
                result_df = release.write_table(job.__name__, result_df)
        result_df.show(args["show"], truncate=40)
    except HaulcastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "haulcast", description="Audit, explore, model and price truck loads on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=description
        )
        for param in _get_job_parameters(job):
            _add_option(subparser, param.name, param.annotation, param.default)
        if all(param.name != "output_dir" for param in _get_job_parameters(job)):
            subparser.add_argument(
                "--output-dir", help="also publish the result there as a Parquet table"
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many result rows to print (default: 20)",
        )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "spark"
    ]


def _is_option_group(default: Any) -> bool:
    """Check for a config dataclass (e.g. a time split or forest sizes) that expands to one option per field."""
    return dataclasses.is_dataclass(default) and type(default) not in _PARSERS


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    value_type = (*get_args(annotation), annotation)[0]
    if name in _REQUIRED_OPTIONS:
        parser.add_argument(flag, required=True)
    elif default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif _is_option_group(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif get_origin(annotation) is tuple:
        parser.add_argument(flag, type=_PARSERS[value_type], nargs="+", default=default)
    elif not isinstance(default, dict):
        parser.add_argument(
            flag, type=_PARSERS[value_type], default=default, help=f"default: {default}"
        )


def _resolve_option_value(param: inspect.Parameter, args: dict[str, Any]) -> Any:
    if _is_option_group(param.default):
        return type(param.default)(
            **{
                field.name: args[field.name]
                for field in dataclasses.fields(param.default)
            }
        )
    return args.get(param.name, param.default)
