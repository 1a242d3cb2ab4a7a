"""Command-line interface for running a job: ``python -m fleetlens JOB SOURCE [options]``.

Each job's options are derived from its signature, which keeps the CLI in sync with the library.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, time
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import Period
from fleetlens.operators.retention import FileRule, load_file_rules
from fleetlens.plans.registry import JOBS
from fleetlens.session import build_session
from fleetlens.sinks.output import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options["master"])

    job = JOBS[options["job"]]
    job_kwargs = {}
    for parameter in _get_job_options(job):
        value = options[parameter.name]
        is_table = _get_parameter_type(parameter) is DataFrame and value is not None
        job_kwargs[parameter.name] = spark.read.parquet(value) if is_table else value
    result = job(spark, options["source"], **job_kwargs)

    if options["output_dir"] and "output_dir" not in job_kwargs:
        result = OutputFolder(
            spark, options["output_dir"], options["source"]
        ).write_table(result)
    if options["show"]:
        result.show(options["show"], truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Spark analytics for database fleet telemetry."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", metavar=list(inspect.signature(job).parameters)[1].upper()
        )
        for parameter in _get_job_options(job):
            if parameter.name != "output_dir":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_argument_kwargs(parameter),
                )
        subparser.add_argument("--output-dir", help="the folder for the results")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or the keyword ``now``."""
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


_CONVERTERS = {
    datetime: {"type": moment, "metavar": "TIME|now"},
    time: {"type": time.fromisoformat, "metavar": "HH:MM"},
    Period: {
        "type": Period.parse,
        "metavar": "START..STOP",
        "help": "by when snapshots begin; an end may be empty",
    },
    DataFrame: {"metavar": "PARQUET_PATH"},
    Sequence[FileRule]: {
        "type": load_file_rules,
        "metavar": "CSV_FILE",
        "help": "default: the standard policy",
    },
}


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    return param_type


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    param_type = _get_parameter_type(parameter)
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    # Require time arguments so that a lookback or purge never silently runs against a fixed default date.
    if (
        parameter.default is parameter.empty
        or param_type is datetime
        or isinstance(parameter.default, Period)
    ):
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type in _CONVERTERS:
        return kwargs | _CONVERTERS[param_type]
    if get_origin(param_type) is Sequence:
        return kwargs | {"type": get_args(param_type)[0], "nargs": "*"}
    return kwargs | {"type": param_type}
