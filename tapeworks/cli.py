"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin

import pandas as pd
from pyspark.sql import SparkSession

from tapeworks.plans.catalog import Job, get_all_jobs
from tapeworks.session import build_session


def duration(text: str) -> timedelta:
    """Parse a duration such as ``5min`` or ``1h``."""
    return pd.Timedelta(text).to_pytimedelta()


_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    timedelta: duration,
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option per job parameter after the session and data directory.

    Parameters of unsupported types, such as callables, are skipped.
    """
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type, nargs = parameter.annotation, None
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        if get_origin(param_type) is Sequence:
            (param_type,), nargs = get_args(param_type), "+"
        if param_type not in _ARGUMENT_PARSERS:
            continue
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_ARGUMENT_PARSERS[param_type],
            nargs=nargs,
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for the given jobs, defaulting to all market-data jobs."""
    parser = argparse.ArgumentParser("tapeworks", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result there as Parquet"
        )
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
