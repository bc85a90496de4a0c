"""The command line: ``python -m townledger JOB INPUT_DIR [--output-dir DIR] [job options]``.

Every public function of the job modules is a command, and its keyword arguments are the options.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from townledger.errors import CommitConflict, InputError
from townledger.plans import (
    bridges,
    codes,
    corrections,
    dashboard,
    financing,
    intake,
    marts,
    peers,
    predictions,
    quality,
    rankings,
    structure,
    trends,
)
from townledger.session import build_session
from townledger.sources.store import Store
from townledger.streaming import jobs as streams

JOB_MODULES = (
    dashboard,
    marts,
    bridges,
    rankings,
    trends,
    structure,
    financing,
    codes,
    quality,
    intake,
    corrections,
    peers,
    predictions,
    streams,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run a job, print the first rows of its result and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("input_dir")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("townledger").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    job = jobs[job_name]
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    output_dir = None if job_writes_output else options.pop("output_dir")
    try:
        result_df = job(spark, data_dir, **options)
        if output_dir:
            result_df = Store(spark, output_dir).publish(job_name, result_df)
    except (InputError, CommitConflict) as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    if num_rows:
        result_df.show(num_rows, truncate=False)
    return 0


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "townledger", description="Municipal budget analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--output-dir", help="the folder in which the result is published"
        )
        subparser.add_argument(
            "--master", help="a Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter annotated as ``T``, ``T | None`` or ``Sequence[T]``."""
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=value_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )
