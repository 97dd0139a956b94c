"""Run a job from the command line: `python -m eventfeat JOB --data FOLDER ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from eventfeat.jobs import Job, get_all_jobs
from eventfeat.model.settings import ModelSettings
from eventfeat.session import build_session
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.folders import Location
from eventfeat.sources.schemas import FEEDS

# Job parameters that map directly to CLI options. Each is exposed only for jobs that accept it.
COMMON_OPTIONS: dict[str, dict[str, Any]] = {
    "work_dir": {
        "required": True,
        "help": "folder for saved tables, models and progress",
    },
    "models_dir": {"help": "folder of models that an earlier run saved"},
    "cutoffs": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "cutoffs to build or replace",
    },
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
    "count": {"type": int, "help": "number of rows to list"},
    "tables": {"choices": FEEDS, "nargs": "+", "help": "tables to show"},
    "bases": {"type": int, "nargs": "+", "help": "mask bases to try"},
    "threshold": {
        "type": float,
        "help": "masked total above which a label is an outlier",
    },
    "share": {
        "type": float,
        "help": "share of all clicks above which an account is heavy",
    },
}


def main(
    arguments: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Parse the arguments, run the selected job, and show or write its result."""
    parser = build_parser(jobs)
    args = parser.parse_args(arguments)
    try:
        job_kwargs = _build_job_parameters(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("eventfeat").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    if args.output and Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already, and is left as it is")

    result = args.job(spark, args.data, **job_kwargs)
    if args.output:
        result.write.save(args.output, args.format, header=True)
    else:
        result.show(args.show, truncate=False)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventfeat", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--output", help="new folder to write the result to")
    parser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="format of --output",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")

    job_params = inspect.signature(job).parameters
    for name, option in COMMON_OPTIONS.items():
        if name in job_params:
            parser.add_argument(_to_cli_flag(name), default=argparse.SUPPRESS, **option)
    if "snapshot" in job_params:
        parser.add_argument(
            "--cutoff",
            type=date.fromisoformat,
            default=DEFAULT_SNAPSHOT.cutoff,
            help="first day of the label's month (default: %(default)s)",
        )
        parser.add_argument(
            "--months",
            type=int,
            default=DEFAULT_SNAPSHOT.months,
            help="months of history before the cutoff (default: %(default)s)",
        )
    if "settings" in job_params:
        group = parser.add_argument_group(
            "model settings", inspect.getdoc(ModelSettings)
        )
        for setting in fields(ModelSettings):
            default = setting.default
            arg_type = float if isinstance(default, float) else int
            group.add_argument(
                _to_cli_flag(setting.name),
                type=arg_type,
                default=default,
                help=f"default: {default}",
            )


def _build_job_parameters(args: argparse.Namespace) -> dict[str, Any]:
    arg_values = vars(args)
    job_params = inspect.signature(args.job).parameters
    job_kwargs = {
        name: arg_values[name] for name in COMMON_OPTIONS if name in arg_values
    }
    if "snapshot" in job_params:
        job_kwargs["snapshot"] = Snapshot(args.cutoff, args.months)
    if "settings" in job_params:
        values = {
            setting.name: arg_values[setting.name] for setting in fields(ModelSettings)
        }
        job_kwargs["settings"] = ModelSettings(**values)
    return job_kwargs


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")
