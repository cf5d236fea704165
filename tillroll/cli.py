"""Command-line interface: ``python -m tillroll JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from tillroll.jobs import JOBS
from tillroll.plans.deployment import DEPLOYED, deploy_approved_runs
from tillroll.plans.drops import STARTS
from tillroll.plans.release import release_end_to_end
from tillroll.plans.run_records import gate_model_metrics
from tillroll.session import build_session
from tillroll.sources.run_records import DEFAULT_RUN_ID
from tillroll.sources.tables import InputError, write_table
from tillroll.streaming.runner import Pace

EXIT_REJECTED = 1
EXIT_BAD_INPUT = 2


def _get_job_parameters(job: Callable) -> Mapping[str, inspect.Parameter]:
    return inspect.signature(job).parameters


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser(jobs: Sequence[Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the options that job accepts."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        add = subparser.add_argument
        add("--input", required=True, help="the folder that holds the input tables")
        add("--output", required=True, help="the folder to write to")
        add(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print N rows of the result",
        )
        add(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting: KEY=VALUE",
        )
        if "model_dir" in _get_job_parameters(job):
            add(
                "--model",
                dest="model_dir",
                help="the model folder (default: the input folder)",
            )
        if "since" in _get_job_parameters(job):
            add(
                "--since",
                type=date.fromisoformat,
                help="replace only the months from this day's",
            )
        if "start" in _get_job_parameters(job):
            add(
                "--start",
                choices=STARTS,
                default=STARTS[0],
                help="what the input folder holds",
            )
        if trigger_param := _get_job_parameters(job).get("pace"):
            add(
                "--every",
                help="keep running, looking for new files this often, e.g. '1 minute'",
            )
            add(
                "--files-per-batch",
                type=int,
                default=trigger_param.default.files_per_batch,
            )
        if job is gate_model_metrics:
            add(
                "--run-id",
                type=int,
                default=DEFAULT_RUN_ID,
                help="the run that sets the exit status",
            )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it takes no ``out_dir``, write its result under the job's name."""
    available_kwargs = {**vars(args), "out_dir": args.output}
    if "every" in available_kwargs:
        available_kwargs["pace"] = Pace(args.every, args.files_per_batch)
    job_kwargs = {
        name: available_kwargs[name]
        for name in _get_job_parameters(args.job)
        if name in available_kwargs
    }
    result_df = args.job(spark, args.input, **job_kwargs)
    if "out_dir" in job_kwargs:
        return result_df
    return write_table(result_df, args.output, args.job.__name__)


def is_rejected(result_df: DataFrame, args: argparse.Namespace) -> bool:
    """Return whether a gating job did not approve the model. An empty result counts as rejected."""
    if args.job is deploy_approved_runs:
        return result_df.agg(max_by("decision", "run_id")).first()[0] != DEPLOYED
    if args.job is gate_model_metrics:
        result_df = result_df.filter(col("run_id") == args.run_id)
    elif args.job is not release_end_to_end:
        return False
    return result_df.filter("approved").isEmpty()


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> int:
    """Run one of the jobs and return the exit status."""
    args = build_parser(jobs).parse_args(argv)
    spark = build_session(f"tillroll {args.job.__name__}", dict(args.conf))
    try:
        result_df = run_job(spark, args)
    except InputError as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    if args.show:
        result_df.show(args.show)
    if is_rejected(result_df, args):
        print("tillroll: the model is not approved", file=sys.stderr)
        return EXIT_REJECTED
    return 0
