"""Command-line interface for running the full study, selected stages or a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame

from cohortkit.plans import (
    embedding,
    evaluation,
    features,
    records,
    reports,
    scoring,
    study,
    training,
    tuning,
)
from cohortkit.session import build_session
from cohortkit.sources.outputs import OutputFolder
from cohortkit.streaming import models as model_streams
from cohortkit.streaming import monitoring
from cohortkit.streaming import records as record_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    records,
    features,
    training,
    tuning,
    scoring,
    evaluation,
    reports,
    embedding,
    study,
    record_streams,
    monitoring,
    model_streams,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in `modules` that require only a Spark session and an input path."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    parser = _build_parser(modules)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, ValueError, study.StageFailed) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return (
        not func.__name__.startswith("_")
        and len(required) == 2
        and required[0] == "spark"
    )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    jobs = discover_jobs(modules)
    parser = argparse.ArgumentParser(
        prog="cohortkit", description="Run data jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe every job").set_defaults(
        command=partial(_list_jobs, jobs)
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="a name from `list`"
    )
    run_parser.add_argument(
        "input",
        help="the data folder, or the records for a job that reads nothing else",
    )
    run_parser.add_argument(
        "--output", help="the folder for the job's tables and reports"
    )
    run_parser.set_defaults(command=partial(_run_job, jobs))
    if study not in modules:
        return parser

    study_parser = subparsers.add_parser(
        "study", help="run the study from raw records to the final comparison"
    )
    study_parser.add_argument(
        "input", help="a ;-separated file, a Parquet table or a data folder"
    )
    study_parser.add_argument(
        "output", help="the folder that gets the subfolder `study`"
    )
    study_parser.add_argument("--skip-embedding", action="store_true")
    study_parser.add_argument("--skip-diagnostics", action="store_true")
    study_parser.add_argument(
        "--extra-column",
        action="append",
        default=[],
        help="a further feature; may be repeated",
    )
    study_parser.add_argument(
        "--resume",
        action="store_true",
        help="finish the latest run instead of starting one",
    )
    study_parser.add_argument(
        "--stage",
        action="append",
        help="run only this stage in the latest run; may be repeated",
    )
    study_parser.set_defaults(command=_run_study)
    return parser


def _list_jobs(named: Mapping[str, Job], _: argparse.Namespace) -> None:
    for name, job in named.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(named: Mapping[str, Job], options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    job = named[options.job]
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, options.input, output=options.output)
    else:
        result_df = job(spark, options.input)
        if options.output:
            result_df = OutputFolder(spark, options.output).write_table(
                f"{options.job}.parquet", result_df
            )
    result_df.show()


def _run_study(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    extra_columns = options.extra_column
    if options.stage:
        study.Study.open(
            spark, options.input, options.output, extra_columns=extra_columns
        ).run(options.stage, redo=True)
        return
    flags = {
        name: getattr(options, name)
        for name in ("skip_embedding", "skip_diagnostics", "resume")
    }
    leaderboard_df = study.run_full_study(
        spark, options.input, options.output, extra_columns=extra_columns, **flags
    )
    leaderboard_df.orderBy("position").show(truncate=False)
