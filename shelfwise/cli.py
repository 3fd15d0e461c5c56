"""Command-line interface: ``python -m shelfwise JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from shelfwise.plans import (
    catalog,
    encoding,
    features,
    loading,
    models,
    quality,
    related,
    report_run,
    reviewers,
    titles,
)
from shelfwise.session import build_session
from shelfwise.sources.inputs import InputError
from shelfwise.streaming import jobs as streams

JOB_MODULES = (
    loading,
    quality,
    catalog,
    reviewers,
    features,
    related,
    titles,
    encoding,
    models,
    report_run,
    streams,
)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# CLI options keyed by parameter name. A job exposes an option only if its function declares that parameter.
JOB_OPTIONS = {
    "output_dir": (
        "--output",
        {"required": True, "metavar": "FOLDER", "help": "where the job saves its work"},
    ),
    "words": (
        "--words",
        {"nargs": "+", "metavar": "WORD", "help": "the words to find synonyms for"},
    ),
    "feature_count": (
        "--features",
        {"type": int, "metavar": "N", "help": "features per example, if not 12"},
    ),
    "every": (
        "--every",
        {
            "metavar": "INTERVAL",
            "help": "keep running, with a batch every '1 minute' or so",
        },
    ),
    "batch": (
        "--batch",
        {
            "metavar": "NAME",
            "help": "a new name for the input's reviews, such as their date",
        },
    ),
    "partitions": (
        "--partitions",
        {
            "type": int,
            "metavar": "N",
            "help": "tasks that train word vectors, if not 4",
        },
    ),
    "csv_paths": (
        "--csv",
        {
            "type": _pair,
            "nargs": "+",
            "metavar": "NAME=PATH",
            "help": "the CSV files to load",
        },
    ),
    "column_types": (
        "--types",
        {
            "type": _pair,
            "nargs": "+",
            "metavar": "COLUMN=TYPE",
            "help": "not to be inferred",
        },
    ),
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
    job_options: Mapping[str, tuple] = JOB_OPTIONS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the folder of the input tables",
        )
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit has not set one"
        )
        for parameter, (flag, kwargs) in job_options.items():
            if parameter in inspect.signature(job).parameters:
                subparser.add_argument(
                    flag, dest=parameter, default=argparse.SUPPRESS, **kwargs
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    job_options: Mapping[str, tuple] = JOB_OPTIONS,
) -> None:
    """Run the requested job and write its output to ``--result``, or show the first rows if that is omitted."""
    parser = build_parser(modules, job_options)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_options
    }
    try:
        result = discover_jobs(modules)[args.job](
            build_session(args.master), args.input, **job_kwargs
        )
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)
