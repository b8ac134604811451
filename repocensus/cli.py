"""Command-line interface that exposes each job as a subcommand, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException

from repocensus.jobs import discover_jobs, get_job_summary
from repocensus.session import build_session
from repocensus.sources.sinks import WRITERS
from repocensus.streaming.runner import Pace


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    if default is inspect.Parameter.empty:
        subparser.add_argument(parameter.name)
    elif isinstance(default, Pace):
        subparser.add_argument(
            "--files-per-batch", type=int, default=default.files_per_batch
        )
        subparser.add_argument(
            "--interval",
            help="keep running and look for new files this often, such as '1 minute'",
        )
    else:
        arg_type = int if parameter.annotation.startswith("int") else str
        help_text = None if default is None else "default: %(default)s"
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=arg_type,
            default=default,
            help=help_text,
        )


def build_parser(
    jobs: Mapping[str, Callable] | None = None, program: str = "repocensus"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_jobs()).items()):
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result into this folder instead of showing it",
        )
        subparser.add_argument("--save-as", choices=WRITERS, default="parquet")
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or build_parser()
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job, output_dir, output_format = (
        arguments.pop(name) for name in ("job", "save", "save_as")
    )
    if "interval" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("files_per_batch"), arguments.pop("interval")
        )
    try:
        result_df = job(build_session(), **arguments)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if output_dir:
        WRITERS[output_format](
            result_df, f"{output_dir}/{job.__name__}.{output_format}"
        )
    else:
        result_df.show(truncate=60)
