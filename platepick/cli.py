"""Command-line interface: ``python -m platepick <job> <location> [options]``.

Arguments and help text are generated from each job's signature and docstring, so they stay in sync with the code.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Mapping, Sequence

from platepick.errors import PlatepickError
from platepick.jobs import Job, discover_jobs, get_job_summary
from platepick.session import create_session
from platepick.sources.scratch import scratch_scope

MAX_DISPLAY_ROWS = 20

_PARAMETER_HELP = {
    "tables": "folder of the stored tables",
    "dump": "folder of JSON line files, or one that holds dump_lines.parquet",
    "prepared": "output folder of the earlier steps",
    "features": "output folder of prepare_review_features",
    "extracts": "output folder of extract_restaurants_and_reviews for the same tables",
    "posts": "text file or folder with one post per line, or a folder with a posts table",
    "post_files": "text file or folder with one post per line, in place of the posts table",
    "output": "folder for the tables, models and reports that the job writes; without one they are not kept",
    "city": "city, in any case and spacing",
    "weekday": "0 (Sunday) to 6 (Saturday)",
    "saved_model": "output folder of a job that saved a taste model; without one a model is trained",
    "author": "the user whose posts the guest has; by default one with about seven",
    "delivery": "load only the files whose names are this before their first underscore",
    "files_per_batch": "by default a batch is sized to the cluster",
    "follow_seconds": "keep running, and look for new files this often",
}


def _get_cli_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters except the session and keyword-only ones (intermediate results from other jobs)."""
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is not param.KEYWORD_ONLY
    ][1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    option = f"--{parameter.name.replace('_', '-')}"
    help_text = _PARAMETER_HELP.get(parameter.name, "")
    if dataclasses.is_dataclass(arg_type):
        for field in inspect.signature(arg_type).parameters.values():
            _add_parameter(
                parser, field.replace(default=getattr(parameter.default, field.name))
            )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type, help=help_text)
    elif arg_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        help_suffix = (
            "" if parameter.default is None else f" (default: {parameter.default})"
        )
        nargs = "+" if typing.get_origin(parameter.annotation) is tuple else None
        parser.add_argument(
            option,
            type=arg_type,
            nargs=nargs,
            default=parameter.default,
            help=help_text + help_suffix,
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the jobs from ``discover_jobs``."""
    parser = argparse.ArgumentParser(
        "platepick", description="Restaurant review analytics and recommendations."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_cli_parameters(job):
            _add_parameter(subparser, parameter)
        output_group = subparser.add_argument_group(
            "what to do with the rows that the job returns"
        )
        output_group.add_argument(
            "--show",
            type=int,
            default=MAX_DISPLAY_ROWS,
            metavar="ROWS",
            help="print this many",
        )
        output_group.add_argument(
            "--save", metavar="FOLDER", help="write all of them to a new folder"
        )
        output_group.add_argument(
            "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
        )
    return parser


def _resolve_argument(parameter: inspect.Parameter, args: argparse.Namespace) -> object:
    arg_type = parameter.annotation
    if dataclasses.is_dataclass(arg_type):
        return arg_type(
            **{
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(arg_type)
            }
        )
    return getattr(args, parameter.name)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job, clean up its intermediate results, and return the exit code."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("platepick").setLevel(logging.INFO)
    spark = create_session(f"platepick {args.job.__name__}")
    try:
        with scratch_scope(spark):
            result = args.job(
                spark,
                *[
                    _resolve_argument(parameter, args)
                    for parameter in _get_cli_parameters(args.job)
                ],
            )
            if args.save:
                result.write.save(args.save, args.format, header=True, escape='"')
            if args.show:
                result.show(args.show, truncate=60)
    except PlatepickError as error:
        print(f"platepick: {error}", file=sys.stderr)
        return 1
    return 0
