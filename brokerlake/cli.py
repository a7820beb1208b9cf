"""Run a job from the command line: ``python -m brokerlake <job> <source> [options]``.

A job's parameters after ``spark`` and ``source`` become CLI options, and its docstring becomes the
help text. Keyword-only parameters take Python objects and are not exposed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from brokerlake.jobs import JOBS
from brokerlake.session import build_session
from brokerlake.streaming.follow import STREAMS, follow


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Derive the ``add_argument`` options for a parameter from its type annotation."""
    arg_types = get_args(parameter.annotation) or (parameter.annotation,)
    if arg_types[0] is bool:
        return {"action": "store_true"}
    if arg_types[0] is datetime:
        return {"type": datetime.fromisoformat, "help": "the load time; default: now"}
    if parameter.default is parameter.empty:
        return {"type": arg_types[0], "required": True}
    return {
        "type": date.fromisoformat if arg_types[0] is date else arg_types[0],
        "nargs": len(arg_types) if get_origin(parameter.annotation) is tuple else None,
        "default": parameter.default,
        "help": None if parameter.default is None else "default: %(default)s",
    }


def build_parser(jobs: Sequence[Callable] = (*JOBS, follow)) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="brokerlake")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        if job is follow:
            _add_stream_arguments(subparser)
        else:
            _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument("source", help="the folder of the input tables")
    subparser.add_argument(
        "--output", help="a new folder for the result as Parquet; default: show it"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argument_options(parameter)
            )


def _add_stream_arguments(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("stream", choices=STREAMS)
    subparser.add_argument(
        "target", help="the folder of the stream's inbox, state and tables"
    )
    subparser.add_argument(
        "--source", help="the folder of the agents and lookups; default: the target"
    )
    subparser.add_argument(
        "--interval", help="such as '1 minute'; default: stop once caught up"
    )


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] = (*JOBS, follow)
) -> None:
    """Parse the arguments, run the selected job, and write or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output", None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show()
