"""Run any job from a shell or a scheduler. Job parameters are exposed as command-line options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date

from cartlake.jobs import JOBS, OPERATIONS, Job
from cartlake.session import build_session

COMMANDS = JOBS | OPERATIONS
PREVIEW_ROWS = 20
PREVIEW_WIDTH = 60

# The add_argument settings for each parameter type. Other types are parsed as strings.
_OPTION_KWARGS_BY_TYPE = {
    # Dates are always required so that a scheduled run cannot fall back on a stale default.
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "required": True},
    bool: {"action": argparse.BooleanOptionalAction},
    tuple[str, ...]: {"nargs": "*"},
    **{
        hint: {"type": num_type}
        for num_type in (int, float)
        for hint in (num_type, num_type | None)
    },
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = COMMANDS) -> None:
    """Run the selected job. Exceptions propagate, so a failed job exits with a nonzero status."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)

    job = jobs[args.job]
    spark = build_session(f"cartlake {args.job}", args.master, dict(args.conf))
    result = job(spark, **_build_arguments(job, args))
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, PREVIEW_WIDTH)


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        _add_options(subparser, job)
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of a preview"
        )
        subparser.add_argument(
            "--master", help="for example local[*]; not needed with spark-submit"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
    return parser


def _get_parameters(target: Callable) -> Iterator[inspect.Parameter]:
    return (
        p for p in inspect.signature(target).parameters.values() if p.name != "spark"
    )


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_parameters(target):
        if is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        kwargs = {
            "required": parameter.default is parameter.empty,
            "default": parameter.default,
        }
        kwargs |= _OPTION_KWARGS_BY_TYPE.get(parameter.annotation, {})
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _build_arguments(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(name: str, hint: type) -> object:
        return (
            hint(**_build_arguments(hint, args))
            if is_dataclass(hint)
            else getattr(args, name)
        )

    return {
        p.name: resolve_value(p.name, p.annotation) for p in _get_parameters(target)
    }


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
