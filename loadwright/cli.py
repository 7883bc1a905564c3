"""Command-line interface. Each public function in `loadwright.commands` is a subcommand.

Positional parameters become positional arguments and keyword-only parameters become options.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from loadwright import commands
from loadwright.runlog import LINE_FORMAT, TIME_FORMAT, job_run
from loadwright.session import get_session

_ARGUMENT_PARSERS = {
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="loadwright", description="Run a data job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the launcher decides"
    )
    parser.add_argument("--log-folder", help="folder that receives the run's log file")
    subcommands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, command in vars(commands).items():
        if inspect.isfunction(command) and command.__module__ == commands.__name__:
            docstring = inspect.getdoc(command)
            subparser = subcommands.add_parser(
                name.replace("_", "-"),
                help=docstring.splitlines()[0],
                description=docstring,
            )
            _add_parameters(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result, if any."""
    arguments = vars(build_parser().parse_args(argv))
    job, master, log_folder = (
        arguments.pop(key) for key in ("job", "master", "log_folder")
    )
    logging.basicConfig(format=LINE_FORMAT, datefmt=TIME_FORMAT)
    command = getattr(commands, job.replace("-", "_"))
    with job_run(command.__name__, log_folder):
        result_df = command(get_session(f"loadwright {job}", master), **arguments)
        if result_df is not None:
            result_df.show(truncate=80)


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    type_hints = typing.get_type_hints(command)
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        settings = _argument_settings(type_hints[parameter.name])
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, **settings)
            continue
        if parameter.default not in (None, False):
            settings["help"] = "default: %(default)s"
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(option, default=parameter.default, **settings)


def _argument_settings(type_hint: typing.Any) -> dict[str, typing.Any]:
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if origin in (types.UnionType, typing.Union):
        return _argument_settings(type_args[0])
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is list:
        return {"nargs": "+"}
    if type_hint is bool:
        return {"action": "store_true"}
    return {"type": _ARGUMENT_PARSERS.get(type_hint, type_hint)}
