"""Turning functions into sub-commands: each parameter after the session becomes an option."""

import argparse
import inspect
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from patronage.errors import PatronageError
from patronage.session import build_session


def build_command_parser(
    program: str,
    description: str,
    commands: Iterable[Callable],
    options: Mapping[str, dict],
) -> argparse.ArgumentParser:
    """A parser with a sub-command per function. ``options`` describes each parameter to ``argparse``."""
    parser = argparse.ArgumentParser(program, description=description)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        choice = choices.add_parser(name, help=summary, description=summary)
        choice.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            required = parameter.default is inspect.Parameter.empty
            presence = (
                {"required": True} if required else {"default": parameter.default}
            )
            choice.add_argument(
                to_cli_flag(parameter.name), **presence, **options[parameter.name]
            )
    return parser


def run_command(
    parser: argparse.ArgumentParser, arguments: Sequence[str] | None
) -> int:
    """Run one command and return its exit code. Unusable input or options are reported in a line."""
    options = vars(parser.parse_args(arguments))
    command = options.pop("command")
    try:
        command(SparkSession.getActiveSession() or build_session(), **options)
    except (PatronageError, AnalysisException, ValueError, FileNotFoundError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


def to_cli_flag(name: str) -> str:
    """How a parameter is spelt on the command line."""
    return "--" + name.replace("_", "-")
