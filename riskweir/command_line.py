"""Turning functions of a session into the subcommands of a program."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from riskweir.session import start_session


def run_command(
    parser: argparse.ArgumentParser,
    commands: Sequence[Callable],
    options: Mapping[str, dict],
    arguments: Sequence[str] | None,
) -> None:
    """Run the command that ``arguments`` name, or else the one on the process's command line.

    Each parameter after a command's session is an option, which ``options`` describes to argparse.
    """
    choices = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        _add_options(
            choices.add_parser(name, help=purpose, description=purpose),
            command,
            options,
        )
    chosen = vars(parser.parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskweir").setLevel(logging.INFO)
    command = chosen.pop("command")
    command(start_session(f"{parser.prog} {command.__name__}"), **chosen)


def _add_options(
    parser: argparse.ArgumentParser, command: Callable, options: Mapping[str, dict]
) -> None:
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        is_required = parameter.default is parameter.empty
        presence = {"required": True} if is_required else {"default": parameter.default}
        parser.add_argument(f"--{name.replace('_', '-')}", **presence, **options[name])
