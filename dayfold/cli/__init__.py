"""Command-line interface with one subcommand per job. The caller supplies all URLs, paths and credentials."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from dayfold.cli import batch, streams
from dayfold.cli.options import SESSION, session_settings
from dayfold.session import get_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dayfold",
        description="Land, route and keep event streams.",
        epilog="@FILE stands for the arguments in FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in [*streams.commands, *batch.commands]:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for option in [*command.options, *SESSION]:
            subparser.add_argument(option.flag, **option.settings)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dayfold").setLevel(logging.INFO)
    args.run(get_session(session_settings(args)), args)
