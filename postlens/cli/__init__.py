"""The ``postlens`` command-line interface."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postlens.cli import batch, streams
from postlens.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postlens",
        description="Trend and sentiment analytics for short social posts.",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        subparser = subparsers.add_parser(
            command.name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for option in command.options:
            subparser.add_argument(option.flag, **option.details)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
