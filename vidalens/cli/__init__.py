"""Command-line interface. Run ``python -m vidalens <command> --help`` for usage."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from vidalens.cli.commands import COMMANDS
from vidalens.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "vidalens", description="Health-plan indicators on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in COMMANDS:
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(run=command.run)
        subparser.add_argument(
            "--output", required=True, help="folder of the saved result"
        )
        for add_options in command.options:
            add_options(subparser)
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print N rows of the saved result",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the requested command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vidalens").setLevel(logging.INFO)
    try:
        result_df = args.run(spark or build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"vidalens: {error}", file=sys.stderr)
        return 1
    if args.show:
        result_df.show(args.show, truncate=40)
    return 0
