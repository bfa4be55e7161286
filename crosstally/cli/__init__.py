"""Command-line interface. Exceptions propagate so that schedulers see a non-zero exit status."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from crosstally.cli import alerts, reports, runs, streams
from crosstally.cli.options import Commands
from crosstally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("crosstally").setLevel(logging.INFO)
    args.command(build_session(args.job_name), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = ArgumentParser(
        "crosstally", description="Check and reconcile reported amounts."
    )
    parser.add_argument(
        "--job-name", default="crosstally", help="for Spark and for the log"
    )
    commands = Commands(parser)
    for module in (runs, reports, alerts, streams):
        module.add_commands(commands)
    return parser
