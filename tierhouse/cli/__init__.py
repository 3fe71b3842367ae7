"""CLI for scheduled and manual runs, with one subcommand per job, stream or report."""

import argparse
import logging
from collections.abc import Sequence

from tierhouse.cli import jobs, reports, streams
from tierhouse.cli.commands import CommandRegistry


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="tierhouse", description="A sales lakehouse on Spark."
    )
    commands = CommandRegistry(parser)
    for module in (jobs, streams, reports):
        module.add_commands(commands)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    args.handler(args)
