"""Subcommand registration and shared CLI options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.session import build_session

CUSTOMERS_OPTION = {
    "required": True,
    "help": "the Parquet folder of the customer dimension",
}
HISTORY_OPTION = {
    "help": "the Parquet folder of a history to start from while Silver is empty"
}


class CommandRegistry:
    """Registers subcommands on a parser, using each handler's docstring as its help text."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(self, name: str, handler: Callable) -> ArgumentParser:
        """Add a command whose handler takes the parsed arguments."""
        help_text = handler.__doc__
        parser = self._subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        parser.set_defaults(handler=handler)
        return parser

    def add_job(
        self,
        name: str,
        handler: Callable[[Lakehouse, Run, Namespace], None],
        of_source: bool = True,
    ) -> ArgumentParser:
        """Add a command that runs against a lakehouse, by default for one source table."""
        parser = self.add(name, handler)
        parser.set_defaults(handler=lambda args: handler(*_open(args), args))
        parser.add_argument("--root", required=True, help="the lakehouse's folder")
        parser.add_argument(
            "--namespace", default="", help="a prefix for its database names"
        )
        parser.add_argument("--batch-id", help="the id of this run")
        parser.add_argument("--now", type=instant, help="the run's clock, in ISO 8601")
        if of_source:
            parser.add_argument("source", help="the source table, such as dbo.sales")
        return parser


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def read_optional_parquet(lake: Lakehouse, path: str | None) -> DataFrame | None:
    """Read the Parquet data at ``path``, or return None if no path was given."""
    return lake.spark.read.parquet(path) if path else None


def _open(args: Namespace) -> tuple[Lakehouse, Run]:
    spark = build_session()
    return Lakehouse(spark, args.root, args.namespace), Run.start(
        spark, args.batch_id, args.now
    )
