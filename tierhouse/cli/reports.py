"""Reporting subcommands: load health, measures and predefined queries."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tierhouse.cli.commands import CommandRegistry
from tierhouse.jobs.control import read_control
from tierhouse.jobs.gold import load_published_model
from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.measures import MEASURES, Filters, Request, evaluate
from tierhouse.periods import DateRange, Grain
from tierhouse.plans.directory import discover_queries
from tierhouse.plans.kpis import kpi_ad_hoc_request
from tierhouse.reports.loads import health
from tierhouse.session import build_session

_QUERY_NAME = {
    "choices": discover_queries(),
    "metavar": "name",
    "help": "see the list command",
}


def add_commands(commands: CommandRegistry) -> None:
    """Register the reporting subcommands."""
    _add_output_options(commands.add_job("health", _health, of_source=False))

    parser = commands.add("measure", _measure)
    parser.add_argument("data_dir", help="a folder with one <table>.parquet per table")
    parser.add_argument(
        "--gold", action="store_true", help="it is a lakehouse; read its Gold star"
    )
    parser.add_argument("measures", nargs="+", choices=MEASURES, metavar="measure")
    parser.add_argument(
        "--by", nargs="+", default=(), help="the attributes to group by"
    )
    parser.add_argument(
        "--grain", type=Grain, choices=list(Grain), help="the length of a period"
    )
    parser.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, help="first and last day"
    )
    parser.add_argument(
        "--where", nargs="+", type=_parse_slicer, default=(), help="such as region=A,B"
    )
    parser.add_argument("--user", help="show only what this user may see")
    _add_output_options(parser)

    parser = commands.add("query", _query)
    parser.add_argument("name", **_QUERY_NAME)
    parser.add_argument("data_dir", help="a folder with one <table>.parquet per table")
    _add_output_options(parser)

    commands.add("list", _list)
    commands.add("describe", _describe).add_argument("name", **_QUERY_NAME)


def _health(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Show each load's watermark age and run counts, stalest first."""
    report = health(read_control(lake), lake.run_log().read(), run.now)
    _write_or_show(report.orderBy(desc("hours_since_last_load")), args)


def _measure(args: Namespace) -> None:
    """Evaluate measures with optional grouping, time grain, slicers and row-level security."""
    filters = Filters(dict(args.where), DateRange(*args.dates) if args.dates else None)
    request = Request(args.measures, args.by, args.grain, filters, args.user)
    if args.gold:
        result_df = evaluate(
            load_published_model(Lakehouse(build_session(), args.data_dir)), request
        )
    else:
        result_df = kpi_ad_hoc_request(build_session(), args.data_dir, request)
    _write_or_show(result_df, args)


def _query(args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    _write_or_show(discover_queries()[args.name](build_session(), args.data_dir), args)


def _list(_args: Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _describe(args: Namespace) -> None:
    """Describe a predefined query's output and purpose."""
    print(inspect.getdoc(discover_queries()[args.name]))


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the result to this new folder, not the screen"
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _parse_slicer(text: str) -> tuple[str, list[str]]:
    attribute, separator, values = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form attribute=value,value")
    return attribute, values.split(",")
