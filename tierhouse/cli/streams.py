"""Streaming subcommands. Each processes available data and stops, unless ``--interval`` is set."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from tierhouse.cli.commands import (
    CUSTOMERS_OPTION,
    HISTORY_OPTION,
    CommandRegistry,
    read_optional_parquet,
)
from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.sales import SOURCE_COLUMNS
from tierhouse.sources import schemas
from tierhouse.streaming import ingest, monitoring, totals
from tierhouse.streaming.runner import read_bronze_stream, read_folder_stream


def add_commands(commands: CommandRegistry) -> None:
    """Register subcommands for the sales streams, then for the run log streams."""

    def add_stream(
        name: str, handler: Callable, of_source: bool = True
    ) -> ArgumentParser:
        parser = commands.add_job(f"stream-{name}", handler, of_source)
        parser.add_argument(
            "--interval", help="keep running and look for rows this often"
        )
        return parser

    add_stream("bronze", _bronze)
    add_stream("silver", _silver).add_argument("--history", **HISTORY_OPTION)
    add_stream("changes", _changes)
    add_stream("monthly", _monthly)
    add_stream("quality", _quality).add_argument("--customers", **CUSTOMERS_OPTION)
    add_stream("health", _health, of_source=False)
    add_stream("stalls", _stalls, of_source=False)


def _bronze(lake: Lakehouse, _run: Run, args: Namespace) -> None:
    """Append each sales landing file to Bronze exactly once."""
    stream_df = _read_sales_stream(lake, args.source)
    ingest.start_bronze_ingest(
        lake, args.source, stream_df, args.interval
    ).awaitTermination()


def _silver(lake: Lakehouse, _run: Run, args: Namespace) -> None:
    """Merge each new Bronze batch into the Silver history."""
    bronze = read_bronze_stream(lake, args.source, schemas.RAW_SALES)
    history = read_optional_parquet(lake, args.history)
    query = ingest.start_silver_history(
        lake, args.source, bronze, history, args.now, args.interval
    )
    query.awaitTermination()


def _changes(lake: Lakehouse, _run: Run, args: Namespace) -> None:
    """Maintain a deduplicated table of source changes."""
    stream_df = _read_sales_stream(lake, args.source)
    ingest.start_deduplication(
        lake, args.source, stream_df, SOURCE_COLUMNS, "modified_date", args.interval
    ).awaitTermination()


def _monthly(lake: Lakehouse, _run: Run, args: Namespace) -> None:
    """Update totals by month and region as sales and corrections arrive."""
    stream_df = _read_sales_stream(lake, args.source)
    totals.start_monthly_totals(
        lake, stream_df, args.now, args.interval
    ).awaitTermination()


def _quality(lake: Lakehouse, _run: Run, args: Namespace) -> None:
    """Maintain counts of incoming and invalid sales by modification date."""
    stream_df = _read_sales_stream(lake, args.source)
    customers = read_optional_parquet(lake, args.customers)
    totals.start_daily_quality(
        lake, stream_df, customers, args.now, args.interval
    ).awaitTermination()


def _health(lake: Lakehouse, _run: Run, args: Namespace) -> None:
    """Maintain run counts and the latest status for each source."""
    monitoring.start_load_health(
        lake, _read_run_log_stream(lake), args.interval
    ).awaitTermination()


def _stalls(lake: Lakehouse, _run: Run, args: Namespace) -> None:
    """Write an alert for each load that logs no outcome within 12 hours."""
    stream_df = _read_run_log_stream(lake)
    monitoring.start_stall_alerts(
        lake, stream_df, interval=args.interval
    ).awaitTermination()


def _read_sales_stream(lake: Lakehouse, source: str) -> DataFrame:
    return read_folder_stream(lake.spark, lake.landing(source), schemas.RAW_SALES)


def _read_run_log_stream(lake: Lakehouse) -> DataFrame:
    return read_folder_stream(
        lake.spark, lake.run_log().path, schemas.LOAD_RUN_LOG_SCHEMA
    )
