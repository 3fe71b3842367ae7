"""Subcommands for the batch jobs: loads, the medallion layers and table maintenance."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tierhouse.cli.commands import (
    CUSTOMERS_OPTION,
    HISTORY_OPTION,
    CommandRegistry,
    read_optional_parquet,
)
from tierhouse.jobs.audit import FULL, INCREMENTAL
from tierhouse.jobs.bronze import ingest_batch, upsert_batch
from tierhouse.jobs.control import DEFAULT_WATERMARK_COLUMN
from tierhouse.jobs.distribution import copy_by_year_range
from tierhouse.jobs.full_load import TableCopy, full_load, land_table
from tierhouse.jobs.gold import build_gold, publish_dimensions
from tierhouse.jobs.incremental_load import load_job, load_source
from tierhouse.jobs.medallion import (
    quality_report_table,
    run_medallion,
    write_quality_report,
)
from tierhouse.jobs.monthly_refresh import refresh_gold
from tierhouse.jobs.nightly import run_nightly
from tierhouse.jobs.promotion import promote
from tierhouse.jobs.run_log import Entry, raise_on_failure
from tierhouse.jobs.silver import get_month_change_tokens, repair_history, run_silver
from tierhouse.lakehouse import BATCH_ID, Lakehouse, Run
from tierhouse.operators.layout import compact
from tierhouse.sales import TRACK_ALL, TRACK_MEASURES
from tierhouse.sources.jdbc import Database
from tierhouse.sources.parquet import SourceReader, make_folder_reader, read_landing
from tierhouse.star import get_current_facts

_JOB = {"required": True, "help": "the job's name in the control table"}
_COLUMN = {
    "default": DEFAULT_WATERMARK_COLUMN,
    "help": "the source's change-time column",
}
_PAIRS = {"nargs": 2, "action": "append", "default": []}
_TRACK_ALL = {
    "dest": "versioning",
    "action": "store_const",
    "const": TRACK_ALL,
    "default": TRACK_MEASURES,
    "help": "count a change in any business column, not only in the amounts",
}


def add_commands(commands: CommandRegistry) -> None:
    """Register the batch job subcommands in pipeline order."""
    _add_load_commands(commands)
    _add_layer_commands(commands)
    _add_maintenance_commands(commands)


def _add_load_commands(commands: CommandRegistry) -> None:
    parser = commands.add_job("nightly", _nightly)
    _add_source_options(parser)
    parser.add_argument("--job", **_JOB)
    parser.add_argument("--column", **_COLUMN)
    parser.add_argument("--customers", **CUSTOMERS_OPTION)
    parser.add_argument("--history", **HISTORY_OPTION)

    parser = commands.add_job("full-load", _full_load, of_source=False)
    _add_source_options(parser)
    parser.add_argument("sources", nargs="+", help="the source tables")
    parser.add_argument(
        "--sink", metavar=("SOURCE", "NAME"), help="a copy's name", **_PAIRS
    )
    parser.add_argument(
        "--schema", metavar=("SOURCE", "DDL"), help="a copy's columns", **_PAIRS
    )

    parser = commands.add_job("incremental-load", _incremental_load, of_source=False)
    _add_source_options(parser)
    parser.add_argument("--job", **_JOB)
    parser.add_argument(
        "--source", help="load only this table, registering it if it is new"
    )
    parser.add_argument("--column", **_COLUMN)

    _add_source_options(commands.add_job("extract", _extract))


def _add_layer_commands(commands: CommandRegistry) -> None:
    parser = commands.add_job("medallion", _medallion)
    parser.add_argument("--customers", **CUSTOMERS_OPTION)
    parser.add_argument(
        "--landing", nargs="+", help="landing folders; default all the source's"
    )
    parser.add_argument("--history", **HISTORY_OPTION)

    parser = commands.add_job("bronze", _bronze)
    parser.add_argument("--load-type", choices=(FULL, INCREMENTAL), default=INCREMENTAL)

    parser = commands.add_job("upsert", _upsert)
    parser.add_argument(
        "--keys", nargs="+", required=True, help="the business key's columns"
    )
    parser.add_argument("--column", **_COLUMN)

    parser = commands.add_job("silver", _silver)
    parser.add_argument(
        "--batches", nargs="+", help="the Bronze batches to read; default all"
    )
    parser.add_argument("--track-all", **_TRACK_ALL)
    parser.add_argument(
        "--per-batch", action="store_true", help="apply new --batches in turn"
    )
    parser.add_argument("--history", **HISTORY_OPTION)

    commands.add_job("check", _check).add_argument("--customers", **CUSTOMERS_OPTION)
    commands.add_job("gold", _gold)
    _add_source_options(commands.add_job("dimensions", _dimensions, of_source=False))
    commands.add_job("promote", _promote).add_argument(
        "--customers", **CUSTOMERS_OPTION
    )


def _add_maintenance_commands(commands: CommandRegistry) -> None:
    commands.add_job("refresh", _refresh)
    commands.add_job("repair", _repair).add_argument("--track-all", **_TRACK_ALL)
    commands.add_job("distribute", _distribute)
    commands.add_job("compact", _compact)


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--from", dest="origin", required=True, help="a JDBC URL or a folder"
    )
    parser.add_argument(
        "--readers", type=int, default=8, help="connections per database table"
    )
    parser.add_argument(
        "--split",
        metavar=("TABLE", "COLUMN"),
        help="the column, best its key, by which the connections share a table",
        **_PAIRS,
    )


def _nightly(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Load changed sales and process them through to Gold. Safe to rerun after a failure."""
    reader = _create_source_reader(lake.spark, args)
    customers = read_optional_parquet(lake, args.customers)
    history = read_optional_parquet(lake, args.history)
    batches = run_nightly(
        lake, reader, args.job, args.source, customers, run.now, args.column, history
    )
    print(f"Published: {', '.join(batches) or 'nothing'}")


def _full_load(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Load full source tables into Bronze, overwriting the previous copies."""
    sinks = dict(args.sink)
    schemas = dict(args.schema)
    if unknown_sources := sorted({*sinks, *schemas} - {*args.sources}):
        raise SystemExit(f"Not among the sources: {', '.join(unknown_sources)}")
    tables = [
        TableCopy(
            source,
            sinks.get(source, source).removeprefix("bronze/"),
            schemas.get(source),
        )
        for source in args.sources
    ]
    _report_outcomes(
        full_load(lake, _create_source_reader(lake.spark, args), tables, run)
    )


def _incremental_load(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Extract rows changed since the stored watermarks to the landing zone."""
    reader = _create_source_reader(lake.spark, args)
    if args.source:
        outcome = load_source(
            lake, reader, args.job, args.source, args.column, run.now, args.batch_id
        )
        _report_outcomes([outcome])
    else:
        _report_outcomes(load_job(lake, reader, args.job, run.now))


def _extract(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Extract a full source table to a new landing batch identified by --batch-id."""
    print(
        f"Copied {land_table(lake, _create_source_reader(lake.spark, args), args.source, run)} rows"
    )


def _medallion(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Process landed sales through every layer. Rerun with the same --batch-id to resume."""
    landing_paths = args.landing or [lake.landing(args.source)]
    customers = read_optional_parquet(lake, args.customers)
    history = read_optional_parquet(lake, args.history)
    layers = run_medallion(lake, args.source, landing_paths, customers, run, history)
    print(f"Ran: {', '.join(layers) or 'nothing'}")


def _bronze(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Ingest the landing batch identified by --batch-id into Bronze."""
    print(f"Bronze holds {ingest_batch(lake, args.source, run, args.load_type)} rows")


def _upsert(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Upsert the landing batch identified by --batch-id into Bronze, keeping one row per key."""
    batch = read_landing(lake.spark, lake.landing(args.source, run.batch_id))
    merged = upsert_batch(
        lake.bronze_by_key(args.source), batch, args.keys, [args.column]
    )
    print(f"Bronze holds {merged.row_count} rows")


def _silver(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Cleanse Bronze sales and merge them into the Silver history."""
    if args.per_batch and not args.batches and lake.silver(args.source).exists():
        raise SystemExit(
            "Name the new --batches, or --per-batch would replay the old ones too"
        )
    bronze = lake.bronze(args.source).read()
    history = read_optional_parquet(lake, args.history)
    if args.batches:
        bronze = bronze.where(col(BATCH_ID).isin(args.batches))
    print(
        run_silver(
            lake, args.source, run, bronze, history, args.versioning, args.per_batch
        )
    )


def _check(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Run data quality checks on the current Silver rows, then save and show the results."""
    write_quality_report(
        lake, args.source, read_optional_parquet(lake, args.customers), run
    )
    report = quality_report_table(lake).read().where(col(BATCH_ID) == run.batch_id)
    report.orderBy("report_order").show(truncate=False)


def _gold(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Rebuild the fact table, the monthly aggregate and the date dimension."""
    history = lake.silver(args.source).read()
    change_tokens = get_month_change_tokens(lake, args.source)
    build_gold(lake, history, run, seen=change_tokens).summary().show()


def _dimensions(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Publish the customer, product and region dimensions beside the facts."""
    publish_dimensions(lake, _create_source_reader(lake.spark, args), run)


def _promote(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Publish facts that pass the data quality checks and hold the rest for review."""
    result = promote(
        lake,
        lake.silver(args.source).read(),
        read_optional_parquet(lake, args.customers),
        run,
    )
    print(f"Published {result.published.count()} facts and held {result.held.count()}")


def _refresh(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Refresh the fact table and monthly aggregate only for months that changed in Silver."""
    months = refresh_gold(lake, args.source, run)
    print(f"Refreshed: {', '.join(sorted(months)) or 'nothing'}")


def _repair(lake: Lakehouse, run: Run, args: Namespace) -> None:
    """Repair the Silver history. If built with --track-all, pass it again or versions are lost."""
    history = lake.silver(args.source).read()
    repaired = repair_history(lake, args.source, history, run, args.versioning)
    print(f"Silver holds {repaired.row_count} versions")


def _distribute(lake: Lakehouse, _run: Run, args: Namespace) -> None:
    """Write a copy of the fact table partitioned by year range and bucketed by customer."""
    bucketed_df = copy_by_year_range(
        lake, get_current_facts(lake.silver(args.source).read())
    )
    bucketed_df.groupBy("year_range").count().orderBy("year_range").show()


def _compact(lake: Lakehouse, _run: Run, args: Namespace) -> None:
    """Compact the small files in a Bronze table."""
    print(compact(lake.bronze(args.source)))


def _create_source_reader(spark: SparkSession, args: Namespace) -> SourceReader:
    if not args.origin.startswith("jdbc:"):
        return make_folder_reader(spark, args.origin)
    return Database(
        spark, args.origin, readers=args.readers, split_columns=dict(args.split)
    ).read


def _report_outcomes(outcomes: Sequence[Entry]) -> None:
    for outcome in outcomes:
        print(f"{outcome.table_name}: {outcome.status}, {outcome.rows_copied} rows")
    raise_on_failure(outcomes)
