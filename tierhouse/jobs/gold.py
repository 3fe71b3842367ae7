"""The Gold layer: the published star schema."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tierhouse.jobs.audit import add_gold_metadata
from tierhouse.lakehouse import BATCH_ID, FACT_TABLE, MONTHLY_TABLE, Lakehouse, Run
from tierhouse.measures import SalesModel
from tierhouse.operators.joins import union_all
from tierhouse.operators.layout import zorder
from tierhouse.periods import DateRange
from tierhouse.session import run_concurrently, get_shuffle_partitions
from tierhouse.sources.frames import collect_aggregates
from tierhouse.sources.parquet import SourceReader
from tierhouse.sources.partitioned import PARTITION_COLUMN, generate_unique_id
from tierhouse.sources.tables import Snapshot
from tierhouse.star import (
    CALENDAR_RANGE,
    build_date_dimension,
    get_current_facts,
    monthly_sales,
    with_calendar_keys,
    with_inferred_members,
)

CALENDAR_TABLE = "dim_date"
CUSTOMER_TABLE = "dim_customer"
DIMENSIONS = {
    "customers": CUSTOMER_TABLE,
    "products": "dim_product",
    "regions": "dim_region",
}

# Cluster the facts by the columns that reports filter on.
FACT_CLUSTERING = ("sale_date", "region")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldTables:
    """The published fact table, monthly aggregate and date dimension."""

    facts: DataFrame
    monthly: DataFrame
    calendar: DataFrame

    def summary(self) -> DataFrame:
        """Return row count, date range and revenue per table. Fact and aggregate must reconcile."""
        summaries = [
            _summarize_table(
                FACT_TABLE, self.facts, "sale_date", "sale_date", "revenue"
            ),
            _summarize_table(
                MONTHLY_TABLE,
                self.monthly,
                "period_start",
                "period_end",
                "total_revenue",
            ),
            _summarize_table(
                CALENDAR_TABLE, self.calendar, "date", "date", "decimal(NULL)"
            ),
        ]
        return union_all(summaries)


def build_gold(
    lake: Lakehouse,
    history: DataFrame,
    run: Run,
    calendar: DateRange = CALENDAR_RANGE,
    seen: Mapping[str, str] | None = None,
) -> GoldTables:
    """Rebuild and cluster the fact table, monthly aggregate and date dimension from Silver.

    All three are staged before any is published, so a failed build does not leave a new fact
    table with a stale aggregate. Pass the history's ``get_month_change_tokens`` result as ``seen``
    to set the checkpoint for the next incremental refresh.
    """
    metadata = {"build": generate_unique_id(), "seen": dict(seen or {})}
    staged = stage_sales(lake, get_current_facts(history), run, notes=metadata)
    calendar_df = _build_calendar(lake.spark, calendar)
    staged[CALENDAR_TABLE] = lake.gold(CALENDAR_TABLE).stage(calendar_df, run.batch_id)
    publish(lake, staged)
    return GoldTables(*(snapshot.rows for snapshot in staged.values()))


def stage_sales(
    lake: Lakehouse,
    facts: DataFrame,
    run: Run,
    months: Collection[str] | None = None,
    notes: Mapping | None = None,
) -> dict[str, Snapshot]:
    """Stage clustered facts and their aggregate to replace ``months``, or all data if ``None``."""

    def stage_facts() -> Snapshot:
        clustered_df = fact_rows(zorder(facts, FACT_CLUSTERING), run).withColumn(
            PARTITION_COLUMN, col("year_month")
        )
        sorted_df = clustered_df.sortWithinPartitions(
            PARTITION_COLUMN, *FACT_CLUSTERING
        )
        return lake.gold(FACT_TABLE).stage(sorted_df, run.batch_id, months, notes)

    def stage_aggregate() -> Snapshot:
        return lake.gold(MONTHLY_TABLE).stage(
            build_monthly_aggregate(facts, run), run.batch_id, months, notes
        )

    staged = run_concurrently(lake.spark, [stage_facts, stage_aggregate])
    return dict(zip((FACT_TABLE, MONTHLY_TABLE), staged, strict=True))


def publish(lake: Lakehouse, staged: Mapping[str, Snapshot]) -> None:
    """Publish the staged Gold snapshots, making them visible to readers."""
    for table, snapshot in staged.items():
        lake.gold(table).publish(snapshot)
        _log.info("Published %d rows as %s", snapshot.row_count, table)


def publish_dimensions(lake: Lakehouse, reader: SourceReader, run: Run) -> None:
    """Complete the star with the customer, product and region dimensions, as they are."""

    def stage_dimension(table: str) -> Snapshot:
        return lake.gold(table).stage(reader(table), run.batch_id)

    staged = run_concurrently(
        lake.spark, [partial(stage_dimension, table) for table in DIMENSIONS.values()]
    )
    publish(lake, dict(zip(DIMENSIONS.values(), staged, strict=True)))


def load_published_model(lake: Lakehouse) -> SalesModel:
    """Load the published facts and available Gold dimensions as a model for evaluating measures."""
    dimensions = {
        field: lake.gold(table).read_or(None) for field, table in DIMENSIONS.items()
    }
    date_bounds = collect_aggregates(
        lake.gold(CALENDAR_TABLE).read(), F.min("date"), F.max("date")
    )
    return SalesModel(
        lake.gold(FACT_TABLE).read(), **dimensions, calendar=DateRange(*date_bounds)
    )


def fact_rows(facts: DataFrame, run: Run) -> DataFrame:
    """Add the calendar keys and audit columns of the published fact table."""
    return add_gold_metadata(with_calendar_keys(facts), run).withColumn(
        BATCH_ID, lit(run.batch_id)
    )


def publish_facts(lake: Lakehouse, facts: DataFrame, run: Run) -> DataFrame:
    """Overwrite only the fact table, partitioned by month but not clustered, and return it."""
    output_df = (
        fact_rows(facts, run)
        .withColumn(PARTITION_COLUMN, col("year_month"))
        .hint("rebalance", PARTITION_COLUMN)
    )
    return lake.gold(FACT_TABLE).replace(output_df, run.batch_id).rows


def publish_monthly(lake: Lakehouse, facts: DataFrame, run: Run) -> DataFrame:
    """Overwrite the monthly aggregate, clustered by month and region, and return it."""
    return (
        lake.gold(MONTHLY_TABLE)
        .replace(build_monthly_aggregate(facts, run), run.batch_id)
        .rows
    )


def publish_calendar(
    lake: Lakehouse, run: Run, calendar: DateRange = CALENDAR_RANGE
) -> DataFrame:
    """Overwrite the date dimension, clustered by ``date_key``, and return it."""
    calendar_df = _build_calendar(lake.spark, calendar)
    return lake.gold(CALENDAR_TABLE).replace(calendar_df, run.batch_id).rows


def publish_customers(
    lake: Lakehouse, customers: DataFrame, facts: DataFrame, run: Run
) -> DataFrame:
    """Overwrite and return the customer dimension, adding inferred members for orphan keys."""
    dimension_df = with_inferred_members(customers, facts, "customer_id")
    return lake.gold(CUSTOMER_TABLE).replace(dimension_df, run.batch_id).rows


def build_monthly_aggregate(facts: DataFrame, run: Run) -> DataFrame:
    """Build the monthly aggregate in its storage layout: one file per month, sorted by region."""
    monthly_df = add_gold_metadata(monthly_sales(facts), run).withColumn(
        PARTITION_COLUMN, col("year_month")
    )
    partitioned_df = monthly_df.repartition(
        get_shuffle_partitions(facts.sparkSession), PARTITION_COLUMN
    )
    return partitioned_df.sortWithinPartitions(PARTITION_COLUMN, "region")


def _build_calendar(spark: SparkSession, calendar: DateRange) -> DataFrame:
    return build_date_dimension(spark, calendar).sortWithinPartitions("date_key")


def _summarize_table(
    name: str, table: DataFrame, start_column: str, end_column: str, revenue: str
) -> DataFrame:
    return table.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        f"min({start_column}) AS first_date",
        f"max({end_column}) AS last_date",
        f"cast(sum({revenue}) AS decimal(38,2)) AS total_revenue",
    )
