"""Queries that publish and refresh the Gold tables and optimize their storage layout."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.functions.dates import year_month
from tierhouse.jobs import distribution, gold, monthly_refresh
from tierhouse.jobs.audit import add_source_metadata
from tierhouse.jobs.medallion import run_medallion
from tierhouse.jobs.nightly import run_nightly
from tierhouse.jobs.promotion import promote
from tierhouse.jobs.silver import run_silver
from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.measures import Filters, Request
from tierhouse.measures.evaluation import evaluate_by_attributes
from tierhouse.measures.formulas import BASE
from tierhouse.operators.layout import zorder
from tierhouse.operators.sketches import find_heavy_hitters
from tierhouse.plans.inputs import (
    AS_OF,
    NIGHTLY_JOB,
    SALES_SOURCE,
    create_lake_with_watermarks,
    read_facts,
    read_model,
    read_typed_sales,
)
from tierhouse.reports import monthly
from tierhouse.sales import TRACK_MEASURES, preview_changes
from tierhouse.session import run_concurrently
from tierhouse.sources.parquet import make_folder_reader, read_table, get_table_path
from tierhouse.star import FACT_COLUMNS, get_current_facts, aggregate_daily_sales

_RUN = Run("gold-1", AS_OF)
_LOADED_AT = "_gold_loaded_at"


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the medallion pipeline on the raw sales and return the published monthly aggregate.

    The landing files are ingested into Bronze, cleansed and merged into the history, validated, and
    published as the three Gold tables. The result has one row per month and region. An interrupted
    run resumes from the first incomplete layer.
    """
    lake = Lakehouse.scratch(spark)
    run_medallion(
        lake,
        SALES_SOURCE,
        landing=[get_table_path(data_dir, "raw_sales")],
        customers=read_table(spark, data_dir, "dim_customer"),
        run=Run("medallion-1", AS_OF),
        initial_history=read_table(spark, data_dir, "sales_history"),
    )
    return lake.gold(gold.MONTHLY_TABLE).read().drop(_LOADED_AT)


def nightly_source_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales changed since the watermark through to Gold and return the monthly aggregate.

    This is the scheduled nightly job: an incremental load, then the medallion pipeline on the new
    batch. If nothing has changed, the aggregate is built from the existing history.
    """
    lake = create_lake_with_watermarks(spark, data_dir)
    reader = make_folder_reader(spark, data_dir)
    history_df = read_table(spark, data_dir, "sales_history")
    customers_df = read_table(spark, data_dir, "dim_customer")
    published = run_nightly(
        lake,
        reader,
        NIGHTLY_JOB,
        SALES_SOURCE,
        customers_df,
        AS_OF,
        initial_history=history_df,
    )
    if not published:
        gold.build_gold(lake, history_df, _RUN)
    return lake.gold(gold.MONTHLY_TABLE).read().drop(_LOADED_AT)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three Gold tables and return the row count, date range and revenue of each.

    The fact table, monthly aggregate and date dimension are each rebuilt, clustered by the columns
    that reports filter on, and replaced atomically. Metrics are computed from the written tables,
    and the fact table and aggregate should reconcile.
    """
    history_df = read_table(spark, data_dir, "sales_history")
    return gold.build_gold(Lakehouse.scratch(spark), history_df, _RUN).summary()


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the fact table.

    One row per current Silver row, with ``date_key`` and ``year_month`` as join keys to the date
    dimension. No dimensions are joined, so no rows are dropped or duplicated.
    """
    return gold.publish_facts(
        Lakehouse.scratch(spark), read_facts(spark, data_dir), _RUN
    )


def gold_agg_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return revenue, units, orders and customers by month and region.

    Reports at this grain can read this small table instead of the fact table. Distinct counts are
    exact, and the average is per fact row.
    """
    return gold.publish_monthly(
        Lakehouse.scratch(spark), read_facts(spark, data_dir), _RUN
    )


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension and return it joined to daily sales totals.

    One row per day from 2018 through 2030, with its week, month, quarter and fiscal year. Days
    without sales are zero-filled, which makes gaps in the data visible.
    """
    calendar_df = gold.publish_calendar(Lakehouse.scratch(spark), _RUN)
    return aggregate_daily_sales(read_facts(spark, data_dir), calendar_df)


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the customer dimension with inferred members for unknown customers.

    One row per customer in the dimension or the facts. An inferred member has only its ID and
    ``is_inferred`` set, and prevents orphaned sales until the late-arriving row is loaded.
    """
    customers_df = read_table(spark, data_dir, "dim_customer")
    facts_df = read_facts(spark, data_dir)
    return gold.publish_customers(
        Lakehouse.scratch(spark), customers_df, facts_df, _RUN
    )


def gold_measure_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly aggregate and reconcile revenue and customer counts with the measures.

    One row per month and region. The two intentionally round and count differently, and ``agrees``
    indicates whether that explains the whole difference.
    """
    monthly_df = gold_agg_sales_monthly(spark, data_dir)
    return monthly.reconcile_with_measures(monthly_df, read_model(spark, data_dir))


def gold_gated_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facts that pass quality checks and summarize the outcome by month.

    A fact is quarantined if its sale has a later current row, its customer is unknown or it is
    future-dated. The new table is validated again before it becomes visible to readers.
    """
    history_df = read_table(spark, data_dir, "sales_history")
    customers_df = read_table(spark, data_dir, "dim_customer")
    return promote(Lakehouse.scratch(spark), history_df, customers_df, _RUN).by_month()


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh yesterday's aggregate after a merge and flag the recomputed months.

    A month is recomputed if the merge expired or inserted a row in that month. Files for other
    months are not rewritten. The results match a full rebuild.
    """
    lake = Lakehouse.scratch(spark)
    history_df = read_table(spark, data_dir, "sales_history")
    previous_run = Run("gold-0", AS_OF - timedelta(days=1))
    tasks = [
        lambda: preview_changes(history_df, read_typed_sales(spark, data_dir), _RUN),
        lambda: gold.publish_monthly(lake, get_current_facts(history_df), previous_run),
    ]
    changes, _ = run_concurrently(spark, tasks)

    facts_df = get_current_facts(TRACK_MEASURES.merge(history_df, changes))
    affected_months = TRACK_MEASURES.touched(
        history_df, changes, year_month("sale_date")
    )
    monthly_df = monthly_refresh.refresh_aggregate(
        lake, facts_df, affected_months, _RUN
    )
    data_cols = monthly_df.drop("year_month", _LOADED_AT).columns
    return monthly_df.select(
        "year_month", *data_cols, (col(_LOADED_AT) == AS_OF).alias("refreshed")
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold, merge the raw sales, refresh Gold, and return the published facts.

    Only months in which the merge expired or inserted a row are overwritten, in the fact table and
    aggregate together. Each row's batch ID and load timestamp identify the run that wrote it.
    """
    lake = Lakehouse.scratch(spark)
    history_df = read_table(spark, data_dir, "sales_history")
    bronze_df = add_source_metadata(
        read_table(spark, data_dir, "raw_sales"), SALES_SOURCE
    )
    gold.build_gold(lake, history_df, Run("gold-1", AS_OF - timedelta(days=1)))
    run_silver(lake, SALES_SOURCE, Run("silver-1", AS_OF), bronze_df, history_df)
    monthly_refresh.refresh_gold(lake, SALES_SOURCE, Run("gold-2", AS_OF))
    return lake.gold(gold.FACT_TABLE).read()


def gold_star_report_page(
    spark: SparkSession, data_dir: str, fiscal_year: int = 2025
) -> DataFrame:
    """Publish the star schema and compute a fiscal year's report page using only those tables.

    The page has visuals by month, segment, category and territory. There is one row per visual and
    member with sales, containing the base measures, year-over-year growth and revenue share.
    """
    lake = Lakehouse.scratch(spark)
    gold.build_gold(lake, read_table(spark, data_dir, "sales_history"), _RUN)
    gold.publish_dimensions(lake, make_folder_reader(spark, data_dir), _RUN)
    comparisons = ("revenue_py", "revenue_yoy_pct", "revenue_pct_of_selection")
    measures = (*BASE, "average_order_value", *comparisons)
    request = Request(measures, filters=Filters({"fiscal_year": [fiscal_year]}))
    attributes = ("month_name", "segment", "category", "territory")
    report_df = evaluate_by_attributes(
        gold.load_published_model(lake), request, attributes
    )
    return report_df.where("total_orders IS NOT NULL").withColumnRenamed(
        "attribute", "visual"
    )


def rollup_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly aggregate and roll it up to quarterly totals by territory.

    One row per quarter and territory. Sums, minimums and maximums roll up without rescanning the
    facts. Distinct customer counts do not; see ``approx_unique_customers_rollup``.
    """
    regions_df = read_table(spark, data_dir, "dim_region")
    return monthly.quarterly_territory_totals(
        gold_agg_sales_monthly(spark, data_dir), regions_df
    )


def approx_unique_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct customers by year and region.

    Distinct counts are non-additive, but sketches can be merged. The result covers each year and
    region pair, subtotals for each, and a grand total. Revenue is exact, and the counts have a
    standard error under one percent.
    """
    sketches_df = monthly.monthly_customer_sketches(read_facts(spark, data_dir))
    write_result = (
        Lakehouse.scratch(spark).gold("agg_customers_monthly").replace(sketches_df)
    )
    return monthly.customer_rollup(write_result.rows)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value by month and region.

    A few large orders skew the mean, so percentiles better describe a typical order. Each is an
    actual value from the group, with a relative rank error of at most 0.1 percent.
    """
    return monthly.order_value_percentiles(read_facts(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the hot keys that would skew each candidate bucketing column of the fact table.

    One row per customer, product or region that accounts for about ``share`` or more of the facts,
    with its estimated row count. Check this before choosing a bucketing column.
    """
    return find_heavy_hitters(
        read_facts(spark, data_dir), ["customer_id", "product_id", "region"], share
    )


def zorder_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts Z-ordered by date and region and return them with their file names.

    Each file covers a narrow range of both columns, so a report that filters on either can skip
    most files. Sorting by one column would enable data skipping only for that column.
    """
    clustered_df = zorder(read_facts(spark, data_dir), gold.FACT_CLUSTERING)
    write_result = (
        Lakehouse.scratch(spark).gold("fact_sales_clustered").replace(clustered_df)
    )
    return write_result.rows.select(*FACT_COLUMNS, "_metadata.file_name")


def fact_partitioned_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the facts partitioned by year range and bucketed by customer.

    A query on one range reads only that partition, and joins or aggregations by customer need no
    shuffle. Years up to 2019 share the first partition, and years from 2025 share the last.
    """
    return distribution.copy_by_year_range(
        Lakehouse.scratch(spark), read_facts(spark, data_dir)
    )


def colocated_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts and customers with matching buckets and compute sales totals per customer.

    One row per customer, with lifetime orders, revenue and first and last sale dates. The two
    tables are bucketed identically, so the join needs no shuffle.
    """
    lake = Lakehouse.scratch(spark)
    customers_df = read_table(spark, data_dir, "dim_customer")
    distribution.colocate_by_customer(lake, read_facts(spark, data_dir), customers_df)
    return distribution.compute_colocated_totals(lake)
