"""Copies of the fact table bucketed by customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from tierhouse.lakehouse import Lakehouse
from tierhouse.measures.formulas import base_measure
from tierhouse.operators.joins import broadcast_if_small
from tierhouse.operators.layout import (
    bucket_count,
    bucket_id,
    range_index,
    write_bucketed,
)
from tierhouse.operators.skew import find_hot_key_hashes, is_hot_key
from tierhouse.session import run_concurrently
from tierhouse.sources.tables import FolderTable

# Inclusive lower bound of each year range except the first.
YEAR_BOUNDS = (2020, 2021, 2022, 2023, 2024, 2025)

_BUCKET_KEY = "customer_id"


def copy_by_year_range(
    lake: Lakehouse, facts: DataFrame, bounds: Sequence[int] = YEAR_BOUNDS
) -> DataFrame:
    """Write the facts partitioned by year range and bucketed by customer.

    Return the copy with added ``year``, ``year_range`` and ``bucket`` columns.
    """
    num_buckets = bucket_count(facts)
    year = F.year("sale_date")
    year_range_df = facts.withColumns(
        {"year": year, "year_range": range_index(year, bounds)}
    )
    table = lake.folder_table("gold", "fact_sales_partitioned", "year_range")
    bucketed_df = write_bucketed(
        year_range_df,
        table,
        _BUCKET_KEY,
        num_buckets,
        find_hot_key_hashes(facts, [_BUCKET_KEY]),
    )
    return bucketed_df.withColumn("bucket", bucket_id(_BUCKET_KEY, num_buckets))


def colocate_by_customer(
    lake: Lakehouse, facts: DataFrame, customers: DataFrame
) -> None:
    """Write facts and customers with the same bucket key and bucket count.

    Each bucket is read by a single task, so the few hot keys that would cause skew are written
    to a separate partition, which readers can split by size instead.
    """
    num_buckets = bucket_count(facts)
    hot_key_hashes = find_hot_key_hashes(facts, [_BUCKET_KEY])
    flagged_df = facts.withColumn("crowded", is_hot_key([_BUCKET_KEY], hot_key_hashes))
    fact_table, customer_table = _colocated_tables(lake)
    writes = [
        lambda: write_bucketed(
            flagged_df, fact_table, _BUCKET_KEY, num_buckets, hot_key_hashes
        ),
        lambda: write_bucketed(customers, customer_table, _BUCKET_KEY, num_buckets),
    ]
    run_concurrently(lake.spark, writes)


def compute_colocated_totals(lake: Lakehouse) -> DataFrame:
    """Compute lifetime totals for every customer. Only facts with hot keys are shuffled."""
    fact_table, customer_table = _colocated_tables(lake)
    bucketed_df = lake.spark.table(fact_table.name)
    regular_totals_df = _aggregate_lifetime_totals(
        bucketed_df.where("NOT crowded"), "_ordinary"
    )
    hot_key_totals_df = broadcast_if_small(
        _aggregate_lifetime_totals(fact_table.read().where("crowded"), "_crowded")
    )
    return (
        lake.spark.table(customer_table.name)
        .join(regular_totals_df, _BUCKET_KEY, "left")
        .join(hot_key_totals_df, _BUCKET_KEY, "left")
        .withColumn("_totals", coalesce("_ordinary", "_crowded"))
        .select(_BUCKET_KEY, "customer_name", "_totals.*")
        .fillna({"total_orders": 0})
    )


def _colocated_tables(lake: Lakehouse) -> tuple[FolderTable, FolderTable]:
    return (
        lake.folder_table("gold", "fact_sales_by_customer", "crowded"),
        lake.folder_table("gold", "dim_customer_by_customer"),
    )


def _aggregate_lifetime_totals(facts: DataFrame, output_column: str) -> DataFrame:
    totals = struct(
        expr("count(DISTINCT sale_id) AS total_orders"),
        base_measure("total_revenue"),
        expr("min(sale_date) AS first_sale_date"),
        expr("max(sale_date) AS last_sale_date"),
    )
    return facts.groupBy(_BUCKET_KEY).agg(totals.alias(output_column))
