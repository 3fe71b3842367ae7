"""Queries for sales planning: accounts, customer segments and proposed targets."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans.inputs import TODAY, read_facts, read_model
from tierhouse.reports.customers import account_revenue, segment_customers
from tierhouse.reports.monthly import proposed_targets
from tierhouse.sources.parquet import read_table


def account_hierarchy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's root account and compute customer- and account-level revenue.

    The hierarchy is traversed to any depth so that a group of companies can be reported as one
    account. A customer whose parent chain contains a cycle has no root account.
    """
    return account_revenue(
        read_table(spark, data_dir, "dim_customer"), read_facts(spark, data_dir)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order count, revenue and recency.

    Returns one row per customer with sales, with those three features and a ``segment_no`` for
    slicing reports. Segment numbers are cluster labels and do not imply a ranking.
    """
    return segment_customers(read_facts(spark, data_dir), TODAY)


def revenue_target_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 monthly revenue targets per region from trend and seasonality.

    Fits a linear trend with month-of-year effects to each region's history by least squares.
    Regions with less than two years of history are excluded.
    """
    return proposed_targets(read_model(spark, data_dir))
