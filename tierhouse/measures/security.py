"""Row-level security by region.

These are row filters for reports. They do not restrict access to the underlying files.
Name matching is case-insensitive, but sensitive to whitespace and accents.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, lower

from tierhouse.measures.formulas import base_measure
from tierhouse.operators.distinct import count_distinct_overlapping
from tierhouse.operators.joins import fits_broadcast, lookup, full_join_aggregates


def get_regions_matching_user(regions: DataFrame, user: str) -> DataFrame:
    """The rows of the region dimension whose name is the user's."""
    return regions.where(lower("region") == lower(lit(user)))


def get_granted_regions(
    regions: DataFrame, access_map: DataFrame, user: str
) -> DataFrame:
    """The rows of the region dimension that the access map grants the user."""
    grants = access_map.where(lower("email") == lower(lit(user)))
    region_names = grants.selectExpr("lower(region) AS granted")
    return regions.join(region_names, expr("lower(region) = granted"), "left_semi")


def filter_visible_regions(df: DataFrame, visible_regions: DataFrame) -> DataFrame:
    """Keep the rows whose region exactly matches a visible region.

    A small region list is pushed down to the scan as a filter, skipping other regions' files.
    """
    region_names = visible_regions.select("region")
    if fits_broadcast(region_names):
        return df.where(
            col("region").isin([name for (name,) in region_names.collect()])
        )
    return lookup(df, region_names, ["region"], "left_semi").select(*df.columns)


def audit_access(
    facts: DataFrame, regions: DataFrame, access_map: DataFrame
) -> DataFrame:
    """Summarize the regions, fact rows, customers and revenue visible to each mapped user.

    Facts are pre-aggregated before the join to grants, so they do not fan out per user.
    """
    mappings = access_map.selectExpr(
        "lower(email) AS email", "lower(region) AS granted"
    )
    grants = (
        mappings.where("email IS NOT NULL")
        .join(regions, expr("lower(region) = granted"), "left")
        .select("email", "region")
        .distinct()
    )
    region_totals = facts.groupBy("region").agg(
        expr("count(*) AS rows"), base_measure("total_revenue")
    )
    user_totals = (
        grants.join(region_totals, "region", "left")
        .groupBy("email")
        .agg(
            expr("count(region) AS visible_regions"),
            expr("sum(rows) AS fact_rows"),
            expr("sum(total_revenue) AS total_revenue"),
        )
    )
    customer_counts = count_distinct_overlapping(
        facts,
        member="customer_id",
        cell=["region"],
        assign_groups=lambda cells: cells.join(grants, "region"),
        group=["email"],
        name="unique_customers",
    )
    return (
        full_join_aggregates([user_totals, customer_counts], ["email"])
        .fillna(0, ["fact_rows", "unique_customers"])
        .select(
            "email", "visible_regions", "fact_rows", "unique_customers", "total_revenue"
        )
    )
