"""Queries that use the model's relationships: star joins, filter scopes and row-level security."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.measures import Filters, Request, evaluate
from tierhouse.measures.security import audit_access
from tierhouse.measures.visuals import aggregate_by_scope, aggregate_through_bridge
from tierhouse.periods import DateRange
from tierhouse.plans.inputs import REPORT_USER, REPORT_YEAR, read_model
from tierhouse.star import FISCAL_YEAR_START_MONTH

COASTAL_TRADE_SCOPES = {
    "report": Filters(dates=DateRange.year(REPORT_YEAR, FISCAL_YEAR_START_MONTH)),
    "page": Filters({"territory": ["Coastal"]}),
    "visual": Filters({"segment": ["Wholesale", "Reseller"]}),
}


def star_join_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to its customer, product, region and calendar attributes.

    Produces a denormalized table for tools that do not support relationships. Returns exactly one
    row per fact, with null attributes where the join key has no match in a dimension.
    """
    dimension_columns = [
        "customer_name",
        "segment",
        "product_name",
        "category",
        "territory",
    ]
    attributes = [*dimension_columns, "fiscal_year", "is_weekend"]
    joined_df = read_model(spark, data_dir, "customers", "products", "regions").rows(
        attributes
    )
    return joined_df.select(
        "sale_id", "sale_date", "region", "quantity", "revenue", *attributes
    )


def filter_scopes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and orders by category at the report, page and visual filter scopes.

    Filters are cumulative: fiscal year, then coastal regions, then trade customers. Returns one row
    per scope and category, showing how each filter reduces a visual's revenue.
    """
    model = read_model(spark, data_dir, "customers", "products", "regions")
    return aggregate_by_scope(model, COASTAL_TRADE_SCOPES, ["category"])


def bridge_collection_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and orders per product collection, plus a total without double counting.

    A product can belong to several collections, so the collection rows can sum to more than the
    ``is_total`` row. Sales of products without a collection are excluded.
    """
    model = read_model(spark, data_dir, "products")
    bridge_df = model.products.selectExpr(
        "product_id", "explode(collections) AS collection"
    )
    return aggregate_through_bridge(model, bridge_df, "product_id", "collection")


def rls_direct_region(
    spark: SparkSession, data_dir: str, user: str = "east"
) -> DataFrame:
    """Return the fact rows whose region matches the username.

    Applies row-level security without an access map, for accounts named after regions. Matching is
    case-insensitive, and a user with no matching region gets no rows.
    """
    return read_model(spark, data_dir, "regions").seen_by(user).facts


def rls_mapped_user(
    spark: SparkSession, data_dir: str, user: str = REPORT_USER
) -> DataFrame:
    """Return the fact rows for the regions granted to the user in the access map.

    Applies row-level security for users with any number of regions. Matching is case-insensitive,
    duplicate grants do not duplicate fact rows, and an unmapped user gets no rows.
    """
    return read_model(spark, data_dir, "regions", "access_map").seen_by(user).facts


def rls_secured_report(
    spark: SparkSession, data_dir: str, user: str = REPORT_USER, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank and compare the products sold in the given year, with row-level security applied.

    Returns one row per product name. Prior-year revenue and the grand total ignore the date filter
    but still enforce row-level security, so no data leaks from other regions.
    """
    request = Request(
        measures=[
            "total_revenue",
            "revenue_py",
            "product_revenue_rank",
            "revenue_pct_of_total",
        ],
        by=["product_name"],
        filters=Filters(dates=DateRange.year(year)),
        user=user,
    )
    report_df = evaluate(
        read_model(spark, data_dir, "products", "regions", "access_map"), request
    )
    sold_products_df = report_df.where("total_revenue IS NOT NULL")
    return sold_products_df.withColumnRenamed("product_revenue_rank", "revenue_rank")


def rls_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales data visible to each user in the access map.

    Returns one row per user, with region, fact row and customer counts and total revenue. Use it to
    find ineffective or overly broad grants before sharing a report.
    """
    model = read_model(spark, data_dir, "regions", "access_map")
    return audit_access(model.facts, model.regions, model.access_map)
