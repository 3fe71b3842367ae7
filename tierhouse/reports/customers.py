"""Customer reports: account hierarchy rollups and behavioural segmentation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, log1p

from tierhouse.measures.formulas import base_measure
from tierhouse.operators.clustering import with_cluster
from tierhouse.operators.hierarchy import flatten_hierarchy
from tierhouse.operators.joins import lookup
from tierhouse.sources.frames import materialize

NUM_SEGMENTS = 5


def account_revenue(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each customer's root account, hierarchy depth, own revenue and account revenue."""
    hierarchy = flatten_hierarchy(customers, "customer_id", "parent_customer_id")
    revenue = facts.groupBy("customer_id").agg(base_measure("total_revenue"))
    members = hierarchy.join(revenue, "customer_id", "left").selectExpr(
        "customer_id",
        "top AS top_customer_id",
        "depth",
        "zeroifnull(total_revenue) AS own_revenue",
    )
    members = materialize(members, "accounts")
    accounts = members.groupBy("top_customer_id").agg(
        expr("sum(own_revenue) AS account_revenue")
    )
    joined = lookup(members, accounts, ["top_customer_id"])
    return joined.select(*members.columns, "account_revenue")


def segment_customers(
    facts: DataFrame, today: date, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers by recency, order count and revenue (RFM), keeping those metrics.

    Order count and revenue are log-transformed so that a few large buyers do not skew the scale.
    """
    rfm = (
        facts.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            base_measure("total_orders"),
            base_measure("total_revenue"),
            datediff(lit(today), F.max("sale_date")).alias("days_since_last"),
        )
    )
    features = [log1p("total_orders"), log1p("total_revenue"), col("days_since_last")]
    return with_cluster(
        materialize(rfm, "segments"), features, num_segments, "segment_no"
    )
