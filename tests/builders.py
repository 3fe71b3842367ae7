"""Helpers for building sales test data."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources import schemas
from tierhouse.sources.frames import create_local_dataframe

FACT_SCHEMA = """
    sale_id string, customer_id string, product_id string, sale_date date, quantity int,
    unit_price decimal(18,4), revenue decimal(28,2), region string
"""


def utc_timestamp(iso_string: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def landed(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a raw sales DataFrame with one row per dict, each overriding valid defaults."""
    defaults = {
        "sale_id": "s1",
        "customer_id": "c1",
        "product_id": "p1",
        "sale_date": "2024-01-15",
        "quantity": "1",
        "unit_price": "10",
        "region": "east",
        "note": None,
        "modified_date": utc_timestamp("2024-01-15"),
        "_batch_id": "001",
        "_ingested_at": utc_timestamp("2024-01-16"),
    }
    return create_local_dataframe(
        spark, [(defaults | row).values() for row in overrides], schemas.RAW_SALES
    )


def facts(spark: SparkSession, *sales: tuple) -> DataFrame:
    """Build single-unit sales fact rows from ``(date, price[, overrides])`` tuples."""
    rows = []
    for i, (sale_date, price, *overrides) in enumerate(sales):
        fact = {
            "sale_id": f"s{i}",
            "customer_id": "c1",
            "product_id": "p1",
            "sale_date": date.fromisoformat(sale_date),
            "quantity": 1,
            "unit_price": Decimal(price),
            "revenue": round(Decimal(price), 2),
            "region": "EAST",
        }
        fact.update(*overrides)
        rows.append(fact.values())
    return create_local_dataframe(spark, rows, FACT_SCHEMA)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()
