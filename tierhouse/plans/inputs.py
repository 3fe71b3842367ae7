"""Shared inputs and settings for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tierhouse.lakehouse import Lakehouse
from tierhouse.measures import SalesModel
from tierhouse.sales import cast_sales
from tierhouse.sources.parquet import read_table
from tierhouse.star import get_current_facts

# A fixed as-of timestamp keeps query results reproducible and comparable.
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)
TODAY = AS_OF.date()

SALES_SOURCE = "dbo.raw_sales"
INCREMENTAL_SOURCES = (SALES_SOURCE, "dbo.dim_customer", "dbo.dim_product")
NIGHTLY_JOB = "nightly_delta"
REPORT_YEAR = 2024
REPORT_USER = "area.lead@corp.example"

_MODEL_TABLES = {
    "customers": "dim_customer",
    "products": "dim_product",
    "regions": "dim_region",
    "targets": "revenue_targets",
    "access_map": "user_region_map",
}


def read_typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales and cast them to their Silver types, keeping invalid rows."""
    return cast_sales(read_table(spark, data_dir, "raw_sales"))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rows from the sales history table."""
    return get_current_facts(read_table(spark, data_dir, "sales_history"))


def read_model(spark: SparkSession, data_dir: str, *table_keys: str) -> SalesModel:
    """Build a sales model from the facts and named tables, such as ``customers`` or ``targets``."""
    tables = {
        key: read_table(spark, data_dir, _MODEL_TABLES[key]) for key in table_keys
    }
    return SalesModel(read_facts(spark, data_dir), **tables)


def create_lake_with_watermarks(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse seeded with the control table from ``data_dir``."""
    lake = Lakehouse.scratch(spark)
    lake.control().replace(read_table(spark, data_dir, "load_control"))
    return lake
