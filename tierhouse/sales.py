"""Sales schema, validation rules, deduplication order and SCD2 change-tracking policies."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, zeroifnull

from tierhouse.functions.dates import parse_date
from tierhouse.functions.numbers import parse_decimal, parse_int
from tierhouse.lakehouse import Run
from tierhouse.operators import quality
from tierhouse.operators.dedup import latest_per_key
from tierhouse.operators.joins import prefilter_by_keys
from tierhouse.operators.scd2 import Scd2Policy
from tierhouse.operators.validation import ValidationRules
from tierhouse.sources.frames import materialize

TEXT_COLUMNS = (
    "sale_id",
    "customer_id",
    "product_id",
    "sale_date",
    "quantity",
    "unit_price",
    "region",
    "note",
)
SOURCE_COLUMNS = (*TEXT_COLUMNS, "modified_date")
TYPED_COLUMNS = (*SOURCE_COLUMNS, "revenue", "_batch_id", "_ingested_at")

# Keep the latest record by ingestion time, then modification time; other columns are tie-breakers.
DEDUP_ORDER = ("_ingested_at", "modified_date", *TEXT_COLUMNS, "_batch_id")

MEASURE_COLUMNS = ("quantity", "revenue")
ATTRIBUTE_COLUMNS = ("customer_id", "product_id", "sale_date", "unit_price", "region")

# By default, only a change to a measure column creates a new version of a sale.
TRACK_MEASURES = Scd2Policy(keys=("sale_id",), tracked=MEASURE_COLUMNS)
TRACK_ALL = Scd2Policy(keys=("sale_id",), tracked=MEASURE_COLUMNS + ATTRIBUTE_COLUMNS)


def cast_sales(raw_sales: DataFrame) -> DataFrame:
    """Cast raw sales to the Silver schema, fill defaults and derive ``revenue``.

    Bad values cannot fail the job: unparseable numbers become 0 and unparseable dates null, and
    validation then rejects the row. Other columns pass through.
    """
    typed_sales = raw_sales.withColumns(
        {
            **{
                key: expr(f"string({key})")
                for key in ("sale_id", "customer_id", "product_id")
            },
            "sale_date": parse_date(col("sale_date")),
            "quantity": zeroifnull(parse_int(col("quantity"))),
            "unit_price": zeroifnull(parse_decimal(col("unit_price"), "decimal(18,4)")),
            "region": expr("coalesce(upper(trim(region)), 'UNKNOWN')"),
        }
    )
    revenue = expr("cast(round(quantity * unit_price, 2) AS decimal(28,2))")
    return typed_sales.withColumn("revenue", revenue)


def build_sales_rules(today: date) -> ValidationRules:
    """Build the Silver validation rules for typed sales. A null customer or product is allowed."""
    return ValidationRules(
        {
            "missing_id": isnull("sale_id"),
            "bad_quantity": expr("quantity <= 0"),
            "bad_price": expr("unit_price <= 0"),
            "bad_date": isnull("sale_date"),
            "future_date": col("sale_date") > today,
        }
    )


def get_latest_valid_sales(
    typed_sales: DataFrame, today: date, per_batch: bool = False
) -> DataFrame:
    """Return the latest valid record for each sale, overall or per batch.

    Validation runs before deduplication, so an older valid record is kept over a newer invalid one.
    """
    keys = ["sale_id", "_batch_id"] if per_batch else ["sale_id"]
    return latest_per_key(
        build_sales_rules(today).valid(typed_sales), keys, DEDUP_ORDER
    )


def preview_changes(history: DataFrame, typed_sales: DataFrame, run: Run) -> DataFrame:
    """Compute the SCD2 changes for the deduplicated sales, as input to ``TRACK_MEASURES.merge``.

    Only the fact table columns are kept, materialized in scratch storage. Silver is not modified.
    """
    latest = get_latest_valid_sales(typed_sales, run.today).select(
        "sale_id", *MEASURE_COLUMNS, *ATTRIBUTE_COLUMNS
    )
    versions = TRACK_MEASURES.versions(latest, lit(run.now))
    changes = TRACK_MEASURES.changes(
        prefilter_by_keys(history, typed_sales, ["sale_id"]), versions
    )
    return materialize(changes, "changes")


def build_sales_checks(customers: DataFrame, today: date) -> list[quality.Check]:
    """Build the five data quality checks that sales should pass before promotion to Gold."""
    return [
        quality.not_null("sale_id"),
        quality.not_negative("unit_price"),
        quality.unique("sale_id"),
        quality.not_future("sale_date", today),
        quality.references("customer_id", customers),
    ]
