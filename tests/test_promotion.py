"""Test that promotion adds no extra fact shuffles when there are many duplicate sales."""

import pytest
from pyspark.sql.functions import expr, lit, timestamp_seconds

from tests.builders import utc_timestamp, facts, physical_plan
from tests.comparison import assert_rows_equal
from tierhouse import Run
from tierhouse.jobs import promotion
from tierhouse.operators import joins, key_filter
from tierhouse.star import monthly_sales


def test_many_duplicate_sales_are_detected_once_for_all_writes(
    spark, lake, monkeypatch, no_broadcast
):
    unique_count, duplicate_count = 110_000, 100_001
    sales_df = spark.range(unique_count + duplicate_count).crossJoin(
        facts(spark, ("2024-01-15", "1"))
    )
    history_df = sales_df.withColumns(
        {
            "sale_id": expr(f"string(id % {unique_count})"),
            "_effective_from": timestamp_seconds("id"),
            "_is_current": lit(True),
        }
    )
    monkeypatch.setattr(
        promotion, "publish_checked", lambda _lake, valid_df, *_: valid_df
    )
    customers_df = spark.sql("SELECT 'c1' AS customer_id")
    result = promotion.promote(
        lake, history_df, customers_df, Run("run-1", utc_timestamp("2024-06-01"))
    )
    assert "Exchange" not in physical_plan(result.published)
    assert (result.published.count(), result.held.count()) == (
        unique_count,
        duplicate_count,
    )


def test_monthly_aggregate_excludes_revenue_from_count_distinct_expand(spark):
    plan = physical_plan(monthly_sales(facts(spark, ("2024-01-15", "1"))))
    assert not any("Expand" in line and "revenue" in line for line in plan.splitlines())


@pytest.mark.parametrize(
    "kind, words", [("bigint", 64), ("bigint", 2), ("bigint", 1), ("int", 64)]
)
def test_sparse_lookup_matches_left_join(spark, no_broadcast, monkeypatch, kind, words):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    df = spark.range(3000).selectExpr("id", "nullif(id % 1000 - 500, 7) AS key")
    dimension_df = spark.range(100).selectExpr(
        f"{kind}(nullif(id % 90 - 40, 3)) AS key", "id AS n"
    )
    assert_rows_equal(
        joins.sparse_lookup(df, dimension_df, ["key"]),
        df.join(dimension_df, "key", "left"),
    )
