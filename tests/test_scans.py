"""Reports and streams avoid scanning more of a large table than they need."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tests.builders import utc_timestamp, landed
from tests.comparison import assert_rows_equal
from tierhouse.measures.evaluation import Request, evaluate
from tierhouse.operators.joins import within_ranges_of
from tierhouse.periods import Grain
from tierhouse.plans import kpis
from tierhouse.plans.inputs import REPORT_USER, read_model
from tierhouse.sources import schemas
from tierhouse.streaming import totals
from tierhouse.streaming.runner import read_folder_stream


def rows_scanned(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_dashboard_with_daily_sums_scans_fact_table_once(spark, sample_dir):
    dashboard = kpis.sales_dashboard_refresh(spark, sample_dir)
    plan = dashboard._jdf.queryExecution().optimizedPlan().toString()
    assert (
        sum("Relation [" in line and "sale_id#" in line for line in plan.splitlines())
        == 1
    )


@pytest.mark.parametrize("attribute", ["territory", "category"])
def test_daily_sums_preserve_results_and_row_level_security(
    spark, sample_dir, attribute
):
    model = read_model(spark, sample_dir, "products", "regions", "access_map")
    measures = ["total_revenue", "revenue_ytd", "revenue_pct_of_total"]
    request = Request(measures, [attribute], Grain.QUARTER, user=REPORT_USER)
    assert_rows_equal(
        evaluate(model.with_daily_sums(), request), evaluate(model, request)
    )


def test_key_ranges_cover_all_batch_keys(spark):
    df = spark.range(1000)
    batch = df.where("id % 7 = 0 AND id < 500").union(spark.sql("SELECT bigint(NULL)"))
    matched_ids = {
        row.id for row in within_ranges_of(df, batch, "id", ranges=4).collect()
    }
    assert set(range(0, 500, 7)) <= matched_ids <= set(range(500))
    assert within_ranges_of(df, batch.limit(0), "id").isEmpty()


def test_small_batch_prunes_scan_of_existing_records(spark, lake, monkeypatch):
    def ingest_batch(batch_id: str, df: DataFrame) -> None:
        df.write.parquet(lake.landing("sales", batch_id))
        stream_df = read_folder_stream(spark, lake.landing("sales"), schemas.RAW_SALES)
        totals.start_monthly_totals(
            lake, stream_df, utc_timestamp("2024-06-01")
        ).awaitTermination()

    def spy_within_ranges_of(*args) -> DataFrame:
        pruned_df = within_ranges_of(*args)
        scanned_row_counts.append(rows_scanned(pruned_df))
        return pruned_df

    scanned_row_counts = []
    monkeypatch.setattr(totals, "within_ranges_of", spy_within_ranges_of)
    ids = expr("explode(transform(sequence(1, 200000), n -> 's' || n))")
    ingest_batch("first", landed(spark, {}).withColumn("sale_id", ids))
    update = {
        "sale_id": "s77",
        "quantity": "4",
        "_ingested_at": utc_timestamp("2024-03-02"),
    }
    ingest_batch("second", landed(spark, update, {"sale_id": "t1"}))
    assert 0 < sum(scanned_row_counts) <= 40_000
    expected = [("2024-01", "EAST", 200_001, 200_004, 2_000_040)]
    assert_rows_equal(totals.get_live_monthly_table(lake).read(), expected)
