"""Jobs produce the same output and row counts when tasks fail partway and are retried."""

from pyspark import TaskContext

from tests.builders import utc_timestamp
from tests.comparison import assert_rows_equal
from tierhouse import Lakehouse, Run
from tierhouse.jobs.distribution import copy_by_year_range
from tierhouse.jobs.gold import build_gold
from tierhouse.jobs.incremental_load import load_source
from tierhouse.jobs.silver import run_silver
from tierhouse.plans.inputs import read_facts
from tierhouse.sources.parquet import read_landing, read_table
from tierhouse.star import FACT_COLUMNS, get_current_facts, monthly_sales

RUN = Run("run-1", utc_timestamp("2026-01-01"))
SOURCE = "dbo.sales"


def fail_first_attempt(df):
    """Wrap ``df`` so that each task's first attempt fails after emitting all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retried_load_writes_and_counts_each_row_once(spark, lake, odd_dir):
    df = read_table(spark, odd_dir, "dim_customer").dropna(subset="last_modified")
    reader = {SOURCE: fail_first_attempt(df)}.get
    outcome = load_source(lake, reader, "nightly", SOURCE, "last_modified", RUN.now)
    assert outcome.rows_copied == df.count()
    assert_rows_equal(read_landing(spark, lake.landing(SOURCE)).select(*df.columns), df)


def test_retried_salted_silver_merge_matches_baseline(
    spark, lake, odd_dir, no_broadcast
):
    bronze = read_table(spark, odd_dir, "raw_sales")
    history = read_table(spark, odd_dir, "sales_history")
    baseline = Lakehouse.scratch(spark)
    counts = run_silver(baseline, SOURCE, RUN, bronze, history)

    assert (
        run_silver(
            lake, SOURCE, RUN, fail_first_attempt(bronze), fail_first_attempt(history)
        )
        == counts
    )
    assert_rows_equal(lake.silver(SOURCE).read(), baseline.silver(SOURCE).read())
    assert_rows_equal(
        lake.quarantine(SOURCE).read(), baseline.quarantine(SOURCE).read()
    )


def test_retried_gold_clustering_does_not_drop_or_duplicate_facts(spark, lake, odd_dir):
    history = read_table(spark, odd_dir, "sales_history")
    gold = build_gold(lake, fail_first_attempt(history), RUN)
    assert_rows_equal(gold.facts.select(*FACT_COLUMNS), get_current_facts(history))
    assert_rows_equal(
        gold.monthly.drop("_gold_loaded_at"), monthly_sales(get_current_facts(history))
    )


def test_retried_bucketed_copy_writes_each_fact_once(spark, lake, odd_dir):
    facts = read_facts(spark, odd_dir)
    assert_rows_equal(
        copy_by_year_range(lake, fail_first_attempt(facts)).select(*FACT_COLUMNS), facts
    )
