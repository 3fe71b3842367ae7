"""Tests that distinct counts over overlapping groups keep the work per task bounded."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from tests.builders import physical_plan
from tests.comparison import assert_rows_equal
from tierhouse.operators import distinct


@pytest.mark.parametrize("members", [2000, 6000])
def test_partition_count_scales_with_group_fanout(spark, monkeypatch, members):
    def assign_ten_groups(cells_df):
        return cells_df.withColumn("team", expr("explode(sequence(0, 9))"))

    monkeypatch.setattr(distinct, "PAIRS_PER_TASK", 1000)
    df = spark.range(members).selectExpr("id", "id AS cell")
    counts_df = distinct.count_distinct_overlapping(
        df, "id", ["cell"], assign_ten_groups, ["team"], "n"
    )
    repartition_match = re.search(
        r"\(_first_member#\w+, (\d+)\), REPARTITION_BY_NUM", physical_plan(counts_df)
    )
    assert repartition_match and members * 10 / int(repartition_match[1]) <= 1000
    assert_rows_equal(counts_df, [(team, members) for team in range(10)])


def test_counts_all_distinct_members_without_cell_columns(spark):
    def assign_single_group(cells_df):
        return cells_df.withColumn("team", lit(0))

    df = spark.range(20).selectExpr("nullif(id % 5, 0) AS id")
    counts_df = distinct.count_distinct_overlapping(
        df, "id", [], assign_single_group, ["team"], "n"
    )
    assert_rows_equal(counts_df, [(0, 5)])
