"""Test that Z-ordering, bucketing and compaction preserve rows and give the expected file layout."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.builders import facts, physical_plan
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tierhouse.jobs.distribution import copy_by_year_range
from tierhouse.operators import layout
from tierhouse.operators.layout import CompactionResult, compact, zorder
from tierhouse.plans.gold import fact_partitioned_copy, zorder_fact_sales
from tierhouse.plans.inputs import read_facts
from tierhouse.sources.frames import materialize


def assert_files_clustered(df, columns):
    for column in columns:
        values = [value for (value,) in collect_sorted_rows(df.select(column))]
        file_stats = collect_sorted_rows(
            df.groupBy("file_name").agg(F.min(column), F.max(column), count("*"))
        )
        weighted_rows_in_range = sum(
            row_count
            * max(0, bisect_left(values, max_value) - bisect_right(values, min_value))
            for _, min_value, max_value, row_count in file_stats
        )
        assert len(file_stats) >= 16
        assert weighted_rows_in_range / len(values) ** 2 <= 2 / math.sqrt(
            len(file_stats)
        )


def test_zorder_preserves_facts_and_clusters_by_date_and_region(spark, data_dir):
    stored_df = zorder_fact_sales(spark, data_dir)
    assert_rows_equal(stored_df.drop("file_name"), read_facts(spark, data_dir))
    assert_files_clustered(stored_df, ["sale_date", "region"])


@pytest.mark.parametrize(
    "columns",
    [
        ("hash(id) AS x", "hash(id, 1) AS y"),
        ("id AS x", "id AS y"),
        ("if(id % 3 = 0, 0, hash(id)) AS x", "if(id % 3 = 0, '', string(id % 7)) AS y"),
    ],
    ids=["independent", "correlated", "one dominant pair"],
)
def test_zorder_produces_balanced_clustered_files_for_any_distribution(
    spark, lake, columns
):
    df = spark.range(0, 32_000, numPartitions=64).selectExpr(*columns)
    stored_df = (
        lake.gold("points").replace(zorder(df, ["x", "y"], rows_per_file=1000)).rows
    )
    with_file_name_df = stored_df.select("*", "_metadata.file_name")
    assert_files_clustered(with_file_name_df, ["x", "y"])
    assert (
        max(
            Counter(collect_sorted_rows(with_file_name_df.select("file_name"))).values()
        )
        < 1500
    )


def test_zorder_spreads_duplicate_rows_from_one_file_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS x", "1 AS y"
    )
    clustered_df = zorder(materialize(df, "copies"), ["x", "y"])
    partition_sizes = Counter(
        collect_sorted_rows(clustered_df.select(spark_partition_id()))
    )
    assert len(partition_sizes) == 16 and max(partition_sizes.values()) < 800


@pytest.mark.parametrize("size", [0, 1, 16])
def test_zorder_handles_small_inputs_with_nulls(spark, size):
    df = spark.range(size).selectExpr("nullif(id, 3) AS x", "string(NULL) AS y")
    clustered_df = zorder(df, ["x", "y"])
    assert_rows_equal(clustered_df, df)
    assert (
        len(set(collect_sorted_rows(clustered_df.select(spark_partition_id())))) == size
    )


def test_partitioned_copy_writes_rows_to_correct_partition_and_bucket(spark, data_dir):
    copy_df = fact_partitioned_copy(spark, data_dir)
    assert_rows_equal(
        copy_df.drop("year", "year_range", "bucket"), read_facts(spark, data_dir)
    )
    misplaced_df = copy_df.where(
        r"""year <> year(sale_date) OR year_range <> least(greatest(year - 2019, 0), 6)
            OR bucket <> int(regexp_extract(_metadata.file_name, '_(\\d+)\\.c'))"""
    )
    assert_rows_equal(misplaced_df, [])
    assert "PartitionFilters: [isnotnull(year_range" in physical_plan(
        copy_df.where("year_range = 2")
    )


def test_skewed_customer_bucket_is_written_by_multiple_tasks(spark, lake, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    copy_df = copy_by_year_range(
        lake, facts(spark, *[("2024-01-01", 1)] * 400).repartition(16)
    )
    assert_rows_equal(copy_df.groupBy("bucket").count().select("count"), [(400,)])
    assert len(copy_df.inputFiles()) >= 4


def test_compaction_rewrites_only_fragmented_partitions(spark, lake):
    table = lake.bronze("dbo.t")
    fragmented_df = spark.range(0, 2500, numPartitions=20).selectExpr(
        "'x' AS text", "'01' AS _batch_id"
    )
    single_file_df = spark.range(0, 10, numPartitions=1).selectExpr(
        "string(id) AS text", "'02' AS _batch_id"
    )
    table.overwrite(fragmented_df.union(single_file_df))
    untouched_files = {path for path in table.read().inputFiles() if "=02" in path}

    result = compact(table, rows_per_file=1000)
    assert result.files_before == 21 and 4 <= result.files_after <= 7
    assert_rows_equal(spark.table(table.name), fragmented_df.union(single_file_df))
    assert untouched_files < set(table.read().inputFiles())
    assert (
        max(
            Counter(
                collect_sorted_rows(table.read().select("_metadata.file_path"))
            ).values()
        )
        <= 1000
    )
    assert compact(table, rows_per_file=1000) == CompactionResult(
        result.files_after, result.files_after
    )


def test_zorder_file_count_can_exceed_sample_resolution(spark, monkeypatch):
    monkeypatch.setattr(layout, "_MAX_Z_BITS", 4)
    df = spark.range(20_000).selectExpr("hash(id) AS x", "id % 5 AS y")
    clustered_df = zorder(df, ["x", "y"], rows_per_file=500)
    partition_sizes = Counter(
        collect_sorted_rows(clustered_df.select(spark_partition_id()))
    )
    assert len(partition_sizes) == 40 and max(partition_sizes.values()) < 750
