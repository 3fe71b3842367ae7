"""Skew-aware operators match their plain Spark equivalents and distribute rows more evenly."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    expr,
    isnotnull,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tests.builders import physical_plan
from tests.comparison import assert_rows_equal
from tierhouse.operators.distinct import count_distinct_overlapping
from tierhouse.operators.hierarchy import flatten_hierarchy
from tierhouse.operators.joins import broadcast_if_small, lookup
from tierhouse.operators.ranking import with_rank
from tierhouse.operators.sequences import SkewAwareWindow
from tierhouse.operators.skew import find_hot_key_hashes, ordered_slice_id
from tierhouse.reports.telemetry import similar_index_pairs
from tierhouse.sources.frames import create_local_dataframe

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: half the rows have key 0, a sixth have a null key, and most tie on ``time``."""
    return spark.range(0, ROW_COUNT, numPartitions=24).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN int(id % 500) END AS key",
        "timestamp_micros(if(id % 5 = 0, pmod(hash(id), 9), 4)) AS time",
        "if(id % 997 < 2, id, NULL) AS rare",
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_only_hot_keys(skewed):
    hot_key_hashes = (
        skewed.where("key = 0 OR key IS NULL").select(xxhash64("key")).distinct()
    )
    assert_rows_equal(
        hot_key_hashes,
        [(key_hash,) for key_hash in find_hot_key_hashes(skewed, ["key"])],
    )
    assert ordered_slice_id(skewed, ["id"], ["time"]) is None


def test_slices_split_rows_with_tied_timestamps(skewed):
    slice_counts = skewed.groupBy(
        "key", ordered_slice_id(skewed, ["key"], ["time", "id"])
    ).count()
    assert slice_counts.agg(F.max("count")).first()[0] < ROW_COUNT / 16


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcast, how):
    dimension = spark.range(300).selectExpr("id AS key", "id * 2 AS double")
    assert_rows_equal(
        lookup(skewed, dimension, ["key"], how), skewed.join(dimension, "key", how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, skewed, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    dimension = spark.range(300).selectExpr("id AS key")
    assert largest_task_share(skewed.join(dimension, "key", "left")) > 0.5
    assert largest_task_share(lookup(skewed, dimension, ["key"])) < 0.25


def test_aggregate_is_broadcast_only_within_threshold(skewed, no_broadcast):
    key_counts = skewed.groupBy("key").count()
    assert "Broadcast" in physical_plan(
        skewed.join(broadcast_if_small(key_counts, 1000), "key")
    )
    assert "Broadcast" not in physical_plan(
        skewed.join(broadcast_if_small(key_counts, 10), "key")
    )
    assert_rows_equal(broadcast_if_small(key_counts, 10), key_counts)


@pytest.mark.parametrize("value", ["id", "rare"])
def test_lag_and_lead_cross_slice_boundaries(skewed, value):
    window = SkewAwareWindow.of(skewed, ["key"], ["time", "id"])
    actual = window.with_previous("before", col(value)).with_next("after", col(value))
    over_clause = "IGNORE NULLS OVER (PARTITION BY key ORDER BY time, id)"
    expected = skewed.selectExpr(
        "*", f"lag({value}) {over_clause}", f"lead({value}) {over_clause}"
    )
    assert_rows_equal(actual.rows, expected)


@pytest.mark.parametrize("dense", [True, False])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_banded_rank_matches_window_rank(skewed, keys, dense):
    score_expr = (
        "nullif(pmod(hash(id), 3000) - 500, 7) * if(id % 7 = 0, 0.0001, 1000.5)"
    )
    df = skewed.withColumn("score", expr(score_expr))
    rank = dense_rank() if dense else F.rank()
    window = Window.partitionBy(*keys).orderBy(desc("score"))
    expected = when(isnotnull("score"), rank.over(window))
    assert_rows_equal(
        with_rank(df, keys, "score", "rank", dense), df.withColumn("rank", expected)
    )


def test_rank_spreads_tied_rows_across_partitions(skewed, configure, no_broadcast):
    configure("spark.sql.adaptive.enabled", "false")
    ranked_df = with_rank(skewed, [], "key", "rank").withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = (
        ranked_df.groupBy("task").agg(count("rank").alias("rows")).collect()
    )
    assert max(row.rows for row in partition_sizes) < ROW_COUNT / 4


def test_overlapping_distinct_counts_match_exploded_counts(skewed):
    def with_divisors(cells_df):
        divisors = (
            "explode(filter(sequence(1, 12), divisor -> cell % divisor = 0)) AS divisor"
        )
        return cells_df.selectExpr("*", divisors)

    df = skewed.withColumn("cell", expr("pmod(hash(id), if(key < 200, 2, 400))"))
    assert_rows_equal(
        count_distinct_overlapping(
            df, "key", ["cell"], with_divisors, ["divisor"], "keys"
        ),
        with_divisors(df).groupBy("divisor").agg(count_distinct(struct("key"))),
    )


def test_flatten_hierarchy_handles_deep_chains_high_fanout_and_cycles(
    spark, no_broadcast
):
    chain = [(n, n - 1) for n in range(300)]
    siblings = [(n, 5) for n in range(1000, 1400)]
    cyclic = [(500, 501), (501, 502), (502, 500), (503, 500), (504, 504)]
    nodes = create_local_dataframe(
        spark, [*chain, *siblings, *cyclic, (600, None)], "id int, parent int"
    )
    assert_rows_equal(
        flatten_hierarchy(nodes, "id", "parent"),
        [(n, 0, n) for n, _ in chain]
        + [(n, 0, 6) for n, _ in siblings]
        + [(n, None, None) for n, _ in cyclic]
        + [(600, 600, 0)],
    )


def test_index_pairs_for_heavily_indexed_table_are_complete_and_balanced(spark):
    index_count = 2200
    columns = [
        "object_id",
        "index_id",
        "table_name",
        "index_name",
        "index_type",
        "type_desc",
    ]
    catalog = (
        spark.range(index_count)
        .selectExpr("1L", "id", "'t'", "'i'", "2", "'B'")
        .toDF(*columns)
    )
    pairs = similar_index_pairs(catalog)
    pair_stats = pairs.groupBy("index2_id").agg(count("*"), F.sum("index1_id"))
    assert_rows_equal(
        pair_stats, [(n, n, n * (n - 1) // 2) for n in range(1, index_count)]
    )
    assert largest_task_share(pairs) < 1 / 3
