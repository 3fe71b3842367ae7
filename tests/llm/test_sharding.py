"""Tests for exact shard sizes and uniform, deterministic shuffling."""

import zlib
from collections import Counter
from math import comb
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.builders import physical_plan
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    empty_documents,
    edge_case_documents,
    read_sample_rows,
)
from tierhouse.llm import hypergeometric, queries
from tierhouse.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    write_shards,
)


def assert_contiguous_slots(sharded_df, num_rows: int, num_shards: int) -> None:
    assert_rows_equal(
        sharded_df.select("shard", "slot"),
        [(i % num_shards, i // num_shards) for i in range(num_rows)],
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 2, 4])
    frequencies = Counter(
        tuple(hypergeometric.draw(rng, counts, 4)) for _ in range(10_000)
    )
    for outcome, frequency in frequencies.items():
        probability = np.prod(list(map(comb, counts, outcome))) / comb(9, 4)
        assert frequency / 10_000 == pytest.approx(probability, abs=0.015)


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    source_sizes = np.array([7 * 10**11, 0, 3 * 10**11 + 1])
    target_sizes = hypergeometric.even_sizes(10**12 + 1, 40)
    matrix = sample_communication_matrix(source_sizes, target_sizes, seed=3)
    assert (
        matrix.sum(1).tolist() == source_sizes.tolist()
        and matrix.sum(0).tolist() == target_sizes.tolist()
    )
    assert np.allclose(matrix[0] / target_sizes, 0.7, atol=1e-4)


def test_shuffle_is_uniform_and_depends_only_on_seed_and_content(spark):
    df = spark.range(10_001)
    sharded_df = assign_shards(df, 3)
    assert_contiguous_slots(sharded_df, 10_001, 3)
    assert (
        abs(sharded_df.corr("id", "slot")) < 0.04
        and abs(sharded_df.corr("id", "shard")) < 0.04
    )
    assert_rows_equal(assign_shards(df.repartition(5), 3), sharded_df)
    assert assign_shards(df, 3, seed=1).intersect(sharded_df).count() < 10


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    df = spark.range(9000).select(when(col("id") % 2 == 0, col("id")).alias("id"))
    sharded_df = assign_shards(df, 4)
    assert_contiguous_slots(sharded_df, 9000, 4)
    assert all(
        1000 < row[1] < 1250
        for row in sharded_df.where("id IS NULL").groupBy("shard").count().collect()
    )


def test_partitions_are_balanced_when_partition_count_exceeds_matrix_side(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "24")
    sharded_df = assign_shards(spark.range(12_001), 2, matrix_side=4)
    assert_contiguous_slots(sharded_df, 12_001, 2)
    assert (
        abs(sharded_df.corr("id", "slot")) < 0.04
        and abs(sharded_df.corr("id", "shard")) < 0.04
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in sharded_df.select(spark_partition_id(), "slot").collect()
    )
    assert len(partition_sizes) == 24 and max(partition_sizes.values()) < 600


def test_colocated_duplicates_are_distributed_to_every_shard(spark):
    df = spark.range(8000).select(when(col("id") >= 200, col("id")).alias("id"))
    sharded_df = assign_shards(df, 4, matrix_side=1)
    duplicates_per_shard = Counter(
        row.shard for row in sharded_df.collect() if row.id is None
    )
    assert len(duplicates_per_shard) == 4 and min(duplicates_per_shard.values()) > 25


def test_assigns_slots_to_all_edge_case_rows(spark):
    sharded_df = assign_shards(edge_case_documents(spark), 40)
    assert_contiguous_slots(sharded_df, len(EDGE_CASE_ROWS), 40)
    assert_rows_equal(
        sharded_df.select(*sharded_df.columns[:5], "target"),
        [(*row, "mine") for row in EDGE_CASE_ROWS],
    )
    assert assign_shards(empty_documents(spark), 40).count() == 0


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(spark.range(501), str(tmp_path / "shards"), 2)
    for shard, size in enumerate((251, 250)):
        part_files = sorted(
            Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet")
        )
        slots = [
            slot
            for path in part_files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert slots == list(range(size)) and len(part_files) > 1


def test_query_returns_metadata_for_every_document_without_python_workers(
    spark, sample_dir
):
    result_df = queries.uniform_shards(spark, sample_dir)
    rows = [
        (row["doc_id"], row["text"].encode())
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.drop("shard", "slot"), expected)
    assert_contiguous_slots(result_df, len(rows), 40)
    assert not any(
        keyword in physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
