"""Test embedding near-duplicate detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    reference_component_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tierhouse.llm import queries
from tierhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tierhouse.llm.runtime import configure_workers, workspace
from tierhouse.llm.vector_cells import CellIndex, assign_cells
from tierhouse.sources.frames import create_local_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(vectors: np.ndarray) -> list[tuple]:
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    roots = reference_component_ids(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (i, int(adjacency[i].sum()) - 1, root, i == root)
        for i, root in enumerate(roots)
    ]


@pytest.mark.parametrize(
    "index",
    [CellIndex(16), CellIndex(16, sample_values=16 * 16 * 64)],
    ids=["one level", "two levels"],
)
def test_recall_of_pairs_just_above_threshold(spark, index):
    rng = np.random.default_rng(0)
    base = unit(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = unit(noise - (noise * base).sum(1, keepdims=True) * base)
    cosines = np.where(np.arange(2000) < 1500, 0.9501, 0.9499)[:, None]
    vectors = np.vstack(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    link_counts = np.array(
        [
            row[1]
            for row in collect_sorted_rows(find_near_duplicate_vectors(df, 0.95, index))
        ]
    )
    assert link_counts[1500:2000].sum() == 0 and link_counts.max() == 1
    assert link_counts[:1500].mean() == 1


def test_cell_size_is_bounded_when_sample_is_too_small_for_one_level(spark):
    configure_workers(spark)
    vectors = np.random.default_rng(2).normal(size=(4000, 8))
    rows = [(i, str(i).encode(), vector) for i, vector in enumerate(vectors.tolist())]
    nodes = create_local_dataframe(
        spark, rows, "node long, key binary, embedding array<double>"
    )
    six_way_index = CellIndex(cell_rows=25, sample_values=6 * 16 * 8)
    with workspace(spark, "cells") as store:
        assignments = (
            assign_cells(nodes, 0.95, six_way_index, store)
            .select("node", "cell")
            .collect()
        )
    cell_sizes = np.unique([cell for _, cell in assignments], return_counts=True)[1]
    assert sorted(node for node, _ in assignments) == list(range(4000))
    assert len(cell_sizes) > 120 and cell_sizes.max() < 100


def test_finds_all_pairs_in_cluster_much_larger_than_cell_size(spark):
    rng = np.random.default_rng(3)
    cluster = np.ones(64) + 0.1 * rng.normal(size=(1000, 64))
    vectors = np.vstack([cluster, rng.normal(size=(1000, 64))])
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    assert_rows_equal(
        find_near_duplicate_vectors(df, 0.95, CellIndex(16)), brute_force(vectors)
    )


def test_original_matches_all_mutually_dissimilar_near_duplicates(spark):
    rng = np.random.default_rng(4)
    original = unit(rng.normal(size=(1, 64)))
    noise = rng.normal(size=(5000, 64))
    near_duplicates = 0.96 * original + 0.28 * unit(
        noise - noise @ original.T * original
    )
    vectors = np.vstack([original, near_duplicates])
    result = find_near_duplicate_vectors(
        create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    assert result.where("vec_id = 0").first().n_links == 5000
    assert_rows_equal(result, brute_force(vectors))


def test_finds_pairs_across_cell_boundaries(spark):
    angles = np.random.default_rng(5).uniform(0, 2 * math.pi, 600)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    result = find_near_duplicate_vectors(
        df, 0.95, CellIndex(cell_rows=8, block_rows=16)
    )
    assert_rows_equal(result, brute_force(vectors))


@pytest.mark.parametrize("block_rows", [1024, 40])
def test_counts_each_pair_once_in_dense_cell(spark, block_rows):
    rng = np.random.default_rng(1)
    cluster = np.ones(16) + 0.22 * rng.normal(size=(200, 16))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:5], cluster[:5], rng.normal(size=(90, 16))])
    )
    index = CellIndex(cell_rows=60, block_rows=block_rows)
    result = find_near_duplicate_vectors(
        create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA), 0.95, index
    )
    assert_rows_equal(result, brute_force(vectors))


def test_handles_edge_case_vectors(spark, no_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
    ]
    rows += [(3, [1.0, 1.0, 0.0]), (4, [2.0, 2.0, 0.1]), (5, [-1.0, -1.0])]
    rows += enumerate(invalid_vectors, 10)
    result = find_near_duplicate_vectors(
        with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    )
    expected = [(1, 3, 1, True), (1, 3, 1, True), (None, 3, 1, False), (2, 3, 1, False)]
    expected += [(3, 1, 3, True), (4, 1, 3, False)]
    assert_rows_equal(
        result, expected + [(vec_id, 0, vec_id, True) for vec_id in (5, *range(10, 22))]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_local_dataframe(spark, [], SCHEMA)).count()
        == 0
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = [
        (rows[i]["vec_id"], n_links, rows[root]["vec_id"], is_kept)
        for i, n_links, root, is_kept in brute_force(
            np.array([row["embedding"] for row in rows])
        )
    ]
    assert_rows_equal(queries.embedding_near_dedup(spark, sample_dir), expected)
