"""Test MinHash clusters against exact pairwise Jaccard similarity of shingle sets."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    reference_component_ids,
    empty_documents,
    edge_case_documents,
    prose,
    read_sample_rows,
    split_words,
)
from tierhouse.llm import queries
from tierhouse.llm.components import connected_components
from tierhouse.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tierhouse.llm.runtime import workspace
from tierhouse.sources.frames import create_local_dataframe


def brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, text in enumerate(texts):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    candidate_pairs = {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_component_ids(len(texts), edges)
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in enumerate(roots)]


def test_collision_rate_matches_jaccard_similarity():
    config = SimilarityConfig(shingle_words=1)
    collision_counts = []
    for seed in range(300):
        n_words = 50 if seed % 10 else 2500
        words = [f"w{seed}x{i}" for i in range(n_words)]
        texts = pa.array(
            [" ".join(words[: n_words * 9 // 10]), " ".join(words[n_words // 10 :])]
        )
        left_signature, right_signature = map(
            config.signature, config.shingle_sets(texts)
        )
        collision_counts.append((left_signature == right_signature).sum())
    assert np.mean(collision_counts) == pytest.approx(0.8 * 128, abs=1)
    assert np.std(collision_counts) == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert min(collision_counts) >= config.min_collisions


@pytest.mark.parametrize("cell_load", [400_000, 8000])
def test_clusters_at_threshold_are_exact_regardless_of_cell_size(spark, cell_load):
    unique_words = [f"u{i}" for i in range(103)]
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[:83]),
        " ".join(unique_words[21:]),
    ]
    texts += [replace_random_words(prose(1, 150), i, 1 + i % 4) for i in range(90)]
    texts += [f"{prose(2, 80)} {prose(100 + i, 6 + i)}" for i in range(30)]
    chain_words = prose(3, 400).split(" ")
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += ["Two  Words", "two\twords", "two words more", "ÉTÉ", "été", "", "", None]
    random.Random(0).shuffle(texts)
    result = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=4), cell_load
    )
    assert_rows_equal(result, brute_force(texts, 4))


def test_handles_edge_case_rows(spark, no_broadcast):
    result = find_near_duplicates(edge_case_documents(spark)).drop("n_shingles")
    canonical_rows = [
        (doc_id, doc_id, True)
        for doc_id in (1, 1, 1, None, None, -5, 6, 7, 8, 9, 2**63 - 1)
    ]
    assert_rows_equal(result, [*canonical_rows, (2, 1, False), (None, 1, False)])


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    docs = edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = (1, 1, None, None, -5, 6, 7, 8, 9, 2**63 - 1)
    assert_rows_equal(
        deduplicated.select("doc_id", "key"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(empty_documents(spark)).count() == 0


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(100, 160)]
    with workspace(spark, "test") as store:
        result = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), store, "graph"
        )
        components = defaultdict(set)
        for row in result.collect():
            components[row.component].add(row.node)
    assert sorted(components.values(), key=min) == [
        set(range(61)),
        {*range(100, 160), 200},
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (rows[i]["doc_id"], n_shingles, rows[root]["doc_id"], is_kept)
        for i, n_shingles, root, is_kept in brute_force(
            [row["text"] for row in rows], 4
        )
    ]
    assert_rows_equal(queries.minhash_near_dedup(spark, sample_dir), expected)
