"""Test Stupid Backoff scoring against an in-memory reference model."""

import math
import random
from collections import Counter

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    empty_documents,
    edge_case_documents,
    read_sample_rows,
    split_words,
)
from tierhouse.llm import queries
from tierhouse.llm.backoff import score_documents


def brute_force(docs: list[tuple], order: int = 3) -> list[tuple]:
    tokenized_docs = [tuple(split_words(text, lower=True)) for _, text in docs]
    counts_by_doc, corpus_counts = [], Counter()
    for words in tokenized_docs:
        spans = ((i, i + size) for size in range(order + 1) for i in range(len(words)))
        counts_by_doc.append(
            Counter(words[start:end] for start, end in spans if end <= len(words))
        )
        corpus_counts.update(counts_by_doc[-1])
    rows = []
    for (doc_id, _), words, doc_counts in zip(docs, tokenized_docs, counts_by_doc):
        log_score, n_backoffs = 0.0, 0
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            while len(ngram) > 1 and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            smoothing, context = len(ngram) == 1, ngram[:-1]
            log_score += math.log(
                (corpus_counts[ngram] - doc_counts[ngram] + smoothing)
                / (corpus_counts[context] - doc_counts[context] + smoothing)
            )
        log_score += n_backoffs * math.log(0.4)
        rows.append(
            (
                doc_id,
                len(words),
                n_backoffs,
                log_score,
                math.exp(-log_score / len(words)) if words else None,
            )
        )
    return rows


def test_scores_match_hand_computed_values(spark):
    scores = score_documents(documents(spark, ["a b c", "A b c b", "a b b x"])).where(
        "doc_id = 2"
    )
    word_scores = [3 / 8, 2 / 2, 0.4**2 * 4 / 8, 0.4**2 * 1 / 8]
    assert_rows_equal(
        scores.select("n_backoffs", "log_score"),
        [(4, math.log(math.prod(word_scores)))],
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_are_independent_of_chunking_and_partitioning(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("aaabbcdef", k=rng.randrange(60))) for _ in range(120)
    ]
    result = score_documents(
        documents(spark, texts), order, chunk_bytes=300, partition_grams=250
    )
    assert_rows_equal(result, brute_force(list(enumerate(texts)), order))


def test_handles_edge_cases_and_empty_input(spark):
    assert_rows_equal(
        score_documents(edge_case_documents(spark)),
        brute_force([row[:2] for row in EDGE_CASE_ROWS]),
    )
    assert score_documents(empty_documents(spark)).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_rows_equal(queries.backoff_scores(spark, sample_dir), brute_force(docs))
