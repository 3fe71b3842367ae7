"""Tests for quality classifier training, holdout accuracy and label leakage."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    empty_documents,
    edge_case_documents,
    prose,
    read_sample_rows,
)
from tierhouse.llm import queries
from tierhouse.llm.quality_classifier import (
    TrainingConfig,
    score_documents,
    train_classifier,
)
from tierhouse.sources.frames import create_local_dataframe

LABELS_SCHEMA = "doc_id long, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(hash_bits=14, min_steps=2000)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_classifier_generalizes_via_subwords_and_scores_full_text(spark):
    # Synthetic low-quality documents use words that share a suffix.
    texts = [prose(i, 30).replace(" ", "zqx " if i % 2 else " ") for i in range(200)]
    docs_df = documents(spark, [*texts, " ".join(texts[0:20:2] + texts[1::2])])
    labels_df = create_local_dataframe(
        spark, [(i, 1 - i % 2) for i in range(100)], LABELS_SCHEMA
    )
    config = TrainingConfig(max_examples=60, hash_bits=14, min_steps=2000)
    model = train_classifier(docs_df, labels_df, training=config)
    scores = dict(score_documents(docs_df, model).select("doc_id", "score").collect())
    assert (
        all((scores[i] > 0.5) == (i % 2 == 0) for i in range(100, 200))
        and scores[200] < 0.5
    )
    retrained_model = train_classifier(
        docs_df.repartition(3), labels_df, training=config
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_classifier_handles_edge_case_rows(spark):
    docs_df = edge_case_documents(spark)
    labels_df = create_local_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (7, 0), (8, None), (None, 0)],
        LABELS_SCHEMA,
    )
    model = train_classifier(docs_df, labels_df, training=FAST_TRAINING_CONFIG)
    scored_rows = (
        score_documents(docs_df, model).select("text", "score", "key").collect()
    )
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        row[1:] == (scores[row.text], "mine") for row in scored_rows
    )
    assert (
        0 <= scores[None] == scores[""] < 0.1
        and 0.9 < scores[EDGE_CASE_ROWS[0][1]] <= 1
    )
    assert score_documents(empty_documents(spark), model).count() == 0


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_classifier(
        empty_documents(spark),
        create_local_dataframe(spark, [], LABELS_SCHEMA),
        training=FAST_TRAINING_CONFIG,
    )
    assert_rows_equal(
        score_documents(documents(spark, ["a b", None]), model).select("score"),
        [(0.5,)] * 2,
    )


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_sample_rows(sample_dir, "labels")
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(row.held_out == is_held_out(row.doc_id) for row in predictions.values())
    assert all(row.predicted == (row.score >= 0.7) for row in predictions.values())
    held_out = [row for row in labels if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row["quality"] for row in held_out]
        )
        >= 0.95
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    for table, rows in (
        ("labels", labels),
        ("documents", read_sample_rows(sample_dir, "documents")),
    ):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)), predictions.values()
    )
