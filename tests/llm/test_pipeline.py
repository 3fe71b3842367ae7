"""Test the corpus pipeline end to end, and each stage in isolation on edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    empty_documents,
    edge_case_documents,
    prose,
)
from tierhouse.llm.piece_codec import decode_documents
from tierhouse.sources.frames import create_local_dataframe

EXPECTED_EDGE_CASE_COUNTS = {
    "quality_rules": 8,
    "minhash_near_dedup": 10,
    "suffix_array_dedup": 11,
    "sentencepiece_encoding": 13,
}


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [prose(i, 200) for i in range(60)]
    shared_passage = prose(99, 60)
    injected_texts = {
        60: f"{prose(60, 100)} {shared_passage}",
        61: f"{prose(61, 100)}\n{shared_passage}",
        62: clean_texts[0],
        63: replace_random_words(clean_texts[1], 0, 2),
        64: "too short",
        65: "buy it now for less " * 30,
        66: None,
    }
    docs = documents(spark, [*clean_texts, *injected_texts.values()]).replace(
        ["s1", "s2"], "s0", "source"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = create_local_dataframe(
        spark, [(0, 1), (65, 0)], "doc_id long, quality int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    rows = decode_documents(
        corpus_pipeline.run_pipeline(spark, str(tmp_path))
    ).collect()
    expected = dict(
        enumerate([*clean_texts, injected_texts[60], f"{prose(61, 100)}\n"])
    )
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(row.decoded == row.text and row.n_chars == len(row.text) for row in rows)
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert len(rows) == pytest.approx(1.5 * len(expected), abs=2)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    result = stage(spark, edge_case_documents(spark), sample_dir)
    added_columns = ["ids", "n_tokens"] if stage is corpus_pipeline.tokenize else []
    assert result.columns == [*corpus_pipeline.COLUMNS, *added_columns]
    assert result.dtypes[:5] == empty_documents(spark).dtypes
    rows = result.collect()
    assert (
        len(rows) == EXPECTED_EDGE_CASE_COUNTS[name]
        if name in EXPECTED_EDGE_CASE_COUNTS
        else all(row.text for row in rows)
    )
    assert stage(spark, empty_documents(spark), sample_dir).collect() == []
