"""Build a tokenized training mixture from raw documents.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one. All stages except the last return the
``documents`` columns. This script is part of ``tierhouse.llm``; see its operators for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tierhouse import build_session
from tierhouse.llm import minhash, mixing, piece_codec, quality_rules, suffix_dedup
from tierhouse.llm.queries import MIXTURE, read_corpus_table
from tierhouse.llm.runtime import stored
from tierhouse.llm.words import WORD_PATTERN

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using cutoffs calibrated on the ``labels`` table.

    Null and empty texts are dropped, and duplicate rows pass or fail together. In every stage,
    nulls in other columns are preserved, extra columns are dropped, and empty input produces
    empty output.
    """
    docs = docs.select(*COLUMNS)
    cutoffs = quality_rules.calibrate_cutoffs(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality_rules.apply_rules(docs, cutoffs).where("kept").select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping each cluster's lowest ID.

    Texts with no words are never near-duplicates. Identical rows are reduced to one.
    """
    similarity_config = minhash.SimilarityConfig(shingle_words=5, percent=80)
    return minhash.drop_near_duplicates(docs.select(*COLUMNS), similarity_config)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of at least 100 bytes, keeping the first occurrence.

    Modified documents have ``n_chars`` recomputed and are dropped if no words remain. All other
    rows, including null and empty texts, pass through unchanged.
    """
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("kept_text")).otherwise(col("n_chars"))
    return (
        suffix_dedup.remove_duplicate_spans(docs.select(*COLUMNS), min_bytes=100)
        .where(~is_modified | col("kept_text").rlike(WORD_PATTERN))
        .withColumns({"text": col("kept_text"), "n_chars": n_chars})
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to meet each source's target, then shuffle them.

    Null is treated as a separate source. Texts with no words are dropped.
    """
    return mixing.mix_sources(docs.select(*COLUMNS), MIXTURE).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ``ids`` and ``n_tokens`` columns. Null text yields null ``ids``."""
    return piece_codec.encode_documents(docs.select(*COLUMNS))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run_pipeline(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
