"""Queries that run each corpus operator with production settings on a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tierhouse.llm import (
    backoff,
    embedding_dedup,
    html_text,
    minhash,
    mixing,
    piece_codec,
    quality_classifier,
    quality_rules,
    sharding,
    suffix_dedup,
)
from tierhouse.sources.parquet import get_table_path

MIXTURE = mixing.MixtureConfig(
    mixing.repeating_weights(3, 1, 2), budget=1.5, max_epochs=2
)
NUM_SHARDS = 40
QUALITY_SCORE_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, inferring the schema from its files."""
    return spark.read.parquet(get_table_path(data_dir, table))


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 100+ bytes and return per-document counts and an output digest."""
    return suffix_dedup.remove_duplicate_spans(
        read_corpus_table(spark, sf_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality classifier, holding out a quarter of the ids, and score every document."""
    docs = read_corpus_table(spark, sf_dir)
    is_holdout = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    train_labels = read_corpus_table(spark, sf_dir, "labels").where(~is_holdout)
    model = quality_classifier.train_classifier(docs, train_labels)
    return quality_classifier.score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return html_text.extract_text(pages).select("page_id", "url", "text", "n_chars")


def uniform_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shuffled shards of equal row count, adding sizes and checksums."""
    text_bytes = col("text").cast("binary")
    return sharding.assign_shards(read_corpus_table(spark, sf_dir), NUM_SHARDS).select(
        "doc_id",
        (coalesce(octet_length(text_bytes), lit(0)).cast("long") + 16).alias("size"),
        crc32(coalesce(text_bytes, lit(b""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, with its source's target."""
    return (
        mixing.plan_mixture(read_corpus_table(spark, sf_dir), MIXTURE)
        .groupBy("row_id", "doc_id", "size", "source_size", "target")
        .agg((count("shard") * col("size")).alias("taken"))
        .drop("row_id")
    )


def minhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using MinHash on four-word shingles."""
    config = minhash.SimilarityConfig(shingle_words=4, percent=80)
    return minhash.find_near_duplicates(read_corpus_table(spark, sf_dir), config)


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and cluster at a cosine similarity of 0.95."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(vectors, min_cosine=0.95)


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each document and check whether decoding the ids restores its text."""
    encoded_df = piece_codec.encode_documents(read_corpus_table(spark, sf_dir))
    return piece_codec.decode_documents(encoded_df).select(
        "doc_id",
        "n_tokens",
        "ids",
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's trigram score and perplexity against the rest of the corpus."""
    return backoff.score_documents(read_corpus_table(spark, sf_dir), order=3)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply quality rules calibrated per language, returning each document's signals and result."""
    docs = read_corpus_table(spark, sf_dir)
    cutoffs = quality_rules.calibrate_cutoffs(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results_df = quality_rules.apply_rules(docs, cutoffs)
    return results_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "failed_rules"
    )
