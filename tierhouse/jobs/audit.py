"""Audit columns added by each layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tierhouse.lakehouse import Run

FULL = "full"
INCREMENTAL = "incremental"


def add_batch_metadata(df: DataFrame, run: Run) -> DataFrame:
    """Add the ingestion timestamp and batch id."""
    return df.withColumns(
        {"_ingested_at": lit(run.now), "_batch_id": lit(run.batch_id)}
    )


def add_full_load_metadata(df: DataFrame, run: Run) -> DataFrame:
    """Add batch metadata and mark the rows as a full load."""
    return add_batch_metadata(df, run).withColumn("_load_type", lit("full_load"))


def add_source_metadata(
    landing_df: DataFrame, source: str, load_type: str = INCREMENTAL
) -> DataFrame:
    """Add the source table, landing file path and load type. Requires a file-based DataFrame."""
    if load_type not in (FULL, INCREMENTAL):
        raise ValueError(
            f"The load type is {FULL!r} or {INCREMENTAL!r}, not {load_type!r}"
        )
    return landing_df.withColumns(
        {
            "_source_table": lit(source),
            "_source_file": col("_metadata.file_path"),
            "_load_type": lit(load_type),
        }
    )


def add_silver_metadata(df: DataFrame, run: Run) -> DataFrame:
    """Add the Silver processing timestamp and batch id."""
    return df.withColumns(
        {"_silver_processed_at": lit(run.now), "_silver_batch_id": lit(run.batch_id)}
    )


def add_gold_metadata(df: DataFrame, run: Run) -> DataFrame:
    """Add the Gold load timestamp."""
    return df.withColumn("_gold_loaded_at", lit(run.now))
