"""Parquet readers for landing batches and data folders with one ``<table>.parquet`` per table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources import schemas

# Source system interface used by loads: takes a table name and returns its rows.
SourceReader = Callable[[str], DataFrame]


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[table]).parquet(
        get_table_path(data_dir, table)
    )


def make_folder_reader(spark: SparkSession, data_dir: str) -> SourceReader:
    """Return a source reader for ``data_dir`` that maps ``dbo.sales`` to ``sales.parquet``."""
    return lambda source: spark.read.parquet(
        get_table_path(data_dir, source.rpartition(".")[2])
    )


def read_landing(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively read all Parquet files in the landing folders, merging their schemas."""
    return spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(
        *folders
    )
