"""Helpers for creating, collecting, caching and materializing intermediate DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.session import new_scratch_path


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_records(rows: DataFrame) -> list[dict]:
    """Collect a small result as dicts with UTC timestamps; ``collect`` gives naive local times."""
    return [
        {name: _to_utc(value) for name, value in record.items()}
        for record in rows.toArrow().to_pylist()
    ]


def collect_aggregates(rows: DataFrame, *aggregates: Column) -> tuple:
    """Compute global aggregates and return their values as a tuple."""
    return tuple(collect_records(rows.agg(*aggregates))[0].values())


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing a DataFrame to shared storage, which survives executor loss."""
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, purpose)
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _to_utc(value: object) -> object:
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )
