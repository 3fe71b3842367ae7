"""Bounded samples used to partition work across tasks. They never affect query results."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, StructType

MAX_SAMPLE_SIZE = 1_000_000
_SEED = 17


def bounded_sample(df: DataFrame, size: int, row_count: int | None = None) -> DataFrame:
    """Return a uniform sample of about ``size`` rows, capped at roughly ``MAX_SAMPLE_SIZE``."""
    size = min(size, MAX_SAMPLE_SIZE)
    row_count = df.count() if row_count is None else row_count
    return df if row_count <= size else df.sample(size / row_count, _SEED)


def sort_in_spark_order(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Sort an Arrow table to match Spark's struct ordering: column by column, nulls first."""
    sort_keys = [(name, "ascending") for name in columns]
    return table.sort_by(sort_keys, null_placement="at_start")


def struct_array_literal(table: pa.Table, schema: StructType) -> Column:
    """Convert an Arrow table to a struct array literal, parsed once during plan optimization."""
    return from_json(lit(json.dumps(table.to_pylist(), default=str)), ArrayType(schema))
