"""Helpers for fingerprinting rows and passing input columns through a job unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lpad, struct, to_json, unhex, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tierhouse.operators.skew import find_hot_key_hashes, salt_count, salt_of


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def fingerprint(*cols: Column) -> Column:
    """Return a 16-byte hash of the columns, treating null as distinct from every other value.

    The result is binary rather than a struct because Spark casts a struct when joining it with a
    materialized one, which reshuffles data that is already partitioned by that key.
    """
    hash_inputs = [expr for col in cols for expr in (col.isNull(), col)]
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), *hash_inputs)), 16, "0") for seed in (1, 2)
    )
    return unhex(concat(*hex_hashes))


def row_fingerprint(rows: DataFrame) -> Column:
    """Fingerprint all columns, so only exact duplicate rows match, even if ids are not unique."""
    nested_types = ArrayType | MapType | StructType | VariantType
    return fingerprint(
        *(
            (
                to_json(column(field.name))
                if isinstance(field.dataType, nested_types)
                else column(field.name)
            )
            for field in rows.schema
        )
    )


def hot_key_salt(rows: DataFrame, key: str) -> Column:
    """Return a salt that spreads skewed ``key`` values across tasks, or 0 for other values."""
    return salt_of(
        [key], find_hot_key_hashes(rows, [key]), salt_count(rows.sparkSession)
    )


def dedup_sort_key(row_id: Column, tiebreaker: Column) -> Column:
    """Build a struct sort key whose minimum is a group's smallest ``id``, with nulls last."""
    return struct(
        row_id.isNull().alias("missing"), row_id.alias("id"), tiebreaker.alias("key")
    )


def wrap_columns(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return rows.select(
        struct("*").alias("row"), *(col.alias(name) for name, col in extra_cols.items())
    )


def unwrap_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``wrap_columns`` and append ``result_cols``, replacing columns with the same names."""
    passthrough_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_names),
        *(col.alias(name) for name, col in result_cols.items()),
    )
