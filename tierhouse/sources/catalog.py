"""Catalog registration for Parquet tables.

All tables are registered as external, so replacing a catalog entry never modifies data files.
"""

import json
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tierhouse.sources import files

# Characters that are not allowed in table or folder names.
_UNSAFE_NAME_CHARS = re.compile(r"[^a-zA-Z0-9_]")


def to_storage_name(source: str) -> str:
    """The table and folder name of a source: ``[dbo].[sales]`` gives ``dbo___sales``."""
    name = _UNSAFE_NAME_CHARS.sub("_", source).strip("_")
    if not name:
        raise ValueError(f"{source!r} has no letter or digit to name a table after")
    return name


def ensure_database(spark: SparkSession, name: str, table_path: str) -> None:
    """Create the database for a ``database.table`` name if it does not exist.

    The database is located next to the table's folder, because the default location would be on
    the local disk of whichever machine started the session.
    """
    database, _, _ = name.rpartition(".")
    if database:
        location = _quote_string(
            files.qualify_path(spark, f"{table_path}/../_database")
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
        )


def check_name_available(spark: SparkSession, name: str, path: str) -> dict:
    """Ensure the table at ``path`` can be registered as ``name``; return any existing metadata."""
    metadata = _describe_table(spark, _quote_identifier(name))
    if not metadata:
        ensure_database(spark, name, path)
    elif metadata["type"] != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; replacing it would delete its data"
        )
    return metadata


def get_registered_schema(
    spark: SparkSession, name: str, path: str
) -> StructType | None:
    """Return the table's catalog schema, or ``None`` if it is not registered at ``path``."""
    table = _quote_identifier(name)
    if _describe_table(spark, table).get("location") != files.qualify_path(spark, path):
        return None
    return spark.table(table).schema


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_col: str | None = None,
    subfolder: str = "",
    only: str | None = None,
) -> None:
    """Register ``path``, or a subfolder of it, as an external table with the given schema.

    If a single partition changed, pass its value as ``only``. This skips full partition discovery
    when the registered schema, partitioning and location still match.
    """
    table = _quote_identifier(name)
    location = _quote_string(files.qualify_path(spark, f"{path}/{subfolder}"))
    metadata = check_name_available(spark, name, path)
    partition_cols = [partition_col] if partition_col else None
    if (
        metadata
        and metadata.get("partition_columns") == partition_cols
        and _get_column_types(spark.table(table).schema) == _get_column_types(schema)
    ):
        spark.catalog.refreshTable(table)
        if only and _quote_string(metadata["location"]) == location:
            partition_spec = f"PARTITION ({_quote_identifier(partition_col)} = {_quote_string(only)})"
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_spec}")
            return
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
    else:
        _create_table(spark, table, schema, partition_col, location)
    if partition_col:
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")


def register_partitions(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_col: str,
    partition_paths: Mapping[str, str],
) -> None:
    """Register a table with an explicit location under ``path`` for each partition."""
    table = _quote_identifier(name)
    root = files.qualify_path(spark, path)
    check_name_available(spark, name, path)
    _create_table(spark, table, schema, partition_col, _quote_string(root))
    partition_specs = " ".join(
        f"PARTITION ({_quote_identifier(partition_col)} = {_quote_string(value)}) "
        f"LOCATION {_quote_string(root + partition_path.removeprefix(path))}"
        for value, partition_path in partition_paths.items()
    )
    if partition_specs:
        spark.sql(f"ALTER TABLE {table} ADD {partition_specs}")


def _create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_col: str | None,
    location: str,
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({_quote_identifier(partition_col)})" if partition_col else ""
    )
    columns = schema.toNullable().toDDL()
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet {partition_clause} LOCATION {location}"
    )


def _describe_table(spark: SparkSession, table: str) -> dict:
    """Return the table's catalog metadata, or an empty dict if it is not registered."""
    if not spark.catalog.tableExists(table):
        return {}
    ((metadata_json,),) = spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()
    return json.loads(metadata_json)


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
