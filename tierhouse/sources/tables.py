"""Folder-based and snapshot-based Parquet tables written by the jobs.

The files are the source of truth and the catalog is derived from them, so a new session with an
empty catalog resumes where the previous one stopped. Each table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tierhouse.sources import catalog, files

# How long a snapshot stays available to readers after it is superseded.
RETENTION = timedelta(hours=168)


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition: str | None = None,
    **options: str | int,
) -> int:
    """Write Parquet files and return the number of rows, counted in the same pass."""
    observation = Observation()
    observed_df = rows.observe(observation, expr("count(*) AS rows"))
    observed_df.write.options(**options).parquet(path, mode, partition)
    return observation.get["rows"]


@dataclass(frozen=True)
class FolderTable:
    """A Parquet folder registered in the catalog, optionally partitioned by a string column."""

    spark: SparkSession
    path: str
    name: str
    partition: str | None = None

    def exists(self) -> bool:
        """Return whether any data file or partition has been committed."""
        prefix = f"{self.partition}=" if self.partition else "part-"
        return any(
            name.startswith(prefix) for name in files.list_names(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Read the table."""
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(f"{self.name} has not been written to {self.path}")
        return self._with_empty_text(self.spark.read.schema(schema).parquet(self.path))

    def read_stream(self, schema: str) -> DataFrame:
        """Read the table as a file stream. At least one partition must already exist.

        Files replaced before they are read are skipped, since the stream picks up the replacements.
        """
        reader = self.spark.readStream.schema(schema).option("ignoreMissingFiles", True)
        return self._with_empty_text(reader.parquet(self.path))

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table's data and schema, and return the number of rows written.

        Existing data stays readable until the new data is complete, so it survives a failed write.
        """
        row_count = self._swap_in(rows, self.path, self.partition)
        self._register(rows.schema)
        return row_count

    def append(self, rows: DataFrame) -> int:
        """Append rows as new files and return the number of rows written."""
        schema = self._schema_after(rows)
        row_count = self._write(rows, "append")
        self._register(schema)
        return row_count

    def replace_partitions(self, rows: DataFrame, **options: str | int) -> int:
        """Idempotently overwrite the partitions in ``rows``; return the number of rows written."""
        schema = self._schema_after(rows)
        row_count = self._write(
            rows, "overwrite", partitionOverwriteMode="dynamic", **options
        )
        self._register(schema)
        return row_count

    def replace_partition(self, value: str, rows: DataFrame) -> DataFrame:
        """Overwrite one partition and read it back. ``rows`` must omit the partition column.

        Unlike ``replace_partitions``, this also overwrites when ``rows`` is empty, leaving a
        schema-only file.
        """
        schema = self._schema_after(rows.withColumn(self.partition, lit(value)))
        partition_path = files.get_partition_path(self.path, self.partition, value)
        self._swap_in(rows, partition_path)
        self._register(schema, only=value)
        return self.spark.read.schema(rows.schema).parquet(partition_path)

    def clear_partitions(self, values: Collection[str]) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        for value in values:
            if files.exists(
                self.spark, files.get_partition_path(self.path, self.partition, value)
            ):
                self.replace_partition(value, self.read().drop(self.partition).limit(0))

    def _with_empty_text(self, rows: DataFrame) -> DataFrame:
        """Restore empty partition values that Spark reads as null. The column has no real nulls."""
        return rows.fillna("", self.partition) if self.partition else rows

    def _write(self, rows: DataFrame, mode: str, **options: str | int) -> int:
        self._refuse_if_streamed()
        return write_parquet(rows, self.path, mode, self.partition, **options)

    def _swap_in(
        self, rows: DataFrame, folder: str, partition: str | None = None
    ) -> int:
        """Write to a staging folder, then swap it in. The old data is kept under ``_replaced``."""
        self._refuse_if_streamed()
        staging_path = files.aside(self.path, "staging")
        row_count = write_parquet(rows, staging_path, partition=partition)
        if files.exists(self.spark, folder):
            files.move_folder(self.spark, folder, files.aside(self.path, "replaced"))
        files.move_folder(self.spark, staging_path, folder)
        return row_count

    def _refuse_if_streamed(self) -> None:
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"A stream keeps the list of {self.name}'s files; only it may write"
            )

    def _register(self, schema: StructType, only: str | None = None) -> None:
        catalog.register_table(
            self.spark, self.name, self.path, schema, self.partition, only=only
        )

    def _schema(self) -> StructType | None:
        schema = catalog.get_registered_schema(self.spark, self.name, self.path)
        if schema is None and self.exists():
            reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            schema = StructType(list(reader.parquet(self.path).schema))
            if self.partition:
                # Partition type inference would read the value 007 as the integer 7.
                schema.add(self.partition, "string")
        return schema

    def _schema_after(self, rows: DataFrame) -> StructType:
        """Return the existing schema with any new columns appended. Type changes are rejected."""
        fields = {field.name: field for field in self._schema() or ()}
        for field in rows.schema:
            existing_type = fields.setdefault(field.name, field).dataType.simpleString()
            if existing_type != field.dataType.simpleString():
                raise ValueError(
                    f"{self.name} stores {field.name} as {existing_type}; reload it in full"
                )
        return StructType(list(fields.values()))


@dataclass(frozen=True)
class Snapshot:
    """A complete, immutable version of a table."""

    folder: str
    row_count: int
    open_rows: Callable[[], DataFrame]

    @cached_property
    def rows(self) -> DataFrame:
        """The snapshot's data. Files are listed lazily on first access."""
        return self.open_rows()


@dataclass(frozen=True)
class SnapshotTable:
    """A table that writes each snapshot to a new folder and commits it with a marker file.

    Commits are atomic, so readers never see a partial write. A job can read the table it is
    overwriting, and a failed write leaves the table unchanged. Unless ``schema`` is set, each
    snapshot is read with the schema it was written with.
    """

    spark: SparkSession
    path: str
    name: str
    schema: str | None = None

    def exists(self) -> bool:
        """Return whether any snapshot has been published."""
        return bool(self._published())

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        df = self.read_or(None)
        if df is None:
            raise FileNotFoundError(
                f"{self.name} has no published snapshot in {self.path}"
            )
        return df

    def read_or(self, default: DataFrame | None) -> DataFrame | None:
        """Read the latest snapshot, or return ``default`` if none is published."""
        published = self._published()
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(f"{self.path}/{published[-1]}") if published else default

    def is_at(self, label: str) -> bool:
        """Return whether the latest snapshot has the given label."""
        published = self._published()
        return bool(published) and published[-1].split("-", 2)[
            2
        ] == files.escape_path_component(label)

    def stage(self, rows: DataFrame, label: str = "") -> Snapshot:
        """Write a snapshot that is not visible to readers until it is published."""
        folder = self._next_folder(label)
        path = f"{self.path}/{folder}"
        row_count = write_parquet(rows, path)
        return Snapshot(
            folder, row_count, lambda: self.spark.read.schema(rows.schema).parquet(path)
        )

    def publish(self, snapshot: Snapshot) -> Snapshot:
        """Commit a staged snapshot and register its location and schema in the catalog."""
        files.touch(self.spark, self._marker(snapshot.folder))
        self._register(snapshot)
        return snapshot

    def replace(self, rows: DataFrame, label: str = "") -> Snapshot:
        """Stage and publish a snapshot in one step."""
        return self.publish(self.stage(rows, label))

    def expired(self, now: datetime, retention: timedelta = RETENTION) -> list[str]:
        """Return the paths of snapshots superseded more than ``retention`` ago, for cleanup."""
        return [
            f"{self.path}/{folder}"
            for folder, next_folder in pairwise(self._published())
            if files.get_modification_time(self.spark, self._marker(next_folder))
            + retention
            < now
        ]

    def _next_folder(self, label: str) -> str:
        published = self._published()
        version = int(published[-1].partition("-")[0]) + 1 if published else 1
        return f"{version:010d}-{uuid.uuid4().hex[:8]}-{files.escape_path_component(label)}"

    def _register(self, snapshot: Snapshot) -> None:
        schema = snapshot.rows.schema
        catalog.register_table(
            self.spark, self.name, self.path, schema, subfolder=snapshot.folder
        )

    def _published(self) -> list[str]:
        return files.list_names(self.spark, f"{self.path}/_published")

    def _marker(self, folder: str) -> str:
        return f"{self.path}/_published/{folder}"
