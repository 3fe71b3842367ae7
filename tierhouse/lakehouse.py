"""Lakehouse table locations and pipeline run metadata."""

import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Self

from pyspark.sql import SparkSession

from tierhouse.session import new_scratch_path
from tierhouse.sources.catalog import to_storage_name
from tierhouse.sources.files import get_partition_path
from tierhouse.sources.partitioned import PartitionedTable
from tierhouse.sources.schemas import LOAD_CONTROL_SCHEMA
from tierhouse.sources.tables import FolderTable, SnapshotTable

BATCH_ID = "_batch_id"
FACT_TABLE = "fact_sales"
MONTHLY_TABLE = "agg_sales_monthly"


@dataclass(frozen=True)
class Run:
    """The batch id and timestamp of a run. The timestamp is captured once for reproducibility."""

    batch_id: str
    now: datetime

    def __post_init__(self) -> None:
        if not self.batch_id:
            raise ValueError("A run needs a batch id")
        if self.now.tzinfo is None:
            raise ValueError("A run's clock needs a time zone")

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        batch_id: str | None = None,
        now: datetime | None = None,
    ) -> Self:
        """Start a run, defaulting to the Spark application id and the current time."""
        return cls(
            batch_id or spark.sparkContext.applicationId, now or datetime.now(UTC)
        )

    @property
    def today(self) -> date:
        """The UTC date of the run timestamp."""
        return self.now.astimezone(UTC).date()


@dataclass(frozen=True)
class Lakehouse:
    """Tables stored under ``root/layer/table`` and registered as ``layer.table``.

    ``namespace`` prefixes the database names, so several lakehouses can share a catalog.
    """

    spark: SparkSession
    root: str
    namespace: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty lakehouse in the session's shared scratch space."""
        return cls(
            spark,
            new_scratch_path(spark, "lakehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

    def path(self, layer: str, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{layer}/{to_storage_name(table)}"

    def name(self, layer: str, table: str) -> str:
        """Return the qualified catalog name of a table."""
        database = to_storage_name(f"{self.namespace}_{layer}")
        return f"{database}.{to_storage_name(table)}"

    def folder_table(
        self, layer: str, table: str, partition: str | None = None
    ) -> FolderTable:
        """Return a table written by appending rows or writing whole partitions."""
        return FolderTable(
            self.spark, self.path(layer, table), self.name(layer, table), partition
        )

    def snapshot_table(
        self, layer: str, table: str, schema: str | None = None
    ) -> SnapshotTable:
        """Return a table written by atomic full overwrite."""
        return SnapshotTable(
            self.spark, self.path(layer, table), self.name(layer, table), schema
        )

    def partitioned_table(self, layer: str, table: str) -> PartitionedTable:
        """Return a table that supports atomically overwriting a set of partitions."""
        return PartitionedTable(
            self.spark, self.path(layer, table), self.name(layer, table)
        )

    def landing(self, source: str, batch_id: str | None = None) -> str:
        """Return the landing path of a source, or of a single batch if ``batch_id`` is given."""
        base_path = self.path("landing", source)
        return (
            base_path
            if batch_id is None
            else get_partition_path(base_path, "batch", batch_id)
        )

    def bronze(self, source: str) -> FolderTable:
        """Return the table of a source's raw rows, partitioned by batch id."""
        return self.folder_table("bronze", source, BATCH_ID)

    def bronze_by_key(self, source: str) -> PartitionedTable:
        """Return the table of a source's raw rows, upserted to keep the latest per business key."""
        return self.partitioned_table("bronze", f"{source}_by_key")

    def quarantine(self, source: str) -> FolderTable:
        """Return the table of a source's rejected rows, partitioned by ingestion batch id."""
        return self.folder_table("quarantine", source, BATCH_ID)

    def silver(self, source: str) -> PartitionedTable:
        """Return the table of a source's cleaned rows with SCD Type 2 history."""
        return self.partitioned_table("silver", source)

    def gold(self, table: str) -> SnapshotTable:
        """Return a published star schema table. Facts and their aggregate partition by month."""
        if table in (FACT_TABLE, MONTHLY_TABLE):
            return self.partitioned_table("gold", table)
        return self.snapshot_table("gold", table)

    def control(self) -> SnapshotTable:
        """Return the control table with each incremental load's watermark and latest status."""
        return self.snapshot_table("ops", "load_control", LOAD_CONTROL_SCHEMA)

    def run_log(self) -> FolderTable:
        """Return the append-only log of load starts and outcomes."""
        return self.folder_table("ops", "load_run_log")
