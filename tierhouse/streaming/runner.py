"""Helpers for starting streaming queries and writing micro-batch output idempotently.

Every ``start_*`` function in this package takes a trigger ``interval`` such as ``"1 minute"``.
Without one, the query processes the available data and stops; a restart resumes from the
checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierhouse.lakehouse import Lakehouse
from tierhouse.sources.tables import FolderTable, SnapshotTable

_EPOCH_COLUMN = "_epoch"
_LINEAGE_SCHEMA = "_source_table string, _source_file string, _load_type string"


def read_folder_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files from a directory and its subdirectories as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_bronze_stream(lake: Lakehouse, source: str, source_schema: str) -> DataFrame:
    """Read a Bronze table as a stream. The table must already contain at least one batch."""
    return lake.bronze(source).read_stream(f"{source_schema}, {_LINEAGE_SCHEMA}")


def start(
    writer: DataStreamWriter, lake: Lakehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint stored in the lakehouse under ``name``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = lake.path("checkpoints", name)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def format_epoch_label(epoch_id: int) -> str:
    """Return the snapshot label for a micro-batch."""
    return f"stream-{epoch_id}"


def make_idempotent_overwrite(
    table: SnapshotTable, build_snapshot: Callable[[DataFrame, int], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that overwrites ``table`` with ``build_snapshot``'s result.

    The handler skips a micro-batch if the table is already at that epoch.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        if not table.is_at(format_epoch_label(epoch_id)):
            table.replace(
                build_snapshot(batch_df, epoch_id), format_epoch_label(epoch_id)
            )

    return process_batch


@dataclass(frozen=True)
class EpochLog:
    """An append-only table partitioned by epoch. A replayed batch overwrites its own partition."""

    table: FolderTable

    @classmethod
    def of(cls, lake: Lakehouse, layer: str, name: str) -> Self:
        """Return the log with the given name in a lakehouse layer."""
        return cls(lake.folder_table(layer, name, _EPOCH_COLUMN))

    def read(self) -> DataFrame:
        """Return the rows from all epochs."""
        return self.table.read().drop(_EPOCH_COLUMN)

    def before(self, epoch_id: int) -> DataFrame | None:
        """Return the rows from epochs before ``epoch_id``, or None if the table does not exist."""
        if not self.table.exists():
            return None
        return (
            self.table.read()
            .where(col(_EPOCH_COLUMN).cast("bigint") < epoch_id)
            .drop(_EPOCH_COLUMN)
        )

    def append(self, df: DataFrame, epoch_id: int) -> DataFrame:
        """Write a micro-batch to its epoch partition and return the stored rows."""
        return self.table.replace_partition(str(epoch_id), df)
