"""A copy-on-write snapshot table that reuses unchanged partitions from the previous snapshot."""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from tierhouse.sources import catalog, files
from tierhouse.sources.tables import RETENTION, Snapshot, SnapshotTable, write_parquet

PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class SnapshotManifest:
    """Snapshot metadata that maps each partition to the snapshot folder containing its files.

    ``notes`` holds job-specific metadata that must be committed together with the data.
    """

    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    row_count: int = 0
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class PartitionedTable(SnapshotTable):
    """A partitioned ``SnapshotTable`` that rewrites only the partitions that change.

    Staged rows must have their partition name (letters, digits and dashes) in
    ``PARTITION_COLUMN``. Each manifest lists all partitions, so there is no log to replay.
    """

    def contents(self) -> SnapshotManifest:
        """Return the latest snapshot's manifest, or an empty manifest if none is published."""
        published = self._published()
        return self._contents_of(published[-1]) if published else SnapshotManifest()

    def read_or(self, default: DataFrame | None) -> DataFrame | None:
        """Read the latest snapshot, or return ``default`` if none is published."""
        manifest = self.contents()
        return self._rows(manifest, manifest.parts) if manifest.schema else default

    def read_parts(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._rows(self.contents(), partitions)

    def stage(
        self,
        rows: DataFrame,
        label: str = "",
        replacing: Collection[str] | None = None,
        metadata: Mapping | None = None,
    ) -> Snapshot:
        """Stage ``rows`` to overwrite the partitions in ``replacing`` (by default, all of them)."""
        old_manifest = self.contents()
        folder = self._next_folder(label)
        path = f"{self.path}/{folder}"
        prefix = f"{PARTITION_COLUMN}="
        row_count = write_parquet(rows, path, partition=PARTITION_COLUMN)
        names = files.list_names(self.spark, path)
        partitions = {
            name.removeprefix(prefix): folder
            for name in names
            if name.startswith(prefix)
        }
        if replacing is not None and old_manifest.schema:
            retained = {
                name: location
                for name, location in old_manifest.parts.items()
                if name not in replacing
            }
            if conflicts := sorted(retained.keys() & partitions.keys()):
                raise ValueError(
                    f"{self.name} would lose the stored rows of {', '.join(conflicts)}"
                )
            partitions |= retained
            row_count += (
                old_manifest.row_count - self._rows(old_manifest, replacing).count()
            )

        new_manifest = SnapshotManifest(
            rows.drop(PARTITION_COLUMN).schema.jsonValue(),
            partitions,
            row_count,
            dict(metadata or {}),
        )
        files.write_text(
            self.spark, f"{path}/_contents.json", json.dumps(asdict(new_manifest))
        )
        return Snapshot(folder, row_count, lambda: self._rows(new_manifest, partitions))

    def expired(self, now: datetime, retention: timedelta = RETENTION) -> list[str]:
        """Return partition paths used only by snapshots superseded more than ``retention`` ago."""
        expired_snapshots = set(super().expired(now, retention))
        expired_paths = set()
        live_paths = set()
        for folder in self._published():
            manifest = self._contents_of(folder)
            paths = (
                expired_paths
                if f"{self.path}/{folder}" in expired_snapshots
                else live_paths
            )
            paths.update(self._locations(manifest, manifest.parts).values())
        return sorted(expired_paths - live_paths)

    def _register(self, snapshot: Snapshot) -> None:
        manifest = self._contents_of(snapshot.folder)
        schema = StructType.fromJson(manifest.schema).add(PARTITION_COLUMN, "string")
        locations = self._locations(manifest, manifest.parts)
        catalog.register_partitions(
            self.spark, self.name, self.path, schema, PARTITION_COLUMN, locations
        )

    def _rows(
        self, manifest: SnapshotManifest, partitions: Collection[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*self._locations(manifest, partitions).values())

    def _locations(
        self, manifest: SnapshotManifest, partitions: Collection[str]
    ) -> dict[str, str]:
        return {
            partition: files.get_partition_path(
                f"{self.path}/{folder}", PARTITION_COLUMN, partition
            )
            for partition, folder in sorted(manifest.parts.items())
            if partition in partitions
        }

    def _contents_of(self, folder: str) -> SnapshotManifest:
        manifest_json = files.read_text(
            self.spark, f"{self.path}/{folder}/_contents.json"
        )
        return SnapshotManifest(**json.loads(manifest_json))


def input_partition_name() -> Column:
    """Extract the partition name from each row's input file path."""
    return regexp_extract(
        "_metadata.file_path", f"/{PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
    )


def generate_unique_id() -> str:
    """Generate a unique ID for a partition or change."""
    return uuid.uuid4().hex[:12]
