"""The Bronze layer: raw landing rows stored unchanged, with lineage metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, spark_partition_id

from tierhouse.jobs.audit import (
    FULL,
    INCREMENTAL,
    add_batch_metadata,
    add_source_metadata,
)
from tierhouse.lakehouse import BATCH_ID, Lakehouse, Run
from tierhouse.operators.dedup import upsert
from tierhouse.operators.layout import coalesce_scan
from tierhouse.sources.parquet import read_landing
from tierhouse.sources.partitioned import (
    PARTITION_COLUMN,
    PartitionedTable,
    generate_unique_id,
    input_partition_name,
)
from tierhouse.sources.tables import Snapshot


def ingest_batch(
    lake: Lakehouse, source: str, run: Run, load_type: str = INCREMENTAL
) -> int:
    """Ingest the landing batch ``run.batch_id`` and return the table's resulting row count.

    A full load overwrites the table's data and schema. An incremental load adds or overwrites
    only this batch's partition. In both modes, small landing files are coalesced during
    ingestion, without a shuffle.
    """
    landing_df = read_landing(lake.spark, lake.landing(source, run.batch_id))
    bronze_df = add_batch_metadata(
        coalesce_scan(add_source_metadata(landing_df, source, load_type)), run
    )
    table = lake.bronze(source)
    if load_type == FULL:
        return table.overwrite(bronze_df)
    table.replace_partition(run.batch_id, bronze_df.drop(BATCH_ID))
    return table.read().count()


def ingest_batches_with_metadata(
    lake: Lakehouse, source: str, landing_df: DataFrame
) -> int:
    """Ingest, in one pass, complete batches that already have a batch id and ingestion time."""
    return lake.bronze(source).replace_partitions(
        coalesce_scan(add_source_metadata(landing_df, source))
    )


def upsert_batch(
    table: PartitionedTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> Snapshot:
    """Upsert a batch into a table with one row per key, creating the table if it does not exist.

    Only files containing one of the batch's keys are rewritten. They are found by scanning just
    the key columns, and the output is range-partitioned so each file covers a narrow key range.
    """
    affected_partitions, target_df = set(), None
    if table.exists():
        keys_df = (
            table.read()
            .select(*keys, input_partition_name().alias(PARTITION_COLUMN))
            .dropna(subset=list(keys))
        )
        matched_df = keys_df.join(
            batch_df.select(*keys).distinct(), list(keys), "left_semi"
        )
        affected_partitions = {
            partition
            for (partition,) in matched_df.select(PARTITION_COLUMN).distinct().collect()
        }
        target_df = table.read_parts(affected_partitions)
    merged_df = upsert(target_df, batch_df, keys, order_by).repartitionByRange(
        *keys, *order_by
    )
    partition = concat_ws("-", lit(generate_unique_id()), spark_partition_id())
    return table.publish(
        table.stage(
            merged_df.withColumn(PARTITION_COLUMN, partition),
            replacing=affected_partitions,
        )
    )


def collect_batch_ids(landing_df: DataFrame) -> list[str]:
    """Return the distinct batch ids in ascending order."""
    return sorted(
        row[BATCH_ID] for row in landing_df.select(BATCH_ID).distinct().collect()
    )
