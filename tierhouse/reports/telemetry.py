"""Tuning reports over index and statement statistics exported from many databases."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from tierhouse.operators.joins import lookup
from tierhouse.operators.ranking import top_k, top_per_group, with_rank
from tierhouse.session import get_shuffle_partitions

REPORT_ROW_LIMIT = 20

# The page size is 8 KB.
_GB_PER_PAGE = Decimal(8) / 1024 / 1024
_INDEXES_PER_BLOCK = 500
_INDEX_GROUP_KEYS = ("object_id", "type_desc")


def top_index_suggestions(
    suggestions: DataFrame, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return each database's top index suggestions, ranked by cost * impact * (seeks + scans)."""
    entries = suggestions.selectExpr(
        "*", "posexplode(group_stats) AS (position, usage)"
    )
    candidates = entries.where("usage IS NOT NULL").selectExpr(
        "database_id",
        "index_handle",
        "position + 1 AS entry_no",
        """round(usage.avg_total_user_cost * usage.avg_user_impact
                 * (double(usage.user_seeks) + usage.user_scans)) AS improvement_measure""",
        "table_name",
        "equality_columns",
        "inequality_columns",
        "included_columns",
        "usage.user_seeks",
        "usage.user_scans",
        "usage.last_user_seek",
    )
    order_by = [desc("improvement_measure"), "index_handle", "entry_no"]
    top_suggestions = top_per_group(
        candidates, ["database_id"], order_by, limit, "rank_no"
    )
    return top_suggestions.select("database_id", "rank_no", *candidates.columns[1:])


def similar_index_pairs(catalog: DataFrame) -> DataFrame:
    """Return each pair of same-type indexes on a table, marking the higher id as a drop candidate.

    The output is quadratic in the number of indexes per table; see ``similar_index_groups`` for a
    compact summary. To limit skew in the self-join, each table's indexes are hashed into blocks and
    each block pair is joined separately, so no single task produces all of a large table's pairs.
    """
    indexes = catalog.where("index_type > 0")
    block_counts = indexes.groupBy(*_INDEX_GROUP_KEYS).agg(
        expr(f"if(count(*) > 1, ceil(count(*) / {_INDEXES_PER_BLOCK}), NULL) AS blocks")
    )
    salted = lookup(
        indexes, block_counts.dropna(), _INDEX_GROUP_KEYS, "inner"
    ).selectExpr(
        "*",
        "pmod(xxhash64(index_id), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    join_keys = [*_INDEX_GROUP_KEYS, "block1", "block2"]
    num_partitions = get_shuffle_partitions(catalog.sparkSession)
    left = salted.select(
        *_INDEX_GROUP_KEYS, "own", "other", "index_id", "index_name", "table_name"
    )
    left = left.toDF(*join_keys, "index1_id", "index1", "table_name")
    right = salted.select(*_INDEX_GROUP_KEYS, "other", "own", "index_id", "index_name")
    right = right.toDF(*join_keys, "index2_id", "index2")
    pairs = (
        left.repartition(num_partitions, *join_keys)
        .join(right, join_keys)
        .where("index1_id < index2_id")
    )
    return pairs.selectExpr(
        "object_id",
        "index1_id",
        "index2_id",
        "table_name",
        "index1",
        "index2",
        "'Consider dropping ' || index2 AS recommendation",
    )


def similar_index_groups(catalog: DataFrame) -> DataFrame:
    """Return one row per table and index type with multiple indexes, identifying the oldest."""
    groups = (
        catalog.where("index_type > 0")
        .groupBy(*_INDEX_GROUP_KEYS)
        .agg(
            expr("count(*) AS indexes"),
            expr("min(struct(index_id, index_name, table_name)) AS oldest"),
        )
    )
    return groups.where("indexes > 1").selectExpr(
        *_INDEX_GROUP_KEYS,
        "oldest.table_name",
        "oldest.index_id AS first_index_id",
        "oldest.index_name AS first_index",
        "indexes",
        "indexes * (indexes - 1) div 2 AS pairs",
    )


def get_slowest_statements(
    plan_cache: DataFrame, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the statements with the highest average elapsed time, with their SQL text.

    The text is extracted from the batch after the top-k selection, which avoids copying the batch
    text for every statement in it.
    """
    entries = plan_cache.selectExpr(
        "sql_handle", "posexplode(statement_stats) AS (position, stats)"
    )
    averages = entries.where("stats.execution_count > 0").selectExpr(
        "sql_handle",
        "position + 1 AS entry_no",
        "stats.total_elapsed_time div stats.execution_count div 1000 AS avg_ms",
        "stats.execution_count",
        "stats.total_logical_reads div stats.execution_count AS avg_logical_reads",
        "stats.total_worker_time div stats.execution_count div 1000 AS avg_cpu_ms",
        "stats.start_offset",
        "stats.end_offset",
    )
    slowest = top_k(
        averages, [desc("avg_ms"), "sql_handle", "entry_no"], limit, "rank_no"
    )

    # Offsets are in bytes, two per character. Clamp to the text length to avoid integer overflow.
    statement = """
        CASE WHEN start_offset >= 0 AND end_offset IS NOT NULL THEN substring(
            batch_text,
            int(least(start_offset div 2, length(batch_text)) + 1),
            int(CASE WHEN end_offset = -1 THEN length(batch_text)
                     WHEN end_offset < start_offset - 1 THEN 0
                     ELSE least((end_offset - start_offset) div 2 + 1, length(batch_text)) END))
        END"""
    with_text = plan_cache.select("sql_handle", "batch_text").join(
        broadcast(slowest), "sql_handle"
    )
    return with_text.selectExpr(
        "rank_no", *averages.columns[:-2], f"{statement} AS statement_text"
    )


def get_storage_by_table(catalog: DataFrame) -> DataFrame:
    """Return table sizes in gigabytes, ranked within each database.

    The row count is part of the grouping key, so a table appears once per distinct partition row
    count.
    """
    table_keys = ["database_id", "schema_name", "table_name"]
    allocation_units = (
        catalog.selectExpr(*table_keys, "inline(partition_stats)")
        .selectExpr(*table_keys, "row_count", "explode(unit_pages) AS pages")
        .where("pages IS NOT NULL")
    )
    gigabytes = F.round(F.sum("pages") * _GB_PER_PAGE, 2).cast("decimal(18,2)")
    sizes = allocation_units.groupBy(*table_keys, "row_count").agg(
        gigabytes.alias("total_gb")
    )
    ranked = with_rank(sizes, ["database_id"], "total_gb", "size_rank", dense=False)
    return ranked.withColumn("size_rank", expr("int(size_rank)"))
