"""DuckDB SQL equivalents of the queries in ``monitoring``."""

from tierhouse.plans.inputs_sql import (
    CHANGE_TIMES,
    INITIAL_WATERMARK,
    NOW,
    SOURCE_COLUMNS,
)

_TIMED_ENTRIES = "load_run_log e WHERE table_name IS NOT NULL AND run_at IS NOT NULL"
_RUN_LOG_WINDOW = "PARTITION BY table_name ORDER BY run_at, log_id"

LOAD_HEALTH = f"""
    SELECT id, job_name, source_table, last_load_time, last_rows_copied, last_run_status,
           (epoch({NOW}) / 3600 - floor(epoch(last_load_time) / 3600))::BIGINT
               AS hours_since_last_load,
           count(log_id) AS total_runs, count(*) FILTER (status = 'SUCCESS') AS successful_runs,
           count(*) FILTER (status = 'FAILED') AS failed_runs
    FROM load_control LEFT JOIN load_run_log ON table_name = source_table GROUP BY ALL"""

LOAD_BACKLOG = f"""
    WITH found AS (
        SELECT id, max(changed_at) AS high_watermark,
               count(*) FILTER (changed_at > last_load_time) AS rows_waiting,
               count(*) - count(changed_at) AS rows_untimed
        FROM load_control JOIN {CHANGE_TIMES} ON source = source_table AND col = watermark_col
        GROUP BY id)
    SELECT id, job_name, source_table, watermark_col, last_load_time, found.* EXCLUDE (id)
    FROM load_control LEFT JOIN found USING (id)
    WHERE source_table IN (SELECT source FROM {CHANGE_TIMES})"""

LOAD_RUN_DURATIONS = f"""
    WITH paired AS (
        SELECT *, lead(if(status = 'RUNNING', NULL, e)) OVER ({_RUN_LOG_WINDOW}) AS ending
        FROM {_TIMED_ENTRIES} AND status IN ('RUNNING', 'SUCCESS', 'SUCCEEDED', 'FAILED'))
    SELECT log_id, table_name, run_at AS started_at,
           coalesce(replace(ending.status, 'SUCCEEDED', 'SUCCESS'), 'UNFINISHED') AS outcome,
           (epoch_us(ending.run_at) - epoch_us(run_at)) / 1e6 AS duration_seconds,
           ending.rows_copied AS rows_copied
    FROM paired WHERE status = 'RUNNING'"""

LOAD_FAILURE_STREAKS = f"""
    WITH outcomes AS (
        SELECT *, count(*) FILTER (status <> 'FAILED') OVER ({_RUN_LOG_WINDOW}) AS successes,
               lead(run_at) OVER ({_RUN_LOG_WINDOW}) AS next_at
        FROM {_TIMED_ENTRIES} AND status IN ('SUCCESS', 'SUCCEEDED', 'FAILED'))
    SELECT first(log_id ORDER BY run_at, log_id) AS first_log_id, table_name, count(*) AS failures,
           min(run_at) AS first_failed_at, max(run_at) AS last_failed_at,
           last(next_at ORDER BY run_at, log_id) AS recovered_at
    FROM outcomes WHERE status = 'FAILED' GROUP BY table_name, successes"""

WATERMARK_MISSED_ROWS = f"""
    WITH marked AS (
        SELECT *, min(_batch_id) OVER (PARTITION BY {SOURCE_COLUMNS}) AS first_batch,
               (SELECT greatest(max(e.modified_date), {INITIAL_WATERMARK}) FROM raw_sales e
                WHERE e._batch_id < r._batch_id) AS watermark
        FROM raw_sales r)
    SELECT sale_id, modified_date, _batch_id, watermark,
           CASE WHEN modified_date IS NULL THEN 'no_watermark'
                WHEN first_batch < _batch_id THEN 'redelivered' ELSE 'late' END AS reason
    FROM marked WHERE modified_date IS NULL OR modified_date <= watermark"""

TOP_MISSING_INDEXES = """
    WITH entries AS (
        SELECT *, unnest(group_stats) AS s, generate_subscripts(group_stats, 1) AS entry_no
        FROM missing_indexes),
    scored AS (
        SELECT *, round(s.avg_total_user_cost * s.avg_user_impact * (s.user_seeks + s.user_scans))
                      AS improvement_measure
        FROM entries WHERE s IS NOT NULL)
    SELECT database_id,
           row_number() OVER (PARTITION BY database_id
               ORDER BY improvement_measure DESC, index_handle, entry_no)::INTEGER AS rank_no,
           index_handle, entry_no::INTEGER AS entry_no, improvement_measure, table_name,
           equality_columns, inequality_columns, included_columns, s.user_seeks, s.user_scans,
           s.last_user_seek
    FROM scored QUALIFY rank_no <= 20"""

REDUNDANT_INDEX_PAIRS = """
    SELECT object_id, a.index_id AS index1_id, b.index_id AS index2_id, a.table_name,
           a.index_name AS index1, b.index_name AS index2,
           'Consider dropping ' || b.index_name AS recommendation
    FROM index_catalog a JOIN index_catalog b USING (object_id, type_desc)
    WHERE least(a.index_type, b.index_type) > 0 AND b.index_id > a.index_id"""

REDUNDANT_INDEX_GROUPS = """
    SELECT object_id, type_desc, first(table_name ORDER BY index_id) AS table_name,
           min(index_id) AS first_index_id, first(index_name ORDER BY index_id) AS first_index,
           count(*) AS indexes, count(*) * (count(*) - 1) // 2 AS pairs
    FROM index_catalog WHERE index_type > 0 GROUP BY 1, 2 HAVING count(*) > 1"""

TOP_EXPENSIVE_STATEMENTS = """
    WITH entries AS (
        SELECT sql_handle, batch_text, unnest(statement_stats, recursive := true),
               generate_subscripts(statement_stats, 1)::INTEGER AS entry_no
        FROM query_cache)
    SELECT row_number() OVER (ORDER BY total_elapsed_time // execution_count // 1000 DESC,
                              sql_handle, entry_no)::INTEGER AS rank_no,
           sql_handle, entry_no, total_elapsed_time // execution_count // 1000 AS avg_ms,
           execution_count, total_logical_reads // execution_count AS avg_logical_reads,
           total_worker_time // execution_count // 1000 AS avg_cpu_ms,
           CASE WHEN start_offset < 0 OR end_offset IS NULL THEN NULL
                WHEN end_offset = -1 THEN substring(batch_text, start_offset // 2 + 1)
                ELSE substring(batch_text, start_offset // 2 + 1,
                               greatest((end_offset - start_offset) // 2 + 1, 0))
           END AS statement_text
    FROM entries WHERE execution_count > 0 QUALIFY rank_no <= 20"""

# 1 GB = 131,072 pages.
TABLE_SIZES = """
    WITH parts AS (SELECT *, unnest(partition_stats) AS part FROM index_catalog),
    units AS (SELECT *, part.row_count AS row_count, unnest(part.unit_pages) AS pages FROM parts)
    SELECT database_id, schema_name, table_name, row_count,
           ((sum(pages) * 100 + 65536) // 131072)::DECIMAL(16,0) * 0.01 AS total_gb,
           rank() OVER (PARTITION BY database_id ORDER BY total_gb DESC)::INTEGER AS size_rank
    FROM units WHERE pages IS NOT NULL GROUP BY 1, 2, 3, 4"""
