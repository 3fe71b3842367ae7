"""DuckDB SQL equivalents of the queries in ``loads``."""

from tierhouse.plans.inputs_sql import (
    CHANGE_TIMES,
    INITIAL_WATERMARK,
    NOW,
    SOURCE_COLUMNS,
)

INCREMENTAL_LOAD_SALES = f"""
    SELECT {SOURCE_COLUMNS}, 'inc-1' AS _batch_id, {NOW} AS _ingested_at FROM raw_sales
    WHERE modified_date > (
        SELECT coalesce(arg_min(last_load_time, id), {INITIAL_WATERMARK}) FROM load_control
        WHERE job_name = 'nightly_delta' AND source_table = 'dbo.raw_sales')"""

INCREMENTAL_LOAD_ALL_SOURCES = f"""
    WITH ran AS (
        SELECT id, count(*) FILTER (changed_at > last_load_time) AS copied, max(changed_at) AS high
        FROM load_control JOIN {CHANGE_TIMES} ON source = source_table AND col = watermark_col
        WHERE job_name = 'nightly_delta' GROUP BY id)
    SELECT c.* REPLACE (
        greatest(last_load_time, high) AS last_load_time,
        coalesce(copied, last_rows_copied) AS last_rows_copied,
        if(copied IS NULL, last_run_status, 'SUCCESS') AS last_run_status,
        if(copied IS NULL, updated_at, {NOW}) AS updated_at)
    FROM load_control c LEFT JOIN ran USING (id)"""

BRONZE_UPSERT_BY_KEY = """
    FROM raw_sales
    QUALIFY sale_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY sale_id
        ORDER BY _batch_id DESC, modified_date DESC, customer_id DESC, product_id DESC,
                 sale_date DESC, quantity DESC, unit_price DESC, region DESC, note DESC,
                 _ingested_at DESC)"""

COPY_CONFORM_TYPES = """
    SELECT customer_id, left(customer_name, 40) AS customer_name, left(segment, 10) AS segment,
           parent_customer_id, try_cast(trunc(credit_limit) AS INTEGER) AS credit_limit,
           is_active::VARCHAR AS is_active,
           make_timestamp(epoch_us(last_modified))::DATE AS last_modified
    FROM dim_customer"""

CONTROL_REGISTER_SOURCES = f"""
    FROM load_control
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM load_control) + row_number() OVER (ORDER BY name),
           'nightly_delta', name, 'modified_date', {INITIAL_WATERMARK}, 0, 'PENDING', {NOW}
    FROM (SELECT table_name AS name FROM load_run_log EXCEPT SELECT source_table FROM load_control)
    WHERE name IS NOT NULL"""

RUN_LOG_APPEND = """
    WITH entries AS (
        SELECT _batch_id, unnest(['RUNNING', 'SUCCESS']) AS status, unnest([0, count(*)]) AS copied,
               max(_ingested_at) AS run_at
        FROM raw_sales GROUP BY _batch_id)
    FROM load_run_log
    UNION ALL
    SELECT (SELECT coalesce(max(log_id), 0) FROM load_run_log)
               + row_number() OVER (ORDER BY _batch_id, status),
           'dbo.raw_sales', status, copied, run_at, NULL
    FROM entries"""
