"""Schema definitions for the tables read by jobs and reports."""

RAW_SALES = """
    sale_id string, customer_id string, product_id string, sale_date string, quantity string,
    unit_price string, region string, note string, modified_date timestamp,
    _batch_id string, _ingested_at timestamp
"""

SALES_HISTORY_SCHEMA = """
    sale_id string, customer_id string, product_id string, sale_date date, quantity int,
    unit_price decimal(18,4), region string, note string, modified_date timestamp,
    revenue decimal(28,2), _ingested_at timestamp, _batch_id string, _source_table string,
    _source_file string, _load_type string, _silver_processed_at timestamp,
    _silver_batch_id string, _effective_from timestamp, _effective_to timestamp,
    _is_current boolean
"""

DIM_CUSTOMER_SCHEMA = """
    customer_id string, customer_name string, segment string, parent_customer_id string,
    credit_limit decimal(18,4), is_active boolean, last_modified timestamp
"""

DIM_PRODUCT_SCHEMA = """
    product_id string, product_name string, category string, list_price decimal(18,4),
    collections array<string>, updated_at timestamp
"""

DIM_REGION_SCHEMA = "region string, territory string"

REVENUE_TARGETS_SCHEMA = (
    "year_month string, region string, sales_rep string, target_revenue decimal(18,2)"
)

USER_REGION_MAP_SCHEMA = "email string, region string"

LOAD_CONTROL_SCHEMA = """
    id bigint, job_name string, source_table string, watermark_col string,
    last_load_time timestamp, last_rows_copied bigint, last_run_status string,
    updated_at timestamp
"""

LOAD_RUN_LOG_SCHEMA = """
    log_id bigint, table_name string, status string, rows_copied bigint, run_at timestamp,
    error_message string
"""

MISSING_INDEXES_SCHEMA = """
    index_handle bigint, database_id bigint, table_name string, equality_columns string,
    inequality_columns string, included_columns string,
    group_stats array<struct<
        group_handle: bigint, avg_total_user_cost: double, avg_user_impact: double,
        user_seeks: bigint, user_scans: bigint, last_user_seek: timestamp>>
"""

INDEX_CATALOG_SCHEMA = """
    object_id bigint, index_id bigint, database_id bigint, schema_name string, table_name string,
    index_name string, index_type int, type_desc string,
    partition_stats array<struct<
        partition_number: int, row_count: bigint, unit_pages: array<bigint>>>
"""

QUERY_CACHE_SCHEMA = """
    sql_handle string, batch_text string,
    statement_stats array<struct<
        start_offset: bigint, end_offset: bigint, execution_count: bigint,
        total_elapsed_time: bigint, total_worker_time: bigint, total_logical_reads: bigint>>
"""

SCHEMAS_BY_TABLE = {
    "raw_sales": RAW_SALES,
    "sales_history": SALES_HISTORY_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_region": DIM_REGION_SCHEMA,
    "revenue_targets": REVENUE_TARGETS_SCHEMA,
    "user_region_map": USER_REGION_MAP_SCHEMA,
    "load_control": LOAD_CONTROL_SCHEMA,
    "load_run_log": LOAD_RUN_LOG_SCHEMA,
    "missing_indexes": MISSING_INDEXES_SCHEMA,
    "index_catalog": INDEX_CATALOG_SCHEMA,
    "query_cache": QUERY_CACHE_SCHEMA,
}
