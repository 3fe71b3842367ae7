"""Shared DuckDB SQL fragments for the other ``*_sql`` modules. Subqueries are parenthesized."""

NOW = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
TODAY = "DATE '2026-01-01'"
INITIAL_WATERMARK = "TIMESTAMPTZ '1900-01-01 00:00:00+00'"
IN_CALENDAR = "year(sale_date) BETWEEN 2018 AND 2030"

FACT_COLUMNS = (
    "sale_id, customer_id, product_id, sale_date, quantity, unit_price, revenue, region"
)
SOURCE_COLUMNS = "sale_id, customer_id, product_id, sale_date, quantity, unit_price, region, note, modified_date"
TYPED_COLUMNS = f"{SOURCE_COLUMNS}, revenue, _batch_id, _ingested_at"

FACTS = """(
    SELECT *, quantity * unit_price::DECIMAL(28,4) AS amount,
           strftime(sale_date, '%Y-%m') AS year_month,
           date_trunc('month', sale_date)::DATE AS month_start
    FROM sales_history WHERE _is_current)"""

CHANGE_TIMES = """(
    SELECT 'dbo.raw_sales' AS source, 'modified_date' AS col, modified_date AS changed_at
    FROM raw_sales
    UNION ALL SELECT 'dbo.raw_sales', '_ingested_at', _ingested_at FROM raw_sales
    UNION ALL SELECT 'dbo.dim_customer', 'last_modified', last_modified FROM dim_customer
    UNION ALL SELECT 'dbo.dim_product', 'updated_at', updated_at FROM dim_product)"""

_NUMBER_PATTERN = r"'^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$'"

TYPED = rf"""(
    SELECT *, round(quantity * unit_price::DECIMAL(28,4), 2) AS revenue,
           coalesce(sale_id IS NOT NULL AND quantity > 0 AND unit_price > 0
                    AND sale_date <= {TODAY}, false) AS is_valid
    FROM (
        SELECT * REPLACE (
            try_cast(regexp_extract(sale_date, '^\d{{4}}-\d\d-\d\d$') AS DATE) AS sale_date,
            coalesce(try_cast(trunc(try_cast(
                regexp_extract(quantity, {_NUMBER_PATTERN}, 1) AS DOUBLE)) AS INTEGER), 0) AS quantity,
            coalesce(try_cast(
                regexp_extract(unit_price, {_NUMBER_PATTERN}, 1) AS DECIMAL(18,4)), 0) AS unit_price,
            coalesce(upper(replace(trim(region, ' '), 'ß', 'SS')), 'UNKNOWN') AS region)
        FROM raw_sales))"""

_DEDUP_ORDER = """
    _ingested_at DESC, modified_date DESC, customer_id DESC, product_id DESC, sale_date DESC,
    quantity DESC, unit_price DESC, region DESC, note DESC, _batch_id DESC"""

DEDUPLICATED = f"""(
    SELECT {TYPED_COLUMNS} FROM {TYPED} WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {_DEDUP_ORDER}) = 1)"""

DEDUPLICATED_PER_BATCH = f"""(
    SELECT {TYPED_COLUMNS} FROM {TYPED} WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY sale_id, _batch_id ORDER BY {_DEDUP_ORDER}) = 1)"""

MERGED = f"""(
    WITH winners AS {DEDUPLICATED},
    stored AS (
        SELECT *, _is_current AND EXISTS (
            FROM winners w WHERE w.sale_id = h.sale_id
                AND (w.quantity <> h.quantity OR w.revenue <> h.revenue)) AS closes
        FROM sales_history h)
    SELECT {TYPED_COLUMNS}, _effective_from, if(closes, {NOW}, _effective_to) AS _effective_to,
           _is_current AND NOT closes AS _is_current, closes AS changed
    FROM stored
    UNION ALL
    SELECT *, {NOW}, NULL, true, true FROM winners
    WHERE sale_id NOT IN (SELECT sale_id FROM stored WHERE _is_current AND NOT closes))"""


def build_per_batch_merge_sql(tracked_cols: str) -> str:
    """Build a recursive query that merges each batch into the SCD Type 2 history in order."""
    return f"""
    WITH RECURSIVE winners AS (
        SELECT *, dense_rank() OVER (ORDER BY _batch_id) AS turn, row({tracked_cols}) AS tracked
        FROM {DEDUPLICATED_PER_BATCH}),
    history AS (
        SELECT 0 AS step, {TYPED_COLUMNS}, _effective_from, _effective_to, _is_current
        FROM sales_history
        UNION ALL (
            WITH stored AS MATERIALIZED (
                SELECT h.*, if(h._is_current AND w.tracked IS DISTINCT FROM h.tracked,
                               w._ingested_at, NULL) AS closed_at
                FROM (SELECT *, row({tracked_cols}) AS tracked FROM history) h
                LEFT JOIN winners w ON w.sale_id = h.sale_id AND w.turn = h.step + 1
                WHERE h.step < (SELECT max(turn) FROM winners))
            SELECT step + 1, {TYPED_COLUMNS}, _effective_from, coalesce(closed_at, _effective_to),
                   _is_current AND closed_at IS NULL
            FROM stored
            UNION ALL
            SELECT turn, {TYPED_COLUMNS}, _ingested_at, NULL, true FROM winners
            WHERE turn = (SELECT max(step) + 1 FROM stored) AND sale_id NOT IN (
                SELECT sale_id FROM stored WHERE _is_current AND closed_at IS NULL)))
    SELECT * EXCLUDE (step) FROM history QUALIFY step = max(step) OVER ()"""


def growth_rate(value: str, baseline: str) -> str:
    """Build a SQL expression for the relative change from ``baseline`` to ``value``."""
    return (
        f"(coalesce({value}, 0) - {baseline})::DOUBLE / nullif({baseline}, 0)::DOUBLE"
    )
