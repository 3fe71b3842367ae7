"""DuckDB SQL equivalents of the queries in ``silver``."""

from tierhouse.plans.inputs_sql import (
    FACT_COLUMNS,
    MERGED,
    NOW,
    TYPED,
    TYPED_COLUMNS,
    DEDUPLICATED,
    build_per_batch_merge_sql,
)

SILVER_TYPED_SALES = f"SELECT {TYPED_COLUMNS}, is_valid FROM {TYPED}"

SILVER_QUARANTINE = f"""
    SELECT DISTINCT {TYPED_COLUMNS}, 'failed_dq_checks' AS _quarantine_reason
    FROM {TYPED} WHERE NOT is_valid"""

SILVER_FIRST_LOAD = f"""
    SELECT *, {NOW} AS _effective_from, NULL::TIMESTAMPTZ AS _effective_to, true AS _is_current
    FROM {DEDUPLICATED}"""

SILVER_SCD2_MERGE = f"SELECT * EXCLUDE (changed) FROM {MERGED}"

SCD2_BACKFILL_ALL_COLUMNS = build_per_batch_merge_sql(FACT_COLUMNS)

SCD2_CHANGE_SET = f"""
    WITH latest AS (
        FROM sales_history WHERE _is_current
        QUALIFY _effective_from = max(_effective_from) OVER (PARTITION BY sale_id))
    SELECT w.sale_id,
           CASE WHEN h.sale_id IS NULL THEN 'new'
                WHEN w.quantity <> h.quantity OR w.revenue <> h.revenue THEN 'changed'
                WHEN (w.customer_id, w.product_id, w.sale_date, w.unit_price, w.region)
                    IS DISTINCT FROM
                    (h.customer_id, h.product_id, h.sale_date, h.unit_price, h.region)
                    THEN 'discarded'
                ELSE 'unchanged' END AS change_type,
           h.quantity AS old_quantity, w.quantity AS new_quantity,
           h.revenue AS old_revenue, w.revenue AS new_revenue
    FROM {DEDUPLICATED} w LEFT JOIN latest h ON h.sale_id = w.sale_id"""

HISTORY_AS_OF_TOTALS = """
    SELECT instant::DATE AS as_of, region, count(*) AS versions_in_force,
           sum(quantity)::BIGINT AS total_units, sum(revenue) AS total_revenue
    FROM generate_series(DATE '2019-02-01', DATE '2026-01-01', INTERVAL 1 MONTH) months(instant)
    JOIN sales_history ON epoch_us(_effective_from) <= epoch_us(instant)
    WHERE _effective_to IS NULL OR epoch_us(_effective_to) > epoch_us(instant)
    GROUP BY ALL"""

HISTORY_POINT_IN_TIME = f"""
    SELECT {FACT_COLUMNS}, _effective_from, _effective_to
    FROM (SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS instant FROM sales_history)
    WHERE _effective_from <= instant AND coalesce(_effective_to > instant, true)"""

HISTORY_CORRECTIONS = """
    SELECT sale_id, _effective_from AS corrected_at, _silver_batch_id,
           lag(quantity) OVER w AS old_quantity, quantity AS new_quantity,
           lag(revenue) OVER w AS old_revenue, revenue AS new_revenue
    FROM sales_history WINDOW w AS (PARTITION BY sale_id ORDER BY _effective_from)
    QUALIFY old_quantity <> new_quantity OR old_revenue <> new_revenue"""

HISTORY_INTEGRITY_AUDIT = """
    WITH pairs AS (
        SELECT *, lead(h) OVER (PARTITION BY sale_id ORDER BY _effective_from) AS later
        FROM sales_history h)
    SELECT sale_id, count(*) AS versions, count(*) FILTER (_is_current) AS current_rows,
           count(later) FILTER (_effective_to < later._effective_from) AS gaps,
           count(later) FILTER (_effective_to IS NULL OR _effective_to > later._effective_from)
               AS overlapping,
           count(later) FILTER (quantity = later.quantity AND revenue = later.revenue)
               AS needless_versions
    FROM pairs GROUP BY sale_id
    HAVING current_rows <> 1 OR gaps > 0 OR overlapping > 0 OR needless_versions > 0"""

HISTORY_REPAIR = f"""
    WITH kept AS (
        FROM sales_history
        QUALIFY (quantity, revenue) IS DISTINCT FROM
            lag((quantity, revenue)) OVER (PARTITION BY sale_id ORDER BY _effective_from))
    SELECT {FACT_COLUMNS}, _effective_from, lead(_effective_from) OVER w AS _effective_to,
           lead(_effective_from) OVER w IS NULL AS _is_current
    FROM kept WINDOW w AS (PARTITION BY sale_id ORDER BY _effective_from)"""

REVENUE_RESTATEMENTS = """
    WITH versions AS (
        SELECT *, _effective_from = min(_effective_from) OVER w AS is_first,
               _effective_from = max(_effective_from) OVER w AS is_latest
        FROM sales_history WINDOW w AS (PARTITION BY sale_id))
    SELECT strftime(sale_date, '%Y-%m') AS year_month, region,
           count(*) FILTER (is_first) AS first_sales,
           sum(if(is_first, revenue, 0)) AS first_revenue,
           count(*) FILTER (is_latest) AS latest_sales,
           sum(if(is_latest, revenue, 0)) AS latest_revenue,
           latest_revenue - first_revenue AS restatement
    FROM versions WHERE is_first OR is_latest GROUP BY 1, 2"""
