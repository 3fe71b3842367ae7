"""DuckDB reference SQL for the queries in ``gold``."""

from tierhouse.plans.inputs_sql import (
    FACT_COLUMNS,
    FACTS,
    MERGED,
    INITIAL_WATERMARK,
    NOW,
    TODAY,
)

# Round the mean to six decimal places, then two. Use integers, as DuckDB's division is inexact.
_MONTHLY_AGGREGATES = """
    strftime(sale_date, '%Y-%m') AS year_month, region, sum(revenue) AS total_revenue,
    sum(quantity)::BIGINT AS total_units, count(DISTINCT sale_id) AS order_count,
    count(DISTINCT customer_id) AS unique_customers,
    ((((sum(revenue) * 2000000)::HUGEINT + count(*)) // (2 * count(*)) + 5000) // 10000
        )::DECIMAL(30,0) * 0.01 AS avg_order_value,
    max(revenue) AS max_order_value, min(sale_date) AS period_start, max(sale_date) AS period_end"""

MEDALLION_END_TO_END = (
    f"SELECT {_MONTHLY_AGGREGATES} FROM {MERGED} WHERE _is_current GROUP BY 1, 2"
)

NIGHTLY_SOURCE_TO_GOLD = f"""
    WITH raw_sales AS (
        SELECT * REPLACE ({NOW} AS _ingested_at) FROM raw_sales
        WHERE modified_date > (
            SELECT coalesce(arg_min(last_load_time, id), {INITIAL_WATERMARK}) FROM load_control
            WHERE job_name = 'nightly_delta' AND source_table = 'dbo.raw_sales'))
    {MEDALLION_END_TO_END}"""

GOLD_FACT_SALES = f"""
    SELECT {FACT_COLUMNS}, strftime(sale_date, '%Y%m%d')::INTEGER AS date_key, year_month,
           {NOW} AS _gold_loaded_at, 'gold-1' AS _batch_id
    FROM {FACTS}"""

GOLD_AGG_SALES_MONTHLY = f"""
    SELECT {_MONTHLY_AGGREGATES}, {NOW} AS _gold_loaded_at
    FROM sales_history WHERE _is_current GROUP BY 1, 2"""

GOLD_BUILD = f"""
    SELECT 'fact_sales' AS table_name, count(*) AS row_count, min(sale_date) AS first_date,
           max(sale_date) AS last_date, sum(revenue) AS total_revenue
    FROM {FACTS}
    UNION ALL
    SELECT 'agg_sales_monthly', count(*), min(period_start), max(period_end), sum(total_revenue)
    FROM ({GOLD_AGG_SALES_MONTHLY})
    UNION ALL
    SELECT 'dim_date', 4748, DATE '2018-01-01', DATE '2030-12-31', NULL"""

GOLD_DAILY_SALES = f"""
    WITH days AS (SELECT DATE '2018-01-01' + n::INTEGER AS date FROM range(4748) days(n))
    SELECT date, strftime(date, '%Y%m%d')::INTEGER AS date_key, year(date) AS year,
           quarter(date) AS quarter, month(date) AS month_num, strftime(date, '%B') AS month_name,
           strftime(date, '%b') AS month_short, strftime(date, '%Y-%m') AS year_month,
           week(date) AS week_of_year, dayofweek(date) + 1 AS day_of_week,
           dayname(date) AS day_name, isodow(date) >= 6 AS is_weekend,
           day(date + 1) = 1 AS is_month_end, year(date) + month(date) // 7 AS fiscal_year,
           count(sale_id) AS fact_rows, coalesce(sum(quantity), 0)::BIGINT AS total_units,
           coalesce(sum(revenue), 0) AS total_revenue
    FROM days LEFT JOIN {FACTS} ON sale_date = date GROUP BY date"""

GOLD_DIM_CUSTOMER = f"""
    SELECT *, false AS is_inferred FROM dim_customer
    UNION ALL BY NAME
    SELECT DISTINCT customer_id, true AS is_inferred FROM {FACTS}
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)"""

GOLD_MEASURE_RECONCILIATION = f"""
    SELECT year_month, region, sum(revenue) AS stored_revenue, sum(amount) AS measured_revenue,
           sum(revenue - amount) AS revenue_gap, count(DISTINCT customer_id) AS stored_customers,
           count(DISTINCT [customer_id]) AS measured_customers,
           abs(revenue_gap) * 200 <= count(*) AS agrees
    FROM {FACTS} GROUP BY 1, 2"""

GOLD_GATED_PROMOTION = f"""
    WITH flagged AS (
        SELECT *, _effective_from < max(_effective_from) OVER (PARTITION BY sale_id) AS duplicate,
               NOT EXISTS (FROM dim_customer c WHERE c.customer_id = f.customer_id) AS orphan
        FROM {FACTS} f)
    SELECT year_month, count(*) FILTER (NOT held) AS published_rows,
           count(*) FILTER (held) AS held_rows, count(*) FILTER (duplicate) AS duplicate_rows,
           count(*) FILTER (orphan) AS orphan_rows, sum(if(held, 0, revenue)) AS published_revenue,
           sum(if(held, revenue, 0)) AS held_revenue
    FROM (SELECT *, duplicate OR orphan OR sale_date > {TODAY} AS held FROM flagged)
    GROUP BY year_month"""

REFRESH_CHANGED_MONTHS = f"""
    SELECT *, year_month IN (SELECT strftime(sale_date, '%Y-%m') FROM {MERGED} WHERE changed)
                  AS refreshed
    FROM ({MEDALLION_END_TO_END})"""

GOLD_INCREMENTAL_REFRESH = f"""
    WITH dated AS (
        SELECT *, strftime(sale_date, '%Y-%m') AS year_month,
               bool_or(changed) OVER (PARTITION BY strftime(sale_date, '%Y-%m')) AS touched
        FROM {MERGED})
    SELECT {FACT_COLUMNS}, strftime(sale_date, '%Y%m%d')::INTEGER AS date_key, year_month,
           if(touched, {NOW}, {NOW} - INTERVAL 1 DAY) AS _gold_loaded_at,
           if(touched, 'gold-2', 'gold-1') AS _batch_id
    FROM dated WHERE _is_current"""

GOLD_STAR_REPORT_PAGE = f"""
    WITH members AS (
        SELECT sale_id, customer_id, quantity, amount, sale_date >= DATE '2024-07-01' AS selected,
               unnest(['month_name', 'segment', 'category', 'territory']) AS visual,
               unnest([monthname(sale_date), segment, category, territory]) AS member
        FROM {FACTS} LEFT JOIN dim_customer USING (customer_id)
        LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_region USING (region)
        WHERE sale_date BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'),
    cells AS (
        SELECT visual, member, sum(amount) FILTER (selected) AS total_revenue,
               count(DISTINCT sale_id) FILTER (selected) AS total_orders,
               (sum(quantity) FILTER (selected))::BIGINT AS total_units_sold,
               count(DISTINCT [customer_id]) FILTER (selected) AS unique_customers,
               total_revenue::DOUBLE / total_orders AS average_order_value,
               sum(amount) FILTER (NOT selected) AS revenue_py
        FROM members GROUP BY 1, 2 HAVING bool_or(selected))
    SELECT *, (total_revenue - revenue_py)::DOUBLE / revenue_py::DOUBLE AS revenue_yoy_pct,
           total_revenue::DOUBLE / (sum(total_revenue) OVER (PARTITION BY visual))::DOUBLE
               AS revenue_pct_of_selection
    FROM cells"""

ROLLUP_FROM_MONTHLY = f"""
    SELECT year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter, territory,
           sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_units,
           count(DISTINCT (year_month, region, sale_id)) AS order_count,
           max(revenue) AS max_order_value, min(sale_date) AS period_start,
           max(sale_date) AS period_end
    FROM {FACTS} LEFT JOIN dim_region USING (region) GROUP BY ALL"""

COLOCATED_CUSTOMER_TOTALS = f"""
    SELECT customer_id, customer_name, count(DISTINCT sale_id) AS total_orders,
           sum(amount) AS total_revenue, min(sale_date) AS first_sale_date,
           max(sale_date) AS last_sale_date
    FROM dim_customer LEFT JOIN {FACTS} USING (customer_id) GROUP BY ALL"""
