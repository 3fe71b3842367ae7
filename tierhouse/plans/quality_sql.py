"""DuckDB SQL equivalents of the queries in ``quality``."""

from tierhouse.plans.inputs_sql import FACTS, IN_CALENDAR, MERGED, TODAY, TYPED

_FAILED_ROWS = f"""
    unnest(['sale_id NULL count', 'unit_price negative', 'Duplicate sale_id', 'Future sale_date',
            'Orphan customer_id']) AS check_name,
    unnest([count(*) - count(sale_id),
            count(*) FILTER (unit_price < 0),
            count(*) - count(DISTINCT sale_id),
            count(*) FILTER (sale_date > {TODAY}),
            count(*) - count(c.customer_id)]) AS failed_rows"""

SILVER_QUALITY_REPORT = f"""
    SELECT 'silver.sales' AS table_name, *, if(failed_rows = 0, 'PASS', 'FAIL') AS result,
           row_number() OVER (ORDER BY failed_rows > 0, check_name)::INTEGER AS report_order
    FROM (SELECT {_FAILED_ROWS}
          FROM {FACTS} s LEFT JOIN dim_customer c ON c.customer_id = s.customer_id)"""

LANDING_QUALITY_BY_BATCH = f"""
    SELECT _batch_id, check_name, checked_rows, failed_rows,
           if(failed_rows = 0, 'PASS', 'FAIL') AS result
    FROM (SELECT _batch_id, count(*) AS checked_rows, {_FAILED_ROWS}
          FROM {TYPED} s LEFT JOIN dim_customer c ON c.customer_id = s.customer_id
          GROUP BY _batch_id)"""

QUARANTINE_REASONS = f"""
    WITH typed AS {TYPED},
    safe AS (SELECT sale_id FROM typed WHERE is_valid UNION SELECT sale_id FROM sales_history)
    SELECT _batch_id,
           concat_ws(',', if(sale_id IS NULL, 'missing_id', NULL),
                     if(quantity > 0, NULL, 'bad_quantity'), if(unit_price > 0, NULL, 'bad_price'),
                     if(sale_date IS NULL, 'bad_date', NULL),
                     if(sale_date > {TODAY}, 'future_date', NULL)) AS reasons,
           count(*) AS rejected_rows,
           count(DISTINCT sale_id) FILTER (sale_id NOT IN (FROM safe)) AS lost_sales
    FROM typed WHERE NOT is_valid GROUP BY 1, 2"""

ORPHAN_DIMENSION_KEYS = f"""
    WITH facts AS {FACTS},
    orphans AS (
        SELECT 'customer' AS dimension, customer_id AS key_value, revenue, sale_date
        FROM facts ANTI JOIN dim_customer USING (customer_id)
        UNION ALL SELECT 'product', product_id, revenue, sale_date
        FROM facts ANTI JOIN dim_product USING (product_id)
        UNION ALL SELECT 'region', region, revenue, sale_date
        FROM facts ANTI JOIN dim_region USING (region)
        UNION ALL SELECT 'date', sale_date::VARCHAR, revenue, sale_date
        FROM facts WHERE NOT {IN_CALENDAR})
    SELECT dimension, key_value, count(*) AS fact_rows, sum(revenue) AS total_revenue,
           min(sale_date) AS first_sale_date
    FROM orphans GROUP BY ALL"""

STAGE_ROW_COUNTS = f"""
    WITH typed AS {TYPED}, merged AS {MERGED}
    SELECT 'landed' AS stage, count(*) AS row_count FROM raw_sales
    UNION ALL SELECT 'valid', count(*) FROM typed WHERE is_valid
    UNION ALL SELECT 'rejected', count(*) FROM typed WHERE NOT is_valid
    UNION ALL SELECT 'quarantined', count(*) FROM (SELECT DISTINCT * FROM typed WHERE NOT is_valid)
    UNION ALL SELECT 'deduplicated', count(DISTINCT sale_id) FROM typed WHERE is_valid
    UNION ALL SELECT 'silver', count(*) FROM merged
    UNION ALL SELECT 'fact', count(*) FROM merged WHERE _is_current
    UNION ALL SELECT 'monthly', count(DISTINCT (strftime(sale_date, '%Y-%m'), region))
    FROM merged WHERE _is_current"""
