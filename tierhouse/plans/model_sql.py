"""DuckDB SQL equivalents of the queries in ``model``."""

from tierhouse.plans.inputs_sql import FACT_COLUMNS, FACTS, IN_CALENDAR

_STAR = f"""
    {FACTS} LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_region USING (region)"""

_GRANTS = """(
    SELECT DISTINCT lower(m.email) AS email, r.region
    FROM user_region_map m LEFT JOIN dim_region r ON lower(r.region) = lower(m.region)
    WHERE m.email IS NOT NULL)"""

_VISIBLE_FACTS = f"""(
    FROM {FACTS} WHERE region IN (
        SELECT region FROM {_GRANTS} WHERE email = 'area.lead@corp.example'))"""

STAR_JOIN_SALES = f"""
    SELECT sale_id, sale_date, region, quantity, revenue, customer_name, segment, product_name,
           category, territory,
           if({IN_CALENDAR}, year(sale_date) + (month(sale_date) >= 7)::INTEGER, NULL)::INTEGER
               AS fiscal_year,
           if({IN_CALENDAR}, isodow(sale_date) >= 6, NULL) AS is_weekend
    FROM {_STAR}"""

FILTER_SCOPES_REPORT = f"""
    WITH report AS (FROM {_STAR} WHERE sale_date BETWEEN '2023-07-01' AND '2024-06-30'),
    page AS (FROM report WHERE territory = 'Coastal'),
    visual AS (FROM page WHERE segment IN ('Wholesale', 'Reseller'))
    SELECT scope, category, sum(amount) AS total_revenue, count(DISTINCT sale_id) AS total_orders
    FROM (SELECT 'report' AS scope, * FROM report UNION ALL SELECT 'page', * FROM page
          UNION ALL SELECT 'visual', * FROM visual)
    GROUP BY ALL"""

BRIDGE_COLLECTION_REVENUE = f"""
    WITH bridge AS (
        SELECT product_id, unnest(list_distinct(collections)) AS collection FROM dim_product)
    SELECT false AS is_total, collection, sum(amount) AS total_revenue,
           count(DISTINCT sale_id) AS total_orders
    FROM {FACTS} JOIN bridge USING (product_id) GROUP BY collection
    UNION ALL
    SELECT true, NULL, sum(amount), count(DISTINCT sale_id)
    FROM {FACTS} SEMI JOIN bridge USING (product_id) HAVING count(*) > 0"""

RLS_DIRECT_REGION = f"""
    SELECT {FACT_COLUMNS} FROM {FACTS}
    WHERE region IN (SELECT region FROM dim_region WHERE lower(region) = 'east')"""

RLS_MAPPED_USER = f"SELECT {FACT_COLUMNS} FROM {_VISIBLE_FACTS}"

RLS_SECURED_REPORT = f"""
    SELECT product_name, sum(amount) FILTER (year(sale_date) = 2024) AS total_revenue,
           sum(amount) FILTER (year(sale_date) = 2023) AS revenue_py,
           dense_rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
           total_revenue / sum(sum(amount)) OVER () AS revenue_pct_of_total
    FROM {_VISIBLE_FACTS} LEFT JOIN dim_product USING (product_id) GROUP BY 1
    QUALIFY total_revenue IS NOT NULL"""

RLS_ACCESS_AUDIT = f"""
    SELECT email, count(DISTINCT region) AS visible_regions, count(sale_id) AS fact_rows,
           count(DISTINCT [customer_id]) FILTER (sale_id IS NOT NULL) AS unique_customers,
           sum(amount) AS total_revenue
    FROM {_GRANTS} LEFT JOIN {FACTS} USING (region) GROUP BY email"""
