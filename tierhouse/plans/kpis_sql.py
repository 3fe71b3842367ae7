"""DuckDB SQL equivalents of the queries in ``kpis``. Each output row sums its own date range."""

from tierhouse.plans.inputs_sql import FACTS, IN_CALENDAR, growth_rate

_FIRST = "DATE '2018-01-01'"
_LAST = "DATE '2030-12-31'"
_DAYS = (
    f"(SELECT unnest(generate_series({_FIRST}, {_LAST}, INTERVAL 1 DAY))::DATE AS date)"
)
_MONTHS = f"(SELECT unnest(generate_series({_FIRST}, {_LAST}, INTERVAL 1 MONTH))::DATE AS cell)"
_DATED_FACTS = f"(FROM {FACTS} WHERE {IN_CALENDAR})"
_MONTHS_AGO = "datediff('month', month_start, cell)"
_YOY = f"{growth_rate('total_revenue', 'revenue_py')} AS revenue_yoy_pct"
_MOM = f"{growth_rate('total_revenue', 'revenue_pm')} AS revenue_mom_pct"

_BASE_MEASURES = """
    sum(amount) AS total_revenue, count(DISTINCT sale_id) AS total_orders,
    sum(quantity)::BIGINT AS total_units_sold, count(DISTINCT [customer_id]) AS unique_customers,
    total_revenue::DOUBLE / total_orders AS average_order_value"""

_TARGET_COMPARISON = f"""
    {growth_rate("total_revenue", "target_revenue")} AS revenue_vs_target,
    CASE WHEN revenue_vs_target IS NULL THEN 'Amber - At Risk'
         WHEN (coalesce(total_revenue, 0) - 1.05 * target_revenue) * sign(target_revenue) >= 0
             THEN 'Green - On Track'
         WHEN (coalesce(total_revenue, 0) - 0.95 * target_revenue) * sign(target_revenue) >= 0
             THEN 'Amber - At Risk'
         ELSE 'Red - Behind' END AS rag_status"""

_TITLE = """
    concat('Sales Dashboard - ', strftime(cell, '%B %Y'), '  |  Revenue: ',
           '$' || format('{:,}', round(total_revenue)::HUGEINT)) AS title"""

_TARGETS = """(
    SELECT year_month, region, sum(target_revenue) AS target_revenue FROM revenue_targets
    WHERE year_month IS NOT NULL AND region IS NOT NULL GROUP BY ALL)"""

KPI_BASE_MEASURES = (
    f"SELECT year_month, region, {_BASE_MEASURES} FROM {FACTS} GROUP BY 1, 2"
)

SALES_DASHBOARD_REFRESH = f"""
    WITH spans AS (
        SELECT cell, strftime(cell, '%Y-%m') AS year_month, region,
               sum(amount) FILTER ({_MONTHS_AGO} BETWEEN 0 AND (month(cell) - 1) % 3) AS revenue_qtd,
               sum(amount) FILTER ({_MONTHS_AGO} BETWEEN 0 AND month(cell) - 1) AS revenue_ytd,
               sum(amount) FILTER ({_MONTHS_AGO} = 12) AS revenue_py,
               sum(amount) FILTER ({_MONTHS_AGO} = 1) AS revenue_pm,
               sum(amount) FILTER ({_MONTHS_AGO} BETWEEN 0 AND 2) AS rolling_3m_revenue,
               sum(amount) FILTER ({_MONTHS_AGO} BETWEEN 0 AND 11) AS rolling_12m_revenue,
               sum(amount) AS of_region
        FROM {FACTS}, {_MONTHS} WHERE year(cell) = 2024 GROUP BY cell, region)
    SELECT year_month, region, total_revenue, total_orders, total_units_sold, unique_customers,
           coalesce(average_order_value, 0) AS average_order_value, total_revenue AS revenue_mtd,
           revenue_qtd, revenue_ytd, revenue_py, {_YOY}, {_MOM}, rolling_3m_revenue,
           rolling_12m_revenue,
           total_revenue / (SELECT sum(amount) FROM {FACTS}) AS revenue_pct_of_total,
           total_revenue / of_region AS revenue_pct_of_region, {_TARGET_COMPARISON}, {_TITLE}
    FROM spans LEFT JOIN ({KPI_BASE_MEASURES}) USING (year_month, region)
    LEFT JOIN {_TARGETS} USING (year_month, region)"""

KPI_PERIOD_TO_DATE = f"""
    SELECT region, date, sum(amount) FILTER (sale_date = date) AS total_revenue,
           sum(amount) FILTER (month(sale_date) = month(date)) AS revenue_mtd,
           sum(amount) FILTER (quarter(sale_date) = quarter(date)) AS revenue_qtd,
           sum(amount) AS revenue_ytd
    FROM {FACTS} JOIN {_DAYS} ON year(sale_date) = year(date) AND sale_date <= date GROUP BY 1, 2"""

KPI_YEAR_OVER_YEAR = f"""
    SELECT product_id, strftime(cell, '%Y-%m') AS year_month,
           sum(amount) FILTER ({_MONTHS_AGO} = 0) AS total_revenue,
           sum(amount) FILTER ({_MONTHS_AGO} = 12) AS revenue_py, {_YOY}
    FROM {_DATED_FACTS} JOIN {_MONTHS} ON {_MONTHS_AGO} IN (0, 12) GROUP BY product_id, cell"""

KPI_MONTH_OVER_MONTH = f"""
    SELECT region, category, strftime(cell, '%Y-%m') AS year_month,
           sum(amount) FILTER ({_MONTHS_AGO} = 0) AS total_revenue,
           sum(amount) FILTER ({_MONTHS_AGO} = 1) AS revenue_pm, {_MOM}
    FROM {_DATED_FACTS} LEFT JOIN dim_product USING (product_id) JOIN {_MONTHS} ON {_MONTHS_AGO} IN (0, 1)
    GROUP BY region, category, cell"""

KPI_ROLLING_REVENUE = f"""
    SELECT customer_id, strftime(cell, '%Y-%m') AS year_month,
           sum(amount) FILTER ({_MONTHS_AGO} = 0) AS total_revenue,
           sum(amount) FILTER ({_MONTHS_AGO} < 3) AS rolling_3m_revenue, sum(amount) AS rolling_12m_revenue
    FROM {_DATED_FACTS} JOIN {_MONTHS} ON {_MONTHS_AGO} BETWEEN 0 AND 11 GROUP BY customer_id, cell"""

KPI_DAILY_TIME_MEASURES = f"""
    WITH days AS (
        SELECT date, date = last_day(date) AS whole, date - INTERVAL 1 MONTH AS back_1,
               date - INTERVAL 3 MONTH AS back_3, date - INTERVAL 12 MONTH AS back_12
        FROM {_DAYS} WHERE year(date) = 2024)
    SELECT region, date, sum(amount) FILTER (sale_date = date) AS total_revenue,
           sum(amount) FILTER (sale_date = back_12) AS revenue_py,
           sum(amount) FILTER (sale_date = back_1) AS revenue_pm, {_YOY}, {_MOM},
           sum(amount) FILTER (sale_date <= date
               AND sale_date > if(whole, last_day(back_3), back_3)) AS rolling_3m_revenue,
           sum(amount) FILTER (sale_date <= date
               AND sale_date > if(whole, last_day(back_12), back_12)) AS rolling_12m_revenue
    FROM {FACTS}, days GROUP BY 1, 2"""

KPI_QUARTERLY_TIME_MEASURES = f"""
    SELECT * EXCLUDE (revenue_pm), {_YOY}, {_MOM} FROM (
        SELECT segment, year(cell)::INTEGER AS year, quarter(cell)::INTEGER AS quarter,
               sum(amount) FILTER ({_MONTHS_AGO} < 3) AS total_revenue,
               sum(amount) FILTER ({_MONTHS_AGO} = 0) AS revenue_mtd,
               sum(amount) FILTER ({_MONTHS_AGO} < month(cell)) AS revenue_ytd,
               sum(amount) FILTER ({_MONTHS_AGO} >= 12) AS revenue_py,
               sum(amount) FILTER ({_MONTHS_AGO} < 12) AS rolling_12m_revenue,
               sum(amount) FILTER ({_MONTHS_AGO} BETWEEN 1 AND 3) AS revenue_pm
        FROM {_DATED_FACTS} LEFT JOIN dim_customer USING (customer_id)
        JOIN {_MONTHS} ON {_MONTHS_AGO} BETWEEN 0 AND 14 AND month(cell) IN (3, 6, 9, 12)
        GROUP BY segment, cell)
    WHERE total_revenue IS NOT NULL"""

KPI_CUSTOMER_RANK = f"""
    SELECT customer_name, sum(amount) AS total_revenue,
           dense_rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
    FROM {FACTS} LEFT JOIN dim_customer USING (customer_id) GROUP BY 1"""

KPI_PRODUCT_RANK = f"""
    SELECT year(sale_date)::INTEGER AS year, region, product_name, sum(amount) AS total_revenue,
           dense_rank() OVER (PARTITION BY year, region ORDER BY total_revenue DESC) AS revenue_rank
    FROM {FACTS} LEFT JOIN dim_product USING (product_id) GROUP BY 1, 2, 3"""

KPI_TOP_CUSTOMERS = f"""
    SELECT year_month, region, customer_name, sum(amount) AS total_revenue,
           dense_rank() OVER (w ORDER BY total_revenue DESC) AS revenue_rank,
           total_revenue / sum(total_revenue) OVER w AS revenue_share
    FROM {FACTS} LEFT JOIN dim_customer USING (customer_id) GROUP BY 1, 2, 3
    WINDOW w AS (PARTITION BY year_month, region) QUALIFY revenue_rank <= 10"""

KPI_REVENUE_SHARES = f"""
    SELECT region, category, sum(amount) FILTER (year(sale_date) = 2024) AS total_revenue,
           total_revenue / sum(sum(amount)) OVER () AS revenue_pct_of_total,
           total_revenue / sum(sum(amount)) OVER (PARTITION BY region) AS revenue_pct_of_region,
           total_revenue / sum(total_revenue) OVER () AS revenue_pct_of_selection
    FROM {FACTS} LEFT JOIN dim_product USING (product_id) GROUP BY 1, 2
    QUALIFY total_revenue IS NOT NULL"""

KPI_TARGET_STATUS = f"""
    SELECT *, {_TARGET_COMPARISON}
    FROM (SELECT year_month, region, sum(amount) AS total_revenue FROM {FACTS} GROUP BY ALL)
    FULL JOIN {_TARGETS} USING (year_month, region)"""

KPI_DASHBOARD_TITLE = f"""
    SELECT strftime(cell, '%Y-%m') AS year_month, {_TITLE}
    FROM (SELECT cell, sum(amount) AS total_revenue
          FROM {_MONTHS} LEFT JOIN {FACTS} ON month_start = cell GROUP BY cell)"""

KPI_MATRIX_SUBTOTALS = f"""
    SELECT grouping(fiscal_year, region, category)::INTEGER AS total_level, fiscal_year, region,
           category, {_BASE_MEASURES}
    FROM (SELECT *, if({IN_CALENDAR}, year(sale_date) + (month(sale_date) >= 7)::INTEGER, NULL
                    )::INTEGER AS fiscal_year
          FROM {FACTS} LEFT JOIN dim_product USING (product_id))
    GROUP BY CUBE (fiscal_year, region, category) HAVING count(*) > 0"""

_ROLLING_FROM = """if(last_date = last_day(last_date), last_day(last_date - INTERVAL {0} MONTH),
                      last_date - INTERVAL {0} MONTH)"""

KPI_CALENDAR_ATTRIBUTES = f"""
    WITH members AS (
        SELECT date, unnest(['year_month', 'week_of_year', 'day_name']) AS attribute,
               unnest([strftime(date, '%Y-%m'), week(date)::VARCHAR, dayname(date)]) AS member
        FROM {_DAYS} WHERE date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'),
    cells AS (
        SELECT attribute, member, region, max(date) AS last_date, list(date) AS own,
               list((date - INTERVAL 1 YEAR)::DATE) AS earlier
        FROM members, (SELECT DISTINCT region FROM {FACTS}) GROUP BY ALL),
    daily AS (SELECT region, sale_date, sum(amount) AS amount FROM {FACTS} GROUP BY ALL)
    SELECT attribute, member, c.region, last_date,
           sum(amount) FILTER (list_contains(own, sale_date)) AS total_revenue,
           sum(amount) FILTER (sale_date >= date_trunc('month', last_date)) AS revenue_mtd,
           sum(amount) FILTER (sale_date >= date_trunc('quarter', last_date)) AS revenue_qtd,
           sum(amount) FILTER (sale_date >= date_trunc('year', last_date)) AS revenue_ytd,
           sum(amount) FILTER (sale_date > {_ROLLING_FROM.format(3)}) AS rolling_3m_revenue,
           sum(amount) FILTER (sale_date > {_ROLLING_FROM.format(12)}) AS rolling_12m_revenue,
           sum(amount) FILTER (list_contains(earlier, sale_date)) AS revenue_py, {_YOY}
    FROM cells c LEFT JOIN daily d ON c.region = d.region AND sale_date <= last_date
    GROUP BY 1, 2, 3, 4"""
