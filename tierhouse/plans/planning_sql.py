"""DuckDB SQL equivalents of the queries in ``planning`` that can be expressed in SQL."""

from tierhouse.plans.inputs_sql import FACTS

ACCOUNT_HIERARCHY_REVENUE = f"""
    WITH RECURSIVE tree AS (
        SELECT customer_id, customer_id AS top_customer_id, 0 AS depth FROM dim_customer c
        WHERE NOT EXISTS (FROM dim_customer p WHERE p.customer_id = c.parent_customer_id)
        UNION ALL
        SELECT c.customer_id, top_customer_id, depth + 1
        FROM dim_customer c JOIN tree ON c.parent_customer_id = tree.customer_id)
    SELECT customer_id, top_customer_id, depth, coalesce(sum(amount), 0) AS own_revenue,
           if(top_customer_id IS NULL, NULL, sum(own_revenue) OVER (PARTITION BY top_customer_id))
               AS account_revenue
    FROM dim_customer LEFT JOIN tree USING (customer_id) LEFT JOIN {FACTS} USING (customer_id)
    GROUP BY 1, 2, 3"""
