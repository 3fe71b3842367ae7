"""Visuals that need multiple aggregations because they use overlapping groups or a top-N filter."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, when

from tierhouse.functions.numbers import ratio
from tierhouse.measures.formulas import BASE, base_measure, read_measure
from tierhouse.measures.model import Filters, SalesModel
from tierhouse.operators.distinct import count_distinct_overlapping
from tierhouse.operators.joins import (
    null_safe_join,
    lookup,
    full_join_aggregates,
    union_all,
)
from tierhouse.operators.ranking import top_per_group


def matrix_with_subtotals(model: SalesModel, by: Sequence[str]) -> DataFrame:
    """Compute the base measures for every grouping set of ``by``, with exact distinct counts.

    A rolled-up attribute is null and sets its bit in ``total_level``; the first attribute is the
    most significant bit. Unlike ``cube``, this does not replicate facts per grouping set: sums roll
    up from the finest grain, and distinct counts use the set of cells each value appears in.
    """

    def expand_levels(cells: DataFrame) -> DataFrame:
        levels = cells.selectExpr(
            "*", f"explode(sequence(0, {2 ** len(by) - 1})) AS total_level"
        )
        return levels.withColumns(
            {
                name: expr(f"if(bit_get(total_level, {bit}) = 0, `{name}`, NULL)")
                for bit, name in enumerate(reversed(by))
            }
        )

    facts, keys = model.rows(by), ["total_level", *by]
    additive = ["total_revenue", "total_units_sold"]
    detail_df = facts.groupBy(*by).agg(*map(base_measure, additive))
    aggs = [
        expand_levels(detail_df)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in additive)),
        count_distinct_overlapping(
            facts, "sale_id", by, expand_levels, keys, "total_orders"
        ),
        count_distinct_overlapping(
            facts, "customer_id", by, expand_levels, keys, "unique_customers"
        ),
    ]
    return full_join_aggregates(aggs, keys).select(
        *keys, *BASE, read_measure("average_order_value")
    )


def top_members(
    model: SalesModel, member: str, by: Sequence[str], top_n: int
) -> DataFrame:
    """Return each group's ``top_n`` members by revenue, including ties, with their group share."""
    cells = model.revenue([*by, member])
    group_totals = cells.groupBy(*by).agg(expr("sum(total_revenue) AS whole"))
    order_by = [desc("total_revenue")]
    top_df = top_per_group(cells, by, order_by, top_n, "position", keep_ties=True)
    return null_safe_join(top_df, group_totals, by).select(
        *cells.columns,
        expr("bigint(position) AS revenue_rank"),
        ratio(col("total_revenue"), col("whole")).alias("revenue_share"),
    )


def aggregate_by_scope(
    model: SalesModel, scopes: Mapping[str, Filters], by: Sequence[str]
) -> DataFrame:
    """Aggregate revenue and orders per scope in a single scan, applying filters cumulatively."""
    combined = dict(zip(scopes, accumulate(scopes.values(), and_), strict=True))
    attributes = [
        *by,
        *(name for filters in scopes.values() for name in filters.values),
    ]
    facts = model.rows(attributes, next(iter(scopes.values())))
    matches = array(
        *(when(filters.condition(), scope) for scope, filters in combined.items())
    )
    return (
        facts.withColumn("scope", explode(matches))
        .where("scope IS NOT NULL")
        .groupBy("scope", *by)
        .agg(base_measure("total_revenue"), base_measure("total_orders"))
    )


def aggregate_through_bridge(
    model: SalesModel, bridge: DataFrame, key: str, member: str
) -> DataFrame:
    """Aggregate revenue and orders per ``member`` of a many-to-many bridge table joined on ``key``.

    A fact counts once for each member it maps to, and once in the ``is_total`` row.
    """
    pairs = bridge.select(key, member).dropna()
    mappings = union_all(
        [
            pairs.selectExpr("*", "false AS is_total"),
            pairs.selectExpr(key, "true AS is_total"),
        ]
    ).distinct()
    by = ["is_total", member]

    def join_bridge(cells: DataFrame) -> DataFrame:
        return cells.join(mappings, key)

    total = expr("sum(total_revenue) AS total_revenue")
    revenue = join_bridge(model.revenue([key])).groupBy(*by).agg(total)
    matched = lookup(model.facts, pairs.select(key), [key], "left_semi")
    orders = count_distinct_overlapping(
        matched, "sale_id", [key], join_bridge, by, "total_orders"
    )
    return full_join_aggregates([revenue, orders], by)
