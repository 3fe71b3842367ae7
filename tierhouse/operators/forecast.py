"""Least-squares trend and seasonality model, fitted to many monthly time series at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    sequence,
    try_divide,
)

from tierhouse.functions.dates import month_index

# Fitting a slope requires two observations per calendar month, i.e. two full years.
MIN_TRAINING_MONTHS = 24


def seasonal_forecast(
    monthly_df: DataFrame, keys: Sequence[str], month_col: str, value_col: str
) -> DataFrame:
    """Return ``keys``, ``month_col``, ``training_months`` and ``forecast`` for the next 12 months.

    ``monthly_df`` has one row per series and month, dated the first of the month. Gaps between a
    series' first and last month are filled with 0. Series shorter than two years are excluded.

    The model has a shared slope and one intercept per calendar month. It has a closed-form
    least-squares solution: the slope is covariance divided by variance, both pooled within
    calendar months, and each calendar month's regression line passes through that month's means.
    """
    window = Window.partitionBy(*keys)
    indexed_df = monthly_df.select(
        *keys, month_index(month_col).alias("_x"), col(value_col).alias("_value")
    )
    gap_end = coalesce(lead("_x").over(window.orderBy("_x")) - 1, "_x")
    filled_df = (
        indexed_df.withColumn("_gap_end", gap_end)
        .withColumn("x", explode(sequence("_x", "_gap_end")))
        .withColumn("y", expr("if(x = _x, double(_value), 0)"))
    )
    seasonal_stats_df = filled_df.groupBy(*keys, expr("x % 12")).agg(
        expr("count(*) AS points"),
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
        expr("regr_sxx(y, x) AS sxx"),
        expr("regr_sxy(y, x) AS sxy"),
        expr("max(x) + 12 AS next_x"),
    )
    fitted_df = seasonal_stats_df.withColumns(
        {
            "slope": try_divide(F.sum("sxy").over(window), F.sum("sxx").over(window)),
            "training_months": F.sum("points").over(window).cast("int"),
        }
    )
    return fitted_df.where(col("training_months") >= MIN_TRAINING_MONTHS).select(
        *keys,
        expr("make_date(int(next_x div 12), next_x % 12 + 1, 1)").alias(month_col),
        "training_months",
        expr("mean_y + slope * (next_x - mean_x) AS forecast"),
    )
