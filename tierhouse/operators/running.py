"""Running totals over many overlapping intervals, using one start and one end delta per amount."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, sequence


def running_totals(
    deltas_df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    steps: int,
    amounts: Sequence[str],
    keep: Column,
) -> DataFrame:
    """Return each group's cumulative ``amounts`` at every step less than ``steps``.

    Each row of ``deltas_df`` applies its signed amounts from its integer ``step_col`` onward, so
    the cost is independent of interval length. Steps whose totals do not satisfy ``keep`` are
    dropped. Pre-aggregate the deltas so that group size is bounded by the number of steps.
    """
    window = Window.partitionBy(*keys).orderBy(step_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals_df = deltas_df.where(col(step_col) < steps).select(
        *keys,
        step_col,
        lead(step_col, default=steps).over(window).alias("_next_change"),
        *(F.sum(amount).over(cumulative_window).alias(amount) for amount in amounts),
    )
    # When deltas share a step, only the last row has the full total and extends to a later step.
    last_step = col("_next_change") - 1
    intervals_df = totals_df.where((col(step_col) <= last_step) & keep)
    return intervals_df.withColumn(
        step_col, explode(sequence(step_col, last_step))
    ).drop("_next_change")
