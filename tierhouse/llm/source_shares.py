"""Compute weights and target sizes for a table of sources too large to collect to the driver."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    least,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tierhouse.llm.runtime import Materializer
from tierhouse.operators.joins import null_safe_join
from tierhouse.sources.frames import collect_aggregates, create_local_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class CyclicWeights:
    """Weights assigned round-robin by source index, so they can be computed on the executors."""

    turns: tuple[float, ...]

    def __call__(self, sources: Sequence[Source]) -> Mapping[Source, float]:
        return dict(zip(sources, cycle(self.turns)))


def with_targets(
    totals_df: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    materialize: Materializer,
) -> DataFrame:
    """Add ``number`` and ``target`` to a DataFrame with ``source`` and ``source_size`` columns.

    Sources are numbered in code point order, nulls last. If a source cannot fill its share within
    ``max_epochs``, the shortfall is redistributed to the other sources in proportion to weight.
    """
    name_order = [asc_nulls_last("source")]
    numbered_df = _with_running_sums(
        totals_df, name_order, {"number": lit(1)}, materialize, "by-name"
    )
    numbered_df = numbered_df.withColumn("number", col("number") - 1)
    weighted_df = materialize(_with_weights(numbered_df, weights), "weighted")
    size = col("source_size")
    weight = col("weight")
    total_words, eligible_words, min_weight = collect_aggregates(
        weighted_df, F.sum(size), F.sum(when(weight > 0, size)), F.min(weight)
    )
    if min_weight < 0:
        raise ValueError("Weights must not be negative")
    if not eligible_words:
        return weighted_df.withColumn("target", lit(0.0))

    # Water-filling: sources reach the epoch cap in order of their size-to-weight ratio. Each row
    # is a candidate cutoff that assumes all later rows are capped. The correct cutoff maximizes
    # the words per unit of weight left for the uncapped sources.
    ratio_order = [try_divide(size, weight).desc(), col("number")]
    sum_exprs = {"words": size, "weights": weight}
    cumulative_df = _with_running_sums(
        weighted_df.where(weight > 0), ratio_order, sum_exprs, materialize, "by-supply"
    )
    remaining_budget = float(budget * total_words) - max_epochs * (
        eligible_words - col("words")
    )
    cutoff = struct(
        (remaining_budget / col("weights")).alias("level"),
        remaining_budget.alias("left"),
        "weights",
    )
    (best_cutoff,) = collect_aggregates(cumulative_df, F.max(cutoff))
    share = best_cutoff["left"] * weight / best_cutoff["weights"]
    return weighted_df.withColumn(
        "target", least(share, (max_epochs * size).cast("double"))
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column. Source names are only collected for a user-defined callable."""
    if isinstance(weights, CyclicWeights):
        weight_cycle = [float(weight) for weight in weights.turns] or [0.0]
        return sources.withColumn(
            "weight", lit(weight_cycle)[col("number") % len(weight_cycle)]
        )
    if callable(weights):
        weights = weights(
            [row.source for row in sources.orderBy("number").toLocalIterator()]
        )
    weight_rows = ((source, float(weight)) for source, weight in weights.items())
    weights_df = create_local_dataframe(
        sources.sparkSession, weight_rows, "source string, weight double"
    )
    return null_safe_join(sources, weights_df, ["source"]).withColumn(
        "weight", zeroifnull("weight")
    )


def _with_running_sums(
    df: DataFrame,
    order_by: list[Column],
    sum_exprs: Mapping[str, Column],
    materialize: Materializer,
    name: str,
) -> DataFrame:
    """Add an inclusive running sum of each expression. Each task sums one range partition."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("band", spark_partition_id()), name
    )
    preceding_window = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    partition_window = (
        Window.partitionBy("band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_totals_df = partitioned_df.groupBy("band").agg(
        *(F.sum(value).alias(key) for key, value in sum_exprs.items())
    )
    offsets = struct(
        *(zeroifnull(F.sum(key).over(preceding_window)).alias(key) for key in sum_exprs)
    )
    running_sums = {
        key: col("start")[key] + F.sum(value).over(partition_window)
        for key, value in sum_exprs.items()
    }
    joined_df = partitioned_df.join(
        broadcast(partition_totals_df.select("band", offsets.alias("start"))), "band"
    )
    return joined_df.withColumns(running_sums).drop("band", "start")
