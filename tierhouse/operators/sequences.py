"""Skew-aware lag and lead over ordered groups of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tierhouse.operators.skew import ordered_slice_id

_SLICE = "_slice"


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, which must have no ties.

    A standard window sorts each group in a single task. This one splits a skewed group into
    slices that are sorted independently, and carries one value per slice across each boundary.
    """

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Create a window, detecting skew by counting and sampling the key and order columns."""
        slice_id = ordered_slice_id(df, keys, order_by)
        if slice_id is not None:
            df = df.withColumn(_SLICE, slice_id)
        return cls(df, tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including any columns added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column | str) -> Self:
        """Filter rows. Subsequent lag and lead operations see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, output_col: str, value: Column) -> Self:
        """Add the previous non-null ``value``. Wrap it in a struct to avoid skipping nulls."""
        return self._with_neighbour(output_col, value, "lag")

    def with_next(self, output_col: str, value: Column) -> Self:
        """Add the next non-null ``value``. Wrap it in a struct to avoid skipping nulls."""
        return self._with_neighbour(output_col, value, "lead")

    def _with_neighbour(self, output_col: str, value: Column, direction: str) -> Self:
        if _SLICE not in self._rows.columns:
            nearest = _nearest(direction, value, self.keys, self.order)
            return replace(self, _rows=self._rows.withColumn(output_col, nearest))

        nearest_in_slice = _nearest(direction, value, [*self.keys, _SLICE], self.order)
        df = (
            self._rows.withColumns(
                {output_col: nearest_in_slice, "_part": struct(*self.keys, _SLICE)}
            )
            .join(broadcast(self._handed_over(value, direction)), "_part", "left")
            .withColumn(output_col, coalesce(output_col, "_handed"))
            .drop("_part", "_handed")
        )
        return replace(self, _rows=df)

    def _handed_over(self, value: Column, direction: str) -> DataFrame:
        """Return the nearest value outside each slice. The slicing sample bounds the row count."""
        boundary_agg = min_by if direction == "lead" else max_by
        sort_key = when(value.isNotNull(), struct(*self.order))
        boundaries_df = (
            self._rows.where(isnotnull(_SLICE))
            .groupBy(*self.keys, _SLICE)
            .agg(boundary_agg(value, sort_key).alias("_edge"))
        )
        return boundaries_df.select(
            struct(*self.keys, _SLICE).alias("_part"),
            _nearest(direction, col("_edge"), self.keys, [_SLICE]).alias("_handed"),
        )


def _nearest(
    direction: str, value: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    offset = lit(1)
    default = lit(None)
    ignore_nulls = lit(True)
    offset_expr = call_function(direction, value, offset, default, ignore_nulls)
    return offset_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
