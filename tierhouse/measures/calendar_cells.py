"""Report periods defined by calendar attributes, such as week or fiscal year."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, date_add, datediff, from_json, get, lit

from tierhouse.measures.model import Filters
from tierhouse.measures.timeline import PERIOD, Timeline
from tierhouse.periods import DateRange, DaySet, Grain
from tierhouse.star import build_date_dimension


@dataclass(frozen=True)
class CalendarCells(Timeline):
    """A timeline that groups selected days by attribute values. Periods may be non-contiguous."""

    members: tuple[tuple[date, ...], ...]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        calendar: DateRange,
        attributes: Sequence[str],
        filters: Filters,
        grain: Grain | None,
    ) -> Self:
        """Group the filtered days into periods. The calendar range bounds the rows collected."""
        dates_df = build_date_dimension(spark, calendar).withColumn(
            "sale_date", col("date")
        )
        groups = defaultdict(list)
        for day, *values in sorted(
            filters.apply(dates_df).select("date", *attributes).collect()
        ):
            groups[grain and grain.start(day), *values].append(day)
        if not groups:
            raise ValueError("The slicers select no day of the calendar")
        members = sorted(map(tuple, groups.values()), key=lambda days: days[-1])
        return cls(DateRange(min(members)[0], members[-1][-1]), grain, tuple(members))

    @cached_property
    def periods(self) -> list[DaySet]:
        """The set of days in each period, ordered by period end date."""
        return list(map(DaySet.of, self.members))

    def period_of(self, date_col: str) -> Column:
        """Return the index of the period containing each selected date in ``date_col``."""
        indices = [None] * self.days.days
        for index, days in enumerate(self.members):
            for day in days:
                indices[(day - self.days.first).days] = index
        return get(
            _int_array_literal(indices), datediff(date_col, lit(self.days.first))
        )

    def last_day(self) -> Column:
        """Return the last day of each cell's period."""
        end_offsets = _int_array_literal(
            [(days[-1] - self.days.first).days for days in self.members]
        )
        return date_add(lit(self.days.first), end_offsets[col(PERIOD)])


def _int_array_literal(values: Sequence[int | None]) -> Column:
    return from_json(lit(json.dumps(values)), "array<int>")
