"""Report periods and revenue over date spans relative to them, such as YTD or prior year."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    date_add,
    datediff,
    expr,
    least,
    lit,
    trunc,
)

from tierhouse.functions.dates import month_index
from tierhouse.measures.model import Filters, SalesModel
from tierhouse.operators.running import running_totals
from tierhouse.periods import DateRange, Grain
from tierhouse.session import get_shuffle_partitions
from tierhouse.sources.frames import create_local_dataframe

PERIOD = "_period"

_LABELS = {
    Grain.DAY: ("date",),
    Grain.MONTH: ("year_month",),
    Grain.QUARTER: ("year", "quarter"),
    Grain.YEAR: ("year",),
}


@dataclass(frozen=True)
class Timeline:
    """The selected dates split into zero-indexed periods, or one period if there is no grain."""

    days: DateRange
    grain: Grain | None

    @cached_property
    def periods(self) -> list[DateRange]:
        """The date range of each period."""
        return self.days.split(self.grain) if self.grain else [self.days]

    def period_of(self, date_col: str) -> Column:
        """Return the index of the period containing each selected date in ``date_col``."""
        if self.grain is None:
            return lit(0)
        origin = lit(self.grain.start(self.days.first))
        if self.grain is Grain.DAY:
            return datediff(date_col, origin)
        return ((month_index(date_col) - month_index(origin)) / self.grain.months).cast(
            "int"
        )

    def last_day(self) -> Column:
        """Return the last day of each cell's period."""
        if self.grain is None:
            return lit(self.days.last)
        origin = lit(self.grain.end(self.days.first))
        if self.grain is Grain.DAY:
            return date_add(origin, PERIOD)
        end = F.last_day(add_months(origin, col(PERIOD) * self.grain.months))
        return least(end, lit(self.days.last))

    @property
    def labels(self) -> tuple[str, ...]:
        """The calendar columns that label a period."""
        return _LABELS.get(self.grain, ())


def revenue_over_spans(
    model: SalesModel,
    by: Sequence[str],
    filters: Filters,
    timeline: Timeline,
    span_rules: Mapping[str, Callable[[DateRange], DateRange]],
) -> DataFrame:
    """Compute revenue per group and period over the date span that each named rule returns.

    Facts are scanned once and pre-aggregated by month, or by day if any span covers a partial
    month. After that, a group has at most one row per calendar day, regardless of its fact count.
    Cells with no facts in any of their spans are omitted.
    """
    spans = {
        name: list(map(rule, timeline.periods)) for name, rule in span_rules.items()
    }
    ranges = [
        run
        for period_spans in spans.values()
        for span in period_spans
        for run in span.runs
    ]
    bounds = (
        DateRange(min(s.first for s in ranges), max(s.last for s in ranges))
        & model.calendar
    )
    unit = Grain.MONTH if all(span.is_whole_months for span in ranges) else Grain.DAY

    unit_start = (
        trunc("sale_date", "month") if unit is Grain.MONTH else col("sale_date")
    )
    sums = model.with_attribute("_unit", unit_start).revenue(
        [*by, "_unit"], filters.during(bounds)
    )
    if by:
        # This is the last shuffle before the rows fan out. A fixed partition count stops AQE from
        # coalescing partitions that are small now but grow after the join.
        sums = sums.repartition(get_shuffle_partitions(sums.sparkSession), *by)
    runs = list(
        _iter_period_ranges(
            [unit.start(part.first) for part in bounds.split(unit)], spans
        )
    )
    is_daily = all(
        period.runs[0].first == period.runs[-1].last for period in timeline.periods
    )
    aggregate = _sum_by_running_total if is_daily else _sum_by_replication
    return aggregate(sums, by, list(spans), runs)


class _PeriodRange(NamedTuple):
    """The periods in which the month or day starting on ``unit`` contributes to a measure."""

    measure: str
    unit: date
    periods: range


def _iter_period_ranges(
    units: Sequence[date], spans: Mapping[str, Sequence[DateRange]]
) -> Iterator[_PeriodRange]:
    """Yield the ranges of periods whose spans contain each unit, for each measure.

    If spans are contiguous and their bounds never decrease, a unit's periods are consecutive and
    form a single range. Otherwise, each matching period is yielded separately.
    """
    for measure, period_spans in spans.items():
        starts = [run.first for span in period_spans for run in span.runs]
        ends = [run.last for span in period_spans for run in span.runs]
        if (
            len(starts) == len(period_spans)
            and starts == sorted(starts)
            and ends == sorted(ends)
        ):
            for unit in units:
                if periods := range(
                    bisect_left(ends, unit), bisect_right(starts, unit)
                ):
                    yield _PeriodRange(measure, unit, periods)
            continue
        for period, span in enumerate(period_spans):
            for run in span.runs:
                for unit in units[
                    bisect_left(units, run.first) : bisect_right(units, run.last)
                ]:
                    yield _PeriodRange(measure, unit, range(period, period + 1))


def _sum_by_replication(
    sums: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    runs: Sequence[_PeriodRange],
) -> DataFrame:
    """Replicate each sum to its periods and aggregate. Fan-out is at most 13 at month grain."""
    markers = [
        (run.measure, run.unit, period, 1) for run in runs for period in run.periods
    ]
    totals = [
        f"sum(total_revenue) FILTER (WHERE _in_{name} = 1) AS {name}"
        for name in measures
    ]
    return (
        _join_period_markers(sums, measures, markers)
        .groupBy(*by, PERIOD)
        .agg(*map(expr, totals))
    )


def _sum_by_running_total(
    sums: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    runs: Sequence[_PeriodRange],
) -> DataFrame:
    """Compute running totals, adding each sum at its range's start and subtracting it at the end.

    Each period range needs only two markers, regardless of its length.
    """
    markers = [(run.measure, run.unit, run.periods.start, 1) for run in runs]
    markers += [(run.measure, run.unit, run.periods.stop, -1) for run in runs]
    delta = "CASE _in_{0} WHEN 1 THEN total_revenue WHEN -1 THEN -total_revenue END AS _sum_{0}"
    totals = running_totals(
        _join_period_markers(sums, measures, markers).selectExpr(
            "*", *map(delta.format, measures)
        ),
        by,
        PERIOD,
        steps=max((run.periods.stop for run in runs), default=0),
        amounts=[f"{prefix}_{name}" for name in measures for prefix in ("_in", "_sum")],
        keep=expr(" OR ".join(f"_in_{name} > 0" for name in measures)),
    )
    measure_cols = [
        expr(f"if(_in_{name} > 0, _sum_{name}, NULL) AS {name}") for name in measures
    ]
    return totals.select(*by, PERIOD, *measure_cols)


def _join_period_markers(
    sums: DataFrame,
    measures: Sequence[str],
    markers: Iterable[tuple[str, date, int, int]],
) -> DataFrame:
    """Join ``(measure, unit, period, sign)`` markers as an ``_in_<measure>`` column per measure."""
    signs: dict[tuple[date, int], dict] = defaultdict(
        lambda: dict.fromkeys(measures, 0)
    )
    for measure, unit, period, sign in markers:
        signs[unit, period][measure] = sign
    rows = [(*key, *measure_signs.values()) for key, measure_signs in signs.items()]
    schema = ", ".join(
        ["_unit date", f"{PERIOD} int", *(f"_in_{name} int" for name in measures)]
    )
    # Safe to broadcast: this table has at most a few rows per calendar day and measure.
    return sums.join(
        broadcast(create_local_dataframe(sums.sparkSession, rows, schema)), "_unit"
    )
