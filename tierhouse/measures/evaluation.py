"""Evaluate the measures requested by a report visual as a single DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr, lit, zeroifnull

from tierhouse.measures.calendar_cells import CalendarCells
from tierhouse.measures.formulas import (
    BASE,
    MEASURES,
    RANK_MEASURES,
    SPAN_MEASURES,
    TARGET_MEASURE,
    base_measure,
    get_required_inputs,
    read_measure,
)
from tierhouse.measures.model import (
    DATE_ATTRIBUTES,
    MONTH_ATTRIBUTES,
    NO_FILTERS,
    Filters,
    SalesModel,
)
from tierhouse.measures.timeline import PERIOD, Timeline, revenue_over_spans
from tierhouse.operators.joins import (
    fits_broadcast,
    null_safe_join,
    full_join_aggregates,
    union_all,
)
from tierhouse.operators.ranking import with_rank
from tierhouse.periods import Grain
from tierhouse.star import CALENDAR_COLUMNS


@dataclass(frozen=True)
class Request:
    """A visual's query: ``measures`` grouped by the ``by`` attributes and a time ``grain``.

    A cell (result row) is returned when any of its measures has data. With ``show_empty``, every
    selected period is returned for each group that has facts on any date. Setting a grain or a
    date slicer excludes facts outside the calendar range. ``user`` enables row-level security,
    which no measure can bypass.

    Calendar attributes can also be used to group and filter. Time intelligence measures are then
    relative to the days remaining in each cell, and targets are prorated for partial months.
    """

    measures: Sequence[str]
    by: Sequence[str] = ()
    grain: Grain | None = None
    filters: Filters = NO_FILTERS
    user: str | None = None
    show_empty: bool = False

    def __post_init__(self) -> None:
        unknown = [name for name in self.measures if name not in MEASURES]
        if unknown or not self.measures:
            raise ValueError(
                f"Choose measures from {', '.join(MEASURES)}; got {self.measures}"
            )
        for name in RANK_MEASURES.keys() & set(self.measures):
            if RANK_MEASURES[name] not in self.by:
                raise ValueError(
                    f"{name} needs {RANK_MEASURES[name]} among the grouping attributes"
                )


def evaluate(model: SalesModel, request: Request) -> DataFrame:
    """Return one row per cell, with the ``by`` attributes, period labels and measures."""
    if request.user is not None:
        model = model.seen_by(request.user)
    return _MeasureEvaluator(model, request).result()


def evaluate_by_attributes(
    model: SalesModel, request: Request, attributes: Sequence[str]
) -> DataFrame:
    """Evaluate the request once per additional grouping attribute and union the results.

    The ``attribute`` column holds the attribute's name, and ``member`` holds its value.
    """

    def evaluate_by(attribute: str) -> DataFrame:
        cells = evaluate(model, replace(request, by=[attribute, *request.by]))
        member = col(attribute).cast("string").alias("member")
        return cells.select(
            lit(attribute).alias("attribute"), member, *cells.columns[1:]
        )

    return union_all(map(evaluate_by, attributes))


class _MeasureEvaluator:
    """Aggregates facts into cells, running only the steps that the requested measures need."""

    def __init__(self, model: SalesModel, request: Request):
        self.request = request
        self.needed = get_required_inputs(request.measures)
        self.dated = DATE_ATTRIBUTES.intersection(
            [*request.by, *request.filters.values]
        )
        needs_days = request.show_empty or self.needed & {*SPAN_MEASURES, "_last_day"}
        if self.dated and needs_days:
            # Calendar attributes define the period and are later derived from its last day.
            self.by = [name for name in request.by if name not in self.dated]
            date_attrs = [name for name in request.by if name in self.dated]
            self.timeline = CalendarCells.of(
                model.facts.sparkSession,
                model.calendar,
                date_attrs,
                request.filters,
                request.grain,
            )
        else:
            self.by = list(request.by)
            self.timeline = Timeline(
                model.calendar & request.filters.dates, request.grain
            )
        if not self.timeline.days.days:
            raise ValueError("The date slicer selects no day of the calendar")
        self.keys = [*self.by, PERIOD]
        self.period = self.timeline.period_of("sale_date")
        self.model = model
        self.additive = model.for_revenue([*request.by, *request.filters.values])
        uses_calendar = (
            request.grain or request.filters.dates or (self.dated and needs_days)
        )
        self.selection = request.filters.during(
            self.timeline.days if uses_calendar else None
        )

    def result(self) -> DataFrame:
        cells = self._with_ranks(self._with_denominators(self._cells()))
        cells = cells.withColumns(
            dict.fromkeys(("day", "_last_day"), self.timeline.last_day())
        )
        group_cols = [
            (
                name
                if name in self.by
                else expr(CALENDAR_COLUMNS.get(name, "day")).alias(name)
            )
            for name in self.request.by
        ]
        label_cols = [
            expr(CALENDAR_COLUMNS[name]).alias(name)
            for name in self.timeline.labels
            if name not in self.request.by
        ]
        return cells.select(
            *group_cols, *label_cols, *map(read_measure, self.request.measures)
        )

    def _cells(self) -> DataFrame:
        """Return one row per cell with every aggregate that the measures need."""
        aggregates = self._fact_aggregates()
        targets = None
        if TARGET_MEASURE in self.needed:
            targets = self._targets()
            if len(targets.columns) > len(self.keys):
                aggregates, targets = [*aggregates, targets], None
        if self.request.show_empty:
            cells = full_join_aggregates([self._grid(), *aggregates], self.keys).where(
                "_listed"
            )
        else:
            cells = full_join_aggregates(aggregates, self.keys)
        # A target at a coarser grain than the cells is repeated in each matching cell.
        return (
            cells
            if targets is None
            else null_safe_join(cells, targets, targets.columns[:-1])
        )

    def _fact_aggregates(self) -> list[DataFrame]:
        base_measures = [name for name in BASE if name in self.needed]
        spans = {
            name: rule for name, rule in SPAN_MEASURES.items() if name in self.needed
        }
        if spans and base_measures == ["total_revenue"] and self.selection.dates:
            # Treat the cell's own period as another span to avoid a second fact table scan.
            base_measures = []
            spans = {"total_revenue": lambda days: days, **spans}

        aggs = []
        if base_measures == ["total_revenue"] or not (base_measures or spans):
            period_model = self.additive.with_attribute(PERIOD, self.period)
            aggs.append(period_model.revenue(self.keys, self.selection))
        elif base_measures:
            facts = self.model.with_attribute(PERIOD, self.period).rows(
                self.keys, self.selection
            )
            aggs.append(
                facts.groupBy(*self.keys).agg(*map(base_measure, base_measures))
            )
        if spans:
            filters = self.selection.undated()
            aggs.append(
                revenue_over_spans(
                    self.additive, self.by, filters, self.timeline, spans
                )
            )
        return aggs

    def _targets(self) -> DataFrame:
        """Aggregate targets using only the keys and filters that apply to them: region and date."""
        ranges = (run for period in self.timeline.periods for run in period.runs)
        whole_months = self.dated <= MONTH_ATTRIBUTES and all(
            run.is_whole_months for run in ranges
        )
        target_model, attrs = self.model.of_targets(by_day=not whole_months)
        keys = [key for key in self.keys if key in attrs or key == PERIOD]
        df = target_model.with_attribute(PERIOD, self.period).rows(
            keys, self.selection.on(attrs)
        )
        return df.groupBy(*keys).agg(
            F.sum(TARGET_MEASURE).cast("decimal(38,2)").alias(TARGET_MEASURE)
        )

    def _grid(self) -> DataFrame:
        """Return the cross product of all periods and all groups that have facts on any date."""
        by = self.by
        if by:
            groups = (
                self.additive.rows(by, self.selection.undated()).select(*by).distinct()
            )
        else:
            groups = self.model.facts.sparkSession.range(0, 1, numPartitions=1)
        period_expr = (
            f"explode(sequence(0, {len(self.timeline.periods) - 1})) AS {PERIOD}"
        )
        return groups.select(*by, expr(period_expr), expr("true AS _listed"))

    def _with_denominators(self, cells: DataFrame) -> DataFrame:
        """Add share denominators. Each ignores some filters but respects row-level security."""
        revenue = self.additive.revenue
        if "_all_revenue" in self.needed:
            # Aggregate by region first so the scan is shared with the regional totals.
            grand_total = revenue(["region"]).agg(F.sum("total_revenue"))
            cells = cells.withColumn("_all_revenue", grand_total.scalar())
        if "_selected_revenue" in self.needed:
            cells = cells.withColumn(
                "_selected_revenue", revenue([], self.selection).scalar()
            )
        if "_region_revenue" in self.needed:
            region_filters = self.selection.on(["region"]).during(None)
            if "region" in self.request.by:
                totals = revenue(["region"], region_filters).toDF(
                    "region", "_region_revenue"
                )
                cells = null_safe_join(cells, totals, ["region"])
            else:
                cells = cells.withColumn(
                    "_region_revenue", revenue([], region_filters).scalar()
                )
        return cells

    def _with_ranks(self, cells: DataFrame) -> DataFrame:
        dimensions = {
            "customer_name": self.model.customers,
            "product_name": self.model.products,
        }
        for name in sorted(RANK_MEASURES.keys() & self.needed):
            partition_keys = [key for key in self.keys if key != RANK_MEASURES[name]]
            cells = cells.withColumn("_score", zeroifnull("total_revenue"))
            is_partitioned = len(partition_keys) > 1 or self.request.grain
            if is_partitioned and fits_broadcast(dimensions[RANK_MEASURES[name]]):
                # Many small window partitions, each bounded by the dimension size checked above.
                rank_window = Window.partitionBy(*partition_keys).orderBy(
                    desc("_score")
                )
                cells = cells.withColumn(
                    name, dense_rank().over(rank_window).cast("bigint")
                )
            else:
                cells = with_rank(cells, partition_keys, "_score", name)
        return cells
