"""The semantic model: the fact table, its dimensions, and filters on both."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, year

from tierhouse.functions.dates import parse_date, year_month
from tierhouse.functions.predicates import all_of
from tierhouse.measures.formulas import LINE_AMOUNT
from tierhouse.measures.security import (
    get_granted_regions,
    get_regions_matching_user,
    filter_visible_regions,
)
from tierhouse.operators.joins import fits_broadcast, lookup
from tierhouse.periods import DateRange
from tierhouse.sources.frames import materialize
from tierhouse.star import CALENDAR_RANGE, CALENDAR_COLUMNS, build_date_dimension

DATE_ATTRIBUTES = frozenset({"sale_date", *CALENDAR_COLUMNS})
# Date attributes that are constant within a month.
MONTH_ATTRIBUTES = frozenset(
    {
        "year",
        "quarter",
        "month_num",
        "month_name",
        "month_short",
        "year_month",
        "fiscal_year",
    }
)

# Attributes derived directly from sale_date, so facts outside the calendar range have them too.
_SALE_DATE_DERIVATIONS = {"year": year, "year_month": year_month}


@dataclass(frozen=True)
class Filters:
    """Slicers: allowed ``values`` per attribute (None matches null) and a ``dates`` range.

    ``&`` intersects two sets of filters, which is how report, page and visual filters combine.
    """

    values: Mapping[str, Collection] = field(default_factory=dict)
    dates: DateRange | None = None

    def __and__(self, other: Self) -> Self:
        values = dict(self.values)
        for name, allowed in other.values.items():
            values[name] = [
                value for value in values.get(name, allowed) if value in allowed
            ]
        return Filters(values, self.dates & other.dates if self.dates else other.dates)

    def during(self, dates: DateRange | None) -> Self:
        """Return a copy with the date slicer replaced, or removed if ``dates`` is None."""
        return replace(self, dates=dates)

    def on(self, attributes: Collection[str]) -> Self:
        """Return a copy with only the date slicer and the filters on the given attributes."""
        values = {
            name: allowed for name, allowed in self.values.items() if name in attributes
        }
        return replace(self, values=values)

    def undated(self) -> Self:
        """Return a copy without the date slicer or any filters on calendar attributes."""
        return self.on(self.values.keys() - DATE_ATTRIBUTES).during(None)

    def condition(self) -> Column:
        """Return a predicate that is true for rows matching all filters."""
        predicates = [
            _null_safe_isin(name, allowed) for name, allowed in self.values.items()
        ]
        if self.dates:
            predicates.append(
                col("sale_date").between(self.dates.first, self.dates.last)
            )
        return all_of(predicates)

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the date slicer and any attribute filters whose columns exist in ``df``."""
        applicable = self.on(df.columns) if self.values else self
        return (
            df.where(applicable.condition())
            if applicable.values or applicable.dates
            else df
        )


NO_FILTERS = Filters()


@dataclass(frozen=True)
class SalesModel:
    """The fact table and the optional supporting tables used by reports.

    An attribute is a column of the fact table, a dimension or the calendar. A dimension is joined
    only when one of its attributes is used; unmatched facts get nulls. ``amount`` is the SQL
    expression for a fact row's revenue.
    """

    facts: DataFrame
    customers: DataFrame | None = None
    products: DataFrame | None = None
    regions: DataFrame | None = None
    targets: DataFrame | None = None
    access_map: DataFrame | None = None
    calendar: DateRange = CALENDAR_RANGE
    daily_sums: DataFrame | None = None
    amount: str = LINE_AMOUNT

    def with_daily_sums(self) -> Self:
        """Return a copy with revenue by day and region materialized in scratch storage.

        A single fact scan then serves every total, comparison and share by region and date.
        """
        sums = self.facts.groupBy("sale_date", "region").agg(
            expr(f"sum({self.amount}) AS _sum")
        )
        return replace(self, daily_sums=materialize(sums, "daily-sums"))

    def for_revenue(self, attributes: Iterable[str]) -> Self:
        """Return a model backed by the daily sums if they cover the attributes, else ``self``."""
        if self.daily_sums is None or not self._coarse_attributes().issuperset(
            attributes
        ):
            return self
        return replace(self, facts=self.daily_sums, daily_sums=None, amount="_sum")

    def seen_by(self, user: str) -> Self:
        """Apply row-level security, returning a copy restricted to the user's regions.

        Regions come from the access map or, if there is none, are matched on the user's name.
        The restriction applies to every measure, including those that ignore filters.
        """
        if self.regions is None:
            raise ValueError("Row security needs the region dimension")
        if self.access_map is None:
            visible = get_regions_matching_user(self.regions, user)
        else:
            visible = get_granted_regions(self.regions, self.access_map, user)
        tables = {
            "facts": self.facts,
            "targets": self.targets,
            "daily_sums": self.daily_sums,
        }
        available = {name: df for name, df in tables.items() if df is not None}
        return replace(
            self,
            **{
                name: filter_visible_regions(df, visible)
                for name, df in available.items()
            },
        )

    def rows(
        self, attributes: Sequence[str], filters: Filters = NO_FILTERS
    ) -> DataFrame:
        """Return one row per fact matching the filters, enriched with the given attributes."""
        facts, dimensions = self._resolve([*attributes, *filters.values])
        df = facts = filters.apply(facts)
        for key, dimension in dimensions.items():
            dim_filters = filters.on(dimension.columns).during(None)
            df = dim_filters.apply(lookup(df, dimension, [key], sample_from=facts))
        return df

    def revenue(self, by: Sequence[str], filters: Filters = NO_FILTERS) -> DataFrame:
        """Aggregate ``total_revenue`` by the given attributes.

        Revenue is additive, so facts are pre-aggregated by join key before joining a dimension
        that is too large to broadcast. This reduces shuffle size and mitigates key skew.
        """
        required = [*by, *filters.values]
        _, dimensions = self._resolve(required)
        large_dims = {
            key: dim for key, dim in dimensions.items() if not fits_broadcast(dim)
        }
        post_agg = {
            name for dimension in large_dims.values() for name in dimension.columns[1:]
        }
        pre_agg = [name for name in required if name not in post_agg]

        df = self.rows(pre_agg, filters.on(pre_agg)).withColumn(
            "total_revenue", expr(self.amount)
        )
        total = expr("sum(total_revenue) AS total_revenue")
        if large_dims:
            df = df.groupBy(*dict.fromkeys([*large_dims, *pre_agg])).agg(total)
            for key, dimension in large_dims.items():
                df = df.join(dimension, key, "left")
            df = filters.on(post_agg).during(None).apply(df)
        return df.groupBy(*by).agg(total)

    def with_attribute(self, name: str, value: Column) -> Self:
        """Return a copy with a derived column added to the fact table."""
        return replace(self, facts=self.facts.withColumn(name, value))

    def of_targets(self, by_day: bool = False) -> tuple[Self, set[str]]:
        """Return a model of the targets, dated at month start, and the attributes it supports.

        With ``by_day``, monthly targets are prorated by day, rounded to cents preserving the total.
        """
        if self.targets is None:
            raise ValueError("Target measures need the targets table")
        valid_targets = self.targets.dropna(subset=["year_month", "region"])
        targets = valid_targets.withColumn(
            "sale_date", parse_date(expr("year_month || '-01'"))
        )
        if by_day:
            targets = _prorate_targets_daily(targets)
        model = SalesModel(targets, regions=self.regions, calendar=self.calendar)
        return model, self._coarse_attributes()

    def _coarse_attributes(self) -> set[str]:
        """Return the attributes available at region and day grain."""
        return {
            *(["region"] if self.regions is None else self.regions.columns),
            *DATE_ATTRIBUTES,
        }

    def _resolve(
        self, attributes: Iterable[str]
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return the facts with derived attributes, and the needed dimensions by join key."""
        missing = [
            name for name in dict.fromkeys(attributes) if name not in self.facts.columns
        ]
        derived = {
            name: fn("sale_date")
            for name, fn in _SALE_DATE_DERIVATIONS.items()
            if name in missing
        }
        missing = [name for name in missing if name not in derived]

        tables = {
            "product_id": self.products,
            "region": self.regions,
            "sale_date": None,
        }
        if DATE_ATTRIBUTES.intersection(missing):
            dates_df = build_date_dimension(self.facts.sparkSession, self.calendar)
            tables["sale_date"] = dates_df.selectExpr("date AS sale_date", "*")
        tables["customer_id"] = self.customers

        dimensions = {}
        for key, table in tables.items():
            dim_cols = (
                []
                if table is None
                else [name for name in missing if name in table.columns]
            )
            if dim_cols:
                dimensions[key] = table.select(key, *dim_cols)
                missing = [name for name in missing if name not in dim_cols]
        if missing:
            raise ValueError(f"The model has no attribute named {', '.join(missing)}")
        return self.facts.withColumns(derived), dimensions


def _prorate_targets_daily(targets: DataFrame) -> DataFrame:
    monthly = targets.groupBy("region", "sale_date").agg(
        expr("sum(target_revenue) AS whole")
    )
    with_day_count = monthly.withColumn("days", expr("day(last_day(sale_date))"))
    return with_day_count.selectExpr(
        "*", "explode(sequence(1, days)) AS day"
    ).selectExpr(
        "region",
        "date_add(sale_date, day - 1) AS sale_date",
        "round(whole * day / days, 2) - round(whole * (day - 1) / days, 2) AS target_revenue",
    )


def _null_safe_isin(name: str, allowed: Collection) -> Column:
    is_allowed = col(name).isin([value for value in allowed if value is not None])
    return is_allowed | isnull(name) if None in allowed else is_allowed
