"""Incremental refresh: overwrite only the Gold month partitions that changed in Silver."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tierhouse.functions.dates import year_month
from tierhouse.jobs import gold
from tierhouse.jobs.silver import get_month_change_tokens
from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.star import get_current_facts


def refresh_gold(lake: Lakehouse, source: str, run: Run) -> set[str]:
    """Refresh the published facts and their aggregate from Silver; return the refreshed months.

    Silver stores a change token per month and Gold stores the tokens it has processed, so change
    detection needs no scan or timestamps. Only changed months are read and written. Gold is fully
    rebuilt if it does not exist, or if an interrupted build left its two tables out of sync.
    """
    silver = lake.silver(source)
    change_tokens = get_month_change_tokens(lake, source)
    table_metadata = [
        lake.gold(table).contents().notes
        for table in (gold.FACT_TABLE, gold.MONTHLY_TABLE)
    ]
    if (
        not all(table_metadata)
        or table_metadata[0]["build"] != table_metadata[1]["build"]
    ):
        gold.build_gold(lake, silver.read(), run, seen=change_tokens)
        return set(lake.gold(gold.FACT_TABLE).contents().parts)

    months = {
        month
        for metadata in table_metadata
        for month, _ in change_tokens.items() - metadata["seen"].items()
    }
    if months:
        facts = get_current_facts(silver.read_parts(months))
        gold.publish(
            lake,
            gold.stage_sales(
                lake, facts, run, months, table_metadata[0] | {"seen": change_tokens}
            ),
        )
    return months


def refresh_aggregate(
    lake: Lakehouse, facts: DataFrame, months: Collection[str], run: Run
) -> DataFrame:
    """Recompute ``months`` of an aggregate published without its fact table, and return it."""
    affected_df = facts.where(year_month("sale_date").isin(sorted(months)))
    table = lake.gold(gold.MONTHLY_TABLE)
    return table.publish(
        table.stage(
            gold.build_monthly_aggregate(affected_df, run), run.batch_id, months
        )
    ).rows
