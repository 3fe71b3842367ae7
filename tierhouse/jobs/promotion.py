"""Quality gate: only rows that pass the quality checks are promoted to the Gold fact table."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit

from tierhouse.functions.predicates import concat_matching_names
from tierhouse.jobs.gold import FACT_TABLE, fact_rows, publish, stage_sales
from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.operators.joins import sparse_lookup, union_all
from tierhouse.operators.quality import RowCheck, aggregate_orphan_keys, run_checks
from tierhouse.operators.scd2 import FROM, current_rows
from tierhouse.sales import build_sales_checks
from tierhouse.session import run_concurrently
from tierhouse.sources.frames import materialize
from tierhouse.star import FACT_COLUMNS

HELD_TABLE = "fact_sales_held"

_DUPLICATE = "Duplicate sale_id"
_ORPHAN = "Orphan customer_id"


class QualityGateError(Exception):
    """Raised when a staged fact table fails a quality check and is not published."""


@dataclass(frozen=True)
class PromotionResult:
    """The published facts, and the quarantined facts with their ``failed_checks``."""

    published: DataFrame
    held: DataFrame

    def by_month(self) -> DataFrame:
        """Summarize published and quarantined rows and revenue by month, with failure counts."""
        combined_df = union_all([self.published, self.held])
        flagged_df = combined_df.withColumn("held", isnotnull("failed_checks"))
        return flagged_df.groupBy("year_month").agg(
            expr("count_if(NOT held) AS published_rows"),
            expr("count_if(held) AS held_rows"),
            expr(
                f"count_if(contains(failed_checks, '{_DUPLICATE}')) AS duplicate_rows"
            ),
            expr(f"count_if(contains(failed_checks, '{_ORPHAN}')) AS orphan_rows"),
            expr("sum(if(held, 0, revenue)) AS published_revenue"),
            expr("sum(if(held, revenue, 0)) AS held_revenue"),
        )


def promote(
    lake: Lakehouse, history: DataFrame, customers: DataFrame, run: Run
) -> PromotionResult:
    """Quarantine current rows that fail a check, and publish the rest with their aggregate.

    Rows are validated once and materialized, because publishing reads them several times.
    """
    flagged_df = materialize(
        with_failed_checks(history, customers, run.today), "checked-facts"
    )
    valid_df = flagged_df.where("failed_checks = ''").select(*FACT_COLUMNS)
    rejected_df = fact_rows(flagged_df.where("failed_checks <> ''"), run)
    writes = [
        lambda: publish_checked(lake, valid_df, customers, run),
        lambda: lake.snapshot_table("quarantine", HELD_TABLE)
        .replace(rejected_df, run.batch_id)
        .rows,
    ]
    return PromotionResult(*run_concurrently(lake.spark, writes))


def publish_checked(
    lake: Lakehouse, facts: DataFrame, customers: DataFrame, run: Run
) -> DataFrame:
    """Stage facts and their aggregate, and publish both only if the staged facts pass validation."""
    staged = stage_sales(lake, facts, run)
    staged_facts_df = staged[FACT_TABLE].rows
    report_df = run_checks(staged_facts_df, build_sales_checks(customers, run.today))
    failed_checks = [
        row.check_name for row in report_df.where("failed_rows > 0").collect()
    ]
    if failed_checks:
        raise QualityGateError(
            f"{FACT_TABLE} was not replaced: {', '.join(failed_checks)}"
        )
    publish(lake, staged)
    return staged_facts_df


def with_failed_checks(
    history: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Return the current rows with a ``failed_checks`` column listing the checks each one fails.

    If a sale has several current rows, those that took effect before the latest are duplicates.
    Duplicate sale ids and orphan customer ids are first computed from the key columns and
    materialized. When these sets are small, full rows are flagged without a shuffle, regardless of
    the customer dimension's size. Otherwise, only potentially matching rows are shuffled.
    """
    facts = current_rows(history).select(*FACT_COLUMNS, FROM)
    duplicate_keys_df = (
        facts.groupBy("sale_id")
        .agg(F.min(FROM).alias("_earliest"), F.max(FROM).alias("_latest"))
        .where("_earliest < _latest")
        .drop("_earliest")
    )
    orphan_keys_df = aggregate_orphan_keys(
        facts, customers, "customer_id", [lit(True).alias("_unknown")]
    )
    duplicate_keys_df, orphan_keys_df = run_concurrently(
        facts.sparkSession,
        [
            partial(materialize, keys_df, "faults")
            for keys_df in (duplicate_keys_df, orphan_keys_df)
        ],
    )
    with_latest_df = sparse_lookup(facts, duplicate_keys_df, ["sale_id"])
    joined_df = sparse_lookup(
        with_latest_df, orphan_keys_df, ["customer_id"], sample_from=facts
    )

    checks = build_sales_checks(customers, today)
    failure_conditions = {
        check.name: check.fails for check in checks if isinstance(check, RowCheck)
    }
    failure_conditions[_DUPLICATE] = expr(f"{FROM} < _latest")
    failure_conditions[_ORPHAN] = expr("customer_id IS NULL OR _unknown")
    return joined_df.select(
        *facts.columns, concat_matching_names(failure_conditions).alias("failed_checks")
    )
