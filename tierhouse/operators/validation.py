"""Row-level validation that separates valid and rejected rows and reports rejection reasons."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, when

from tierhouse.functions.predicates import any_of, concat_matching_names


@dataclass(frozen=True)
class ValidationRules:
    """Failure conditions keyed by rule name. A row is valid when it matches none of them."""

    faults: dict[str, Column]

    def is_valid(self) -> Column:
        """Return whether a row passes every rule. The result is never null."""
        return ~any_of(self.faults.values())

    def reasons(self) -> Column:
        """Return the comma-separated names of failed rules, or an empty string for a valid row."""
        return concat_matching_names(self.faults)

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule.

        Spark would push a plain filter below the casts it depends on, parsing every value twice.
        Exploding an array that is populated only for valid rows filters the same way without
        predicate pushdown.
        """
        valid_marker = explode(when(self.is_valid(), expr("array(true)")))
        return df.withColumn("_valid", valid_marker).drop("_valid")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail at least one rule."""
        return df.where(any_of(self.faults.values()))
