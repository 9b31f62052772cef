"""Data quality checks. Failures are counted in Spark; failing rows are never collected."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from chartloom.operators.projection import union_all

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class NotNull:
    """Not-null check that counts one failure per row with a null value."""

    name: ClassVar[str] = "not_null"
    column: str

    def total(self) -> Column:
        return count_if(isnull(self.column))


@dataclass(frozen=True)
class Unique:
    """Uniqueness check that counts one failure per distinct duplicated value."""

    name: ClassVar[str] = "unique"
    column: str

    def failures(
        self, value_counts_df: DataFrame, read_table: TableReader
    ) -> DataFrame:
        return value_counts_df.filter("count > 1").groupBy().count()


@dataclass(frozen=True)
class AcceptedValues:
    """Accepted-values check that counts one failure per distinct value not in `values`."""

    name: ClassVar[str] = "accepted_values"
    column: str
    values: tuple[int | str, ...]

    def total(self) -> Column:
        value = col(self.column)
        return count_distinct(when(~value.isin(*self.values), value))


@dataclass(frozen=True)
class Relationship:
    """Referential integrity check that counts one failure per row with no matching parent key."""

    name: ClassVar[str] = "relationships"
    column: str
    parent_table: str
    parent_column: str

    def failures(
        self, value_counts_df: DataFrame, read_table: TableReader
    ) -> DataFrame:
        parent_keys_df = read_table(self.parent_table).select(
            col(self.parent_column).alias("value")
        )
        orphans_df = value_counts_df.join(
            parent_keys_df.distinct(), "value", "left_anti"
        )
        return orphans_df.agg(zeroifnull(F.sum("count")))


Check = NotNull | Unique | AcceptedValues | Relationship


def count_failures(
    df: DataFrame, checks: Sequence[Check], read_table: TableReader
) -> DataFrame:
    """Return one row per check with `column_name`, `check_name` and `failures`.

    Value checks share a single scan. Key checks read only their own column and ignore nulls.
    """
    value_checks = [
        check for check in checks if isinstance(check, NotNull | AcceptedValues)
    ]
    result_dfs = [
        check.failures(_value_counts(df, check.column), read_table)
        .toDF("failures")
        .withColumns({"column_name": lit(check.column), "check_name": lit(check.name)})
        for check in checks
        if check not in value_checks
    ]
    if value_checks:
        totals = [
            struct(lit(c.column), lit(c.name), c.total().alias("n"))
            for c in value_checks
        ]
        totals_df = df.agg(array(*totals).alias("totals")).select(inline("totals"))
        result_dfs.append(totals_df.toDF("column_name", "check_name", "failures"))
    return union_all(result_dfs).select("column_name", "check_name", "failures")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.select(col(column).alias("value")).dropna().groupBy("value").count()
