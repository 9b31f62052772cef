"""DataFrame projection and union helpers."""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def select_once(rows: DataFrame, *kept: str, **derived: Column) -> DataFrame:
    """Select the `kept` columns and evaluate each expensive `derived` expression once per row.

    Catalyst inlines an expression into every filter and join condition that uses it, which parses
    the same text several times. Wrapping the expressions in a generator prevents this, while
    predicates on the `kept` columns are still pushed down to the scan.
    """
    if not derived:
        return rows.select(*kept)
    derived_struct = struct(*[expr.alias(name) for name, expr in derived.items()])
    return rows.select(*kept, inline(array(derived_struct)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )
