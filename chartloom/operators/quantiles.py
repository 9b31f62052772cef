"""Exact quantiles from histograms, which stay small because day counts and measurements repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr


def day_quantiles(
    df: DataFrame, key_col: str, percentiles: Sequence[int], count: str
) -> DataFrame:
    """Compute the row count and the min, max and percentiles of `days` for each key.

    `count` names the row count column. Percentiles use the nearest-rank method: the p-th is the
    smallest value with at least p percent of the rows at or below it.
    """
    quantile_exprs = [
        expr(
            f"min(days) FILTER (WHERE 100 * so_far >= {percent} * total) AS p{percent}_days"
        )
        for percent in percentiles
    ]
    return (
        _cumulative_histogram(df, [key_col], "days")
        .groupBy(key_col)
        .agg(
            F.sum("count").alias(count),
            F.min("days").alias("min_days"),
            *quantile_exprs,
            F.max("days").alias("max_days"),
        )
    )


def medians(
    df: DataFrame, key_cols: Sequence[str], value_col: str, **predicates: Column
) -> DataFrame:
    """Compute the `median`, row `count` and match count of each named predicate for each key.

    The median of an even number of values is the mean of the middle two.
    """
    match_counts = [
        count_if(predicate).alias(name) for name, predicate in predicates.items()
    ]
    lower = f"min({value_col}) FILTER (WHERE 2 * so_far >= total)"
    upper = f"min({value_col}) FILTER (WHERE 2 * so_far > total)"
    return (
        _cumulative_histogram(df, key_cols, value_col, *match_counts)
        .groupBy(*key_cols)
        .agg(
            expr(f"({lower} + {upper}) / 2 AS median"),
            *[F.sum(name).alias(name) for name in ("count", *predicates)],
        )
    )


def _cumulative_histogram(
    df: DataFrame, key_cols: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    window = Window.partitionBy(*key_cols)
    return (
        df.groupBy(*key_cols, value_col)
        .agg(F.count("*").alias("count"), *aggs)
        .withColumn("so_far", F.sum("count").over(window.orderBy(value_col)))
        .withColumn("total", F.sum("count").over(window))
    )
