"""Disease surveillance: detect months in which a condition exceeds its seasonal baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    month,
    trunc,
    try_divide,
    year,
    zeroifnull,
)

from chartloom.operators.records import condition_rows
from chartloom.sources.scratch import materialize

# Additive smoothing, so that a code with no baseline cases still has a nonzero expected count.
_PRIOR_CASES = 0.5


def detect_excess_case_months(
    raw_conditions: DataFrame,
    as_of: date,
    baseline_years: int,
    min_cases: int,
    min_z: float,
) -> DataFrame:
    """Return the codes and months whose distinct patient count has a z-score of at least `min_z`.

    The `expected` count assumes that a code keeps its share of all cases from the same calendar
    month of the baseline years, so neither a winter peak nor a new provider triggers a signal. The
    standard error includes the sampling variance of both the month and its baseline.
    """
    monthly_cases = materialize(
        condition_rows(raw_conditions, "person_id", "code", "start_date")
        .dropna()
        .filter(col("start_date") <= lit(as_of))
        .groupBy("code", trunc("start_date", "month").alias("month_start"))
        .agg(count_distinct("person_id").alias("cases"))
    )

    def sum_over_baseline(measure: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols, month("month_start")).orderBy(
            year("month_start")
        )
        return zeroifnull(F.sum(measure).over(window.rangeBetween(-baseline_years, -1)))

    growth = (
        monthly_cases.groupBy("month_start")
        .agg(F.sum("cases").alias("total"))
        .select(
            "month_start",
            try_divide("total", sum_over_baseline("total")).alias("growth"),
        )
    )
    return (
        monthly_cases.withColumn(
            "baseline", sum_over_baseline("cases", "code") + _PRIOR_CASES
        )
        .filter(col("cases") >= min_cases)
        .join(growth, "month_start")
        .withColumn("expected", expr("baseline * growth"))
        .withColumn(
            "z_score", expr("(cases - expected) / sqrt(expected * (1 + growth))")
        )
        .filter(col("z_score") >= min_z)
        .select("code", "month_start", "cases", "expected", "z_score")
    )
