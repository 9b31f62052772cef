"""Forecast each condition's monthly case counts for a calendar year from prior years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnotnull, when, zeroifnull

from chartloom.operators.records import latest_conditions

# The trend is fitted to all prior years, with weights that decay by this factor per year.
_YEARLY_DECAY = 0.65

# Shrinkage constants: the yearly case count at which a code's trend gets half weight, and the
# total case count at which its seasonality does.
_CASES_FOR_TREND = 10
_CASES_FOR_SEASON = 60


def forecast_monthly_cases(raw_conditions: DataFrame, year: int) -> DataFrame:
    """Return forecast, actual and prior-year case counts per code for each month of `year`.

    The yearly total follows a weighted linear trend and is allocated to months by the code's
    seasonality. The forecast is the median of a Poisson distribution with that mean, which
    minimizes absolute error.
    """
    monthly_counts = (
        latest_conditions(raw_conditions, "code", "start_date")
        .filter(isnotnull("code") & (F.year("start_date") <= year))
        .selectExpr(
            "code", f"{year} - year(start_date) AS ago", "month(start_date) AS month"
        )
        .groupBy("code", "ago", "month")
        .count()
    )

    def sum_by_month(year_filter: str) -> Column:
        sum_exprs = [
            f"sum(if({year_filter} AND month = {month}, count, 0))"
            for month in range(1, 13)
        ]
        return array(*map(expr, sum_exprs))

    def sum_weighted_history(weight: Column) -> Column:
        return zeroifnull(F.sum(when(col("ago") > 0, col("count") * weight)))

    level_weights, growth_weights = _compute_trend_weights(col("ago"))
    code_stats = monthly_counts.groupBy("code").agg(
        sum_by_month("ago = 0").alias("actual"),
        sum_by_month("ago = 1").alias("last_year"),
        sum_by_month("ago > 0").alias("past"),
        expr("sum(if(ago > 0, count, 0)) AS past_cases"),
        sum_weighted_history(level_weights).alias("level"),
        sum_weighted_history(growth_weights).alias("growth"),
    )
    yearly_total = f"greatest(level + growth * level / (level + {_CASES_FOR_TREND}), 0)"
    seasonal_share = (
        f"(in_month + {_CASES_FOR_SEASON} / 12) / (past_cases + {_CASES_FOR_SEASON})"
    )
    return (
        code_stats.filter("past_cases > 0")
        .selectExpr("*", "posexplode(past) AS (place, in_month)")
        .selectExpr(
            "code",
            f"make_date({year}, place + 1, 1) AS month_start",
            "actual[place] AS actual_cases",
            "last_year[place] AS last_year_cases",
            f"double(floor({yearly_total} * {seasonal_share} + 1 / 3)) AS forecast_cases",
        )
    )


def _compute_trend_weights(years_ago: Column) -> tuple[Column, Column]:
    """Return weights on past yearly totals that estimate the mean level and growth from it."""
    weight = (1 - _YEARLY_DECAY) * F.pow(_YEARLY_DECAY, years_ago - 1)
    mean_lag = 1 / (1 - _YEARLY_DECAY)
    variance = _YEARLY_DECAY / (1 - _YEARLY_DECAY) ** 2
    return weight, mean_lag * weight * (mean_lag - years_ago) / variance
