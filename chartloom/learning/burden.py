"""Predict how many conditions each child will have in a calendar year."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, datediff, expr, lit, when

from chartloom.functions.clinical import GENDER_CONCEPTS
from chartloom.operators.records import latest_conditions, latest_patients
from chartloom.sources.scratch import materialize_with_metric

# Strength of the regularization toward a child's baseline rate, in equivalent training examples.
_PRIOR_EXAMPLES = 20

# Features use a three-year lookback, and the training set is shifted back one more year.
_RECENT_YEARS = 4


def predict_condition_burden(
    raw_conditions: DataFrame, raw_patients: DataFrame, year: int
) -> DataFrame:
    """Return each child's predicted and actual number of conditions in `year`.

    A linear regression is trained to predict the previous year from the history before it, then
    applied to `year`. Features are the child's historical rate, recent counts, age and gender. The
    model fits the residual from that rate; regularization keeps the correction small when there
    is little training data.
    """
    is_train = F.year("birth_date") < year - 1
    children, train_count = materialize_with_metric(
        _compute_yearly_counts(raw_conditions, raw_patients, year), count_if(is_train)
    )
    scoring_df = _with_features_as_of(children, year, so_far=F.col("prior_conditions"))
    predictions = scoring_df.withColumn("prediction", lit(0.0))
    if train_count:
        target = _year_count_column(year - 1)
        train_df = _with_features_as_of(
            children.filter(is_train),
            year - 1,
            so_far=F.col("prior_conditions") - target,
        )
        reg_param = _PRIOR_EXAMPLES / train_count
        estimator = LinearRegression(
            weightCol="weight", regParam=reg_param, solver="normal"
        )
        model = estimator.fit(train_df.withColumn("label", target - F.col("rate")))
        predictions = model.transform(scoring_df)
    return predictions.select(
        "person_id",
        "prior_conditions",
        _year_count_column(year).alias("actual_conditions"),
        expr("round(greatest(rate + prediction, 0), 6) AS predicted_conditions"),
    )


def _compute_yearly_counts(
    raw_conditions: DataFrame, raw_patients: DataFrame, year: int
) -> DataFrame:
    """Count conditions before `year` and in each recent year, per child born before `year`."""
    onset_year = F.year("start_date")
    recent_years = range(year - _RECENT_YEARS, year + 1)
    condition_counts = (
        latest_conditions(raw_conditions, "person_id", "start_date")
        .groupBy("person_id")
        .agg(
            count_if(onset_year < year).alias("prior_conditions"),
            *[count_if(onset_year == y).alias(f"in_{y}") for y in recent_years],
        )
    )
    return (
        latest_patients(raw_patients, "birth_date", "gender_concept_id")
        .filter(F.year("birth_date") < year)
        .join(condition_counts, "person_id", "left")
        .fillna(0)
    )


def _year_count_column(year: int) -> Column:
    return F.col(f"in_{year}")


def _with_features_as_of(children: DataFrame, year: int, so_far: Column) -> DataFrame:
    """Add each child's `rate`, `features` and `weight` as of 1 January of `year`."""
    age = datediff(lit(date(year, 1, 1)), "birth_date") / 365.25
    rate = F.col("rate")
    feature_cols = [
        rate,
        1 / (age + 1),
        when(age < 5, rate).otherwise(0),
        _year_count_column(year - 1),
        _year_count_column(year - 2) + _year_count_column(year - 3),
        F.col("gender_concept_id") == GENDER_CONCEPTS["female"],
    ]
    features = array_to_vector(array(*[col.cast("double") for col in feature_cols]))
    # Down-weight high rates, where counts have higher variance. This also keeps a placeholder
    # patient from dominating the fit.
    weight = 1 / (1 + rate + rate * rate / 10)
    with_rate = children.withColumn("rate", (so_far + 1) / (age + 1))
    return with_rate.withColumns({"features": features, "weight": weight})
