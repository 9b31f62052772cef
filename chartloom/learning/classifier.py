"""Logistic regression on low-cardinality features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from chartloom.sources.scratch import materialize_with_metric, new_scratch_path

_NUM_HASH_FEATURES = 1 << 13
_MAX_ITERATIONS = 25


def fit_binary_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, output_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Fit a classifier and return a function that adds P(label is true) as `output_col`.

    Identical examples are aggregated into weighted rows, so the cost of an iteration does not grow
    with the data. String features are categorical and may take unseen values. If either class is
    missing from the training data, every row gets the smoothed base rate.
    """
    weighted_df = train_df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    totals = expr("(zeroifnull(sum(label * count)), zeroifnull(sum(count)))")
    weighted_df, (positive_count, total_count) = materialize_with_metric(
        weighted_df, totals
    )
    if positive_count in (0, total_count):
        return lambda df: df.withColumn(
            output_col, lit((positive_count + 1) / (total_count + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    # Regularization has the weight of one example, so its effect decreases as the data grows.
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / total_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    # Save and reload the model to drop its reference to the SparkSession, which cannot be
    # serialized to executors.
    model_path = new_scratch_path(train_df.sparkSession, "model")
    estimator.fit(hasher.transform(weighted_df)).save(model_path)
    model = LogisticRegressionModel.load(model_path)

    def with_probability(df: DataFrame) -> DataFrame:
        scored = model.transform(hasher.transform(df))
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
        )

    return with_probability
