"""Cluster patients into segments with similar diagnosis profiles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from chartloom.operators.lookup import Lookup
from chartloom.operators.records import collect_code_sets, condition_rows
from chartloom.sources.scratch import materialize_with_count

_NUM_HASH_FEATURES = 1 << 14
_MAX_ITERATIONS = 12

# K-means can produce an empty cluster, in which case it is retried with the next seed.
_SEEDS = (7, 8, 9)


def segment_by_diagnoses(raw_conditions: DataFrame, num_segments: int) -> DataFrame:
    """Return each person's `segment` and squared `distance` from that segment's centroid.

    Each person is represented by an L2-normalized vector of their codes. K-means runs on hashed
    features to bound the centroid size; distances are then computed exactly on the original codes.
    """
    conditions = condition_rows(raw_conditions, "person_id", "code")
    code_sets, person_count = materialize_with_count(collect_code_sets(conditions))
    clustered = (
        _cluster(code_sets, num_segments)
        if person_count
        else code_sets.withColumn("segment", lit(0))
    )
    person_codes = clustered.selectExpr(
        "person_id", "bigint(size(codes)) AS size", "segment", "explode(codes) AS code"
    ).withColumn("cell", struct("segment", "code"))

    # Each person's 1 / size weights sum to 1, which gives the segment size without a second scan.
    segment_window = Window.partitionBy("cell.segment")
    centroids = (
        person_codes.groupBy("cell")
        .agg(expr("sum(1 / sqrt(size)) AS total"), expr("sum(1 / size) AS persons"))
        .select(
            "cell",
            (col("total") / F.round(F.sum("persons").over(segment_window))).alias(
                "mean"
            ),
        )
        .withColumn("mean_squared", F.sum(expr("mean * mean")).over(segment_window))
    )
    return (
        Lookup(centroids, "cell")
        .join(person_codes)
        .groupBy("person_id", "size", "segment")
        .agg(
            expr(
                "greatest(1 - 2 * sum(mean) / sqrt(size) + max(mean_squared), 0D) AS distance"
            )
        )
        .withColumnRenamed("size", "codes")
    )


def _cluster(code_sets: DataFrame, num_segments: int) -> DataFrame:
    featurizer = PipelineModel(
        [
            HashingTF(
                inputCol="codes",
                outputCol="held",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            Normalizer(inputCol="held", outputCol="features"),
        ]
    )
    profiles = featurizer.transform(code_sets.groupBy("codes").count())
    for seed in _SEEDS:
        model = KMeans(
            k=num_segments, weightCol="count", maxIter=_MAX_ITERATIONS, seed=seed
        ).fit(profiles)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    clustered = model.transform(featurizer.transform(code_sets))
    return clustered.selectExpr("person_id", "codes", "prediction AS segment")
