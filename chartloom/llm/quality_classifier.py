"""Quality scoring using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the fit is
linear. Each partition accumulates its own normal equations, whose size is independent of the number
of examples. Isotonic regression then calibrates the ridge scores into probabilities. It is fitted
on leave-one-out scores, so no holdout set is needed for calibration.

A null text is treated as empty and scored with all-zero statistics. Texts are never truncated.
Scores depend only on the text, so identical texts score the same and null or duplicate IDs have no
effect. Other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, stddev_pop, zeroifnull

from chartloom.llm import corpus
from chartloom.llm.arrays import rebatch_by_text_bytes
from chartloom.llm.corpus import BATCH_BYTES, map_texts
from chartloom.llm.text_statistics import FEATURE_NAMES, compute_text_statistics

# Ridge scores are quantized to this many steps between 0 and 1 before calibration.
_NUM_SCORE_BINS = 1000


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the classifier's feature columns for each input row."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
            columns = [batch["doc_id"], *compute_text_statistics(batch["text"]).T]
            yield pa.record_batch(columns, ["doc_id", *FEATURE_NAMES])

    schema = ", ".join(["doc_id BIGINT", *(f"{name} DOUBLE" for name in FEATURE_NAMES)])
    return map_texts(
        docs.select(corpus.doc_id(), corpus.text()), extract_partition, schema
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot product approximates exp(-|(x - y) / scales|^2 / 2)."""

    frequencies: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> FourierFeatures:
        samples = np.random.default_rng(seed).standard_normal(
            (len(scales), n_features // 2)
        )
        return cls(samples / scales[:, None])

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, points: np.ndarray) -> np.ndarray:
        angles = points @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityClassifier:
    """A ridge model over Fourier features, with a (scores, probabilities) calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels_df: DataFrame,
        n_features: int = 256,
        ridge: float = 0.1,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on all rows from `extract_quality_features` that have a `label`.

        Null labels and IDs are ignored, and duplicate rows count as separate examples. With no
        labels, every text scores 0.5.
        """
        train_df = corpus.with_labels(features_df, labels_df)
        stddevs = train_df.select(
            *[zeroifnull(stddev_pop(name)) for name in FEATURE_NAMES]
        ).first()
        # The kernel bandwidth is the typical distance between standardized examples.
        scales = np.maximum(stddevs, 0.01) * np.sqrt(len(FEATURE_NAMES))
        feature_map = FourierFeatures.draw(scales, n_features, seed)
        gram, moments = _compute_normal_equations(train_df, feature_map)
        # Invert by eigendecomposition: OpenBLAS can deadlock in LU factorization after a JVM fork.
        gram_inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
        weights = gram_inverse @ moments
        return cls(
            feature_map,
            weights,
            fit_isotonic_regression(
                _bin_leave_one_out_scores(train_df, feature_map, weights, gram_inverse)
            ),
        )

    def scores(self, features_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, P(label = 1), per row from `extract_quality_features`."""
        feature_map = self.features
        weights = self.weights
        calibration = self.calibration

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probabilities = np.interp(
                    feature_map(_to_feature_matrix(batch)) @ weights, *calibration
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": probabilities}
                )

        return features_df.mapInArrow(score_partition, "doc_id BIGINT, score DOUBLE")


def fit_isotonic_regression(
    points: Sequence[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators among (x, mean y, weight) points; return each pool's mean x and y."""
    pools: list[np.ndarray] = []
    for x, y, weight in sorted(points) or [(0.0, 0.5, 1.0)]:
        pool = np.array([x, y, 1.0]) * weight
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    x_sums, y_sums, weights = np.array(pools).T
    return x_sums / weights, y_sums / weights


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in FEATURE_NAMES])


def _compute_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return Z'Z and Z'y for the training set's Fourier features Z and labels y."""
    shape = (len(feature_map), len(feature_map) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            features = feature_map(_to_feature_matrix(batch))
            total += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums_df = train_df.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
    flat_indices, values = (
        partial_sums_df.groupBy("cell").sum("value").toArrow().columns
    )
    augmented_matrix = np.zeros(shape)
    augmented_matrix.flat[flat_indices.to_numpy()] = values.to_numpy()
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _bin_leave_one_out_scores(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Return (score, mean label, example count) for each leave-one-out score bin."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = feature_map(_to_feature_matrix(batch))
            labels = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
            scores = np.clip(
                (features @ weights - leverage * labels) / (1 - leverage), 0, 1
            )
            binned_scores = np.round(scores * _NUM_SCORE_BINS) / _NUM_SCORE_BINS
            yield pa.record_batch({"score": binned_scores, "label": labels})

    score_bins = train_df.mapInArrow(
        score_partition, "score DOUBLE, label INT"
    ).groupBy("score")
    return [tuple(row) for row in score_bins.agg(avg("label"), count("*")).collect()]
