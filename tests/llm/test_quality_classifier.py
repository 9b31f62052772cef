from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm.quality_classifier import (
    FourierFeatures,
    QualityClassifier,
    extract_quality_features,
    fit_isotonic_regression,
)
from chartloom.llm.text_statistics import FEATURE_NAMES, compute_text_statistics
from chartloom.sources.scratch import materialize, create_small_dataframe
from tests.llm.samples import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id BIGINT, label INT"


def sample(doc_id):
    """Generate sample prose, deliberately corrupted for two out of every five IDs."""
    text = generate_text(doc_id, 30 + doc_id % 200)
    corrupted = {0: text.replace(" ", " ### "), 1: " ".join(text.split()[:4] * 30)}
    return corrupted.get(doc_id % 5, text)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_regression_pools_violators_by_weight():
    scores, probabilities = fit_isotonic_regression(
        [(3, 0.2, 3), (1, 0.1, 1), (2, 0.6, 1), (4, 0.9, 1)]
    )
    assert scores == pytest.approx([1, 2.75, 4]) and probabilities == pytest.approx(
        [0.1, 0.3, 0.9]
    )


def test_text_statistics_are_independent_of_batching():
    texts = ["Ab Ab Ab 1234.", "", "Ab", *(row[1] or "" for row in edge_case_rows())]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert batch_stats == pytest.approx(
        np.vstack([compute_text_statistics(pa.array([t])) for t in texts])
    )
    ratios = dict(zip(FEATURE_NAMES, batch_stats[0] ** 2))
    actual = [
        ratios[name] for name in ("short_words", "stutters", "repeated_pairs", "digits")
    ]
    assert actual == pytest.approx([3 / 4, 2 / 4, 1 / 4, 4 / 14])


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    rows = [(doc_id, sample(doc_id)) for doc_id in range(100, 700)] + edge_case_rows()
    labels = [(doc_id, int(doc_id % 5 > 1)) for doc_id in range(100, 400)] + [
        (None, 1),
        (3, None),
    ]
    features_df = materialize(extract_quality_features(make_documents_df(spark, rows)))
    scored_df = QualityClassifier.fit(
        features_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    ).scores(features_df)
    scored_rows = scored_df.collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    held_out = [row for row in scored_rows if row.doc_id in range(400, 700)]
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 5 > 1) for row in held_out])
        >= 0.98
    )


def test_scores_default_to_one_half_without_labels(spark):
    empty_df = extract_quality_features(make_documents_df(spark, []))
    classifier = QualityClassifier.fit(
        empty_df, create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert classifier.scores(empty_df).count() == 0
    assert set(
        collect_multiset(
            classifier.scores(
                extract_quality_features(make_documents_df(spark, edge_case_rows()))
            ),
            "score",
        )
    ) == {(0.5,)}
