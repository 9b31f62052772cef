"""Test estimates and approximate searches against exact results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartloom.epidemiology.queries import (
    approx_condition_prevalence,
    approx_patient_rollup,
)
from chartloom.patterns.communities import detect_code_communities
from chartloom.patterns.cooccurrence import find_associations
from chartloom.patterns.queries import comorbidity_communities, similar_patients
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sql import with_shared_views
from tests.builders import raw_condition, write_snapshot
from tests.compare import run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def query_duckdb_rows(statement, data_dir):
    rows = run_sql(with_shared_views(statement), data_dir).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_distinct_counts_close(estimated, exact):
    """Assert that distinct counts (last column) are within 4% or 1 and all other columns match."""
    estimated, exact = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - n) <= max(0.04 * n, min(n, 1)) for key, n in exact.items()
    )


def test_approx_prevalence_is_within_tolerance(spark, data_dir):
    columns = ["snomed_code", "concept_name", "total_occurrences"]
    assert_distinct_counts_close(
        approx_condition_prevalence(spark, data_dir)
        .select(*columns, "approx_patients")
        .collect(),
        query_duckdb_rows(
            f"SELECT {', '.join(columns)}, patient_count FROM condition_prevalence",
            data_dir,
        ),
    )


def test_approx_patient_rollup_is_within_tolerance(spark, data_dir):
    statement = """
        SELECT ['batch_year', 'batch', 'year', 'all'][1 + grouping(batch_name, year(start_date))],
            batch_name, year(start_date), count(*), count(DISTINCT person_id)
        FROM conditions WHERE person_id IS NOT NULL AND start_date IS NOT NULL
        GROUP BY CUBE (batch_name, year(start_date))"""
    assert_distinct_counts_close(
        approx_patient_rollup(spark, data_dir).collect(),
        query_duckdb_rows(statement, data_dir),
    )


def test_similar_patients_approximates_exact_nearest_neighbors(spark, data_dir):
    statement = (
        "SELECT person_id, list(code) FROM person_codes GROUP BY 1 HAVING count(*) >= 5"
    )
    code_sets = {
        person: set(codes) for person, codes in query_duckdb_rows(statement, data_dir)
    }
    codes = sorted(set().union(*code_sets.values()))
    multi_hot = np.array(
        [[code in code_set for code in codes] for code_set in code_sets.values()],
        np.float32,
    )
    overlap = multi_hot @ multi_hot.T
    sizes = multi_hot.sum(axis=1)
    np.fill_diagonal(overlap, 0)
    max_jaccard = dict(
        zip(
            code_sets,
            (overlap / (sizes[:, None] + sizes - overlap)).max(axis=1),
            strict=True,
        )
    )

    scores = {}
    for person, neighbor, shared_codes, jaccard in similar_patients(
        spark, data_dir
    ).collect():
        assert person != neighbor and person not in scores
        assert shared_codes == len(code_sets[person] & code_sets[neighbor])
        assert (
            jaccard
            == shared_codes / len(code_sets[person] | code_sets[neighbor])
            >= 0.3
        )
        scores[person] = jaccard
    is_close = [
        scores.get(person, 0) >= b - 0.1
        for person, b in max_jaccard.items()
        if b >= 0.3
    ]
    assert np.mean(is_close) > 0.95


def test_detects_planted_communities_despite_placeholder_patient(spark, tmp_path):
    rng = random.Random(5)
    clusters = [[f"{letter}{n}" for n in range(8)] for letter in "ABCD"]
    pairs = [
        (f"p{n}", code) for n in range(600) for code in rng.sample(clusters[n % 4], 4)
    ]
    pairs += [(f"p{n}", rng.choice(rng.choice(clusters))) for n in range(600)]
    pairs += [("placeholder", code) for cluster in clusters for code in cluster]
    pairs += [("p0", "rare"), (None, "A0"), ("p1", None)]
    folder = write_snapshot(
        tmp_path, raw_conditions=[raw_condition("c", *pair) for pair in pairs]
    )

    communities = defaultdict(list)
    for row in comorbidity_communities(spark, folder).orderBy("code").collect():
        communities[row.community].append(row.code)
        assert (row.community_size, row.cohesion) == (
            (1, None) if row.code == "rare" else (8, 1)
        )
    assert sorted(communities.values()) == [*clusters, ["rare"]]
    assert all(label in members for label, members in communities.items())


def test_isolated_code_is_assigned_to_community_of_its_patients(spark, tmp_path):
    rng = random.Random(6)
    clusters = [[f"{letter}{n}" for n in range(8)] for letter in "AB"]
    pairs = [
        (f"p{n}", code) for n in range(300) for code in rng.sample(clusters[n % 2], 4)
    ]
    pairs += [("p1", "rare"), ("p3", "rare"), ("p2", "rare")]
    folder = write_snapshot(
        tmp_path, raw_conditions=[raw_condition("c", *pair) for pair in pairs]
    )

    actual = {row.code: row for row in comorbidity_communities(spark, folder).collect()}
    assert actual["rare"][1:] == (
        actual["B0"].community,
        9,
        3,
        None,
        pytest.approx(0.5, abs=0.01),
    )


def test_communities_converge_to_local_modularity_maximum(spark):
    rng = random.Random(7)
    pairs = [sorted(map(str, rng.sample(range(40), 2))) for _ in range(90)]
    rows = [
        (f"{n}-{copy}", pair)
        for n, pair in enumerate(pairs)
        for copy in range(5 + n % 4)
    ]
    code_sets = create_small_dataframe(
        spark, rows, "person_id STRING, codes ARRAY<STRING>"
    )
    edges = (
        find_associations(code_sets, 5)
        .selectExpr("code", "other", "ceil(10 * z_score)")
        .collect()
    )
    total_weight = sum(edge[2] for edge in edges)

    def compute_modularity(labels):
        volumes = Counter()
        for code, _, weight in edges:
            volumes[labels[code]] += weight / total_weight
        intra_weight = sum(
            weight for code, other, weight in edges if labels[code] == labels[other]
        )
        return intra_weight / total_weight - sum(
            volume**2 for volume in volumes.values()
        )

    actual = detect_code_communities(code_sets, 5).collect()
    labels = {row.code: row.community for row in actual}
    assert actual[0].modularity == pytest.approx(compute_modularity(labels))
    best_move = max(
        compute_modularity(labels | {code: labels[other]}) for code, other, _ in edges
    )
    assert best_move <= compute_modularity(labels) + 1e-12
