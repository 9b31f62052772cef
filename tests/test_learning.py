"""Tests for the machine learning models, evaluated on held-out records."""

import itertools
import json
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from chartloom.identity.queries import patient_match_model
from chartloom.learning import queries, text_codes
from chartloom.learning.suggestions import recommend_next_codes
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sql import load_statements, with_shared_views
from tests.builders import (
    day,
    make_source_df,
    raw_condition,
    raw_patient,
    collect_sorted_rows,
    write_snapshot,
)
from tests.compare import assert_same_rows, run_sql
from tests.metrics import collect_with_metric


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_dir, awkward_dir):
    return sample_dir if request.param == "sample" else awkward_dir


def run_reference_query(statement, data_dir):
    return run_sql(with_shared_views(statement), data_dir)


def verify_against_sql(df, reference_sql, data_dir):
    """Assert that the ground-truth columns match the reference SQL, then return df as pandas."""
    actual = df.toArrow()
    expected = run_reference_query(reference_sql, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def query_code_sets_by_person(predicate, data_dir):
    statement = f"""SELECT person_id, list(DISTINCT code) AS codes FROM conditions
        WHERE person_id IS NOT NULL AND code IS NOT NULL AND {predicate} GROUP BY 1"""
    return {
        row["person_id"]: set(row["codes"])
        for row in run_reference_query(statement, data_dir).to_pylist()
    }


def test_code_from_text(spark, data_dir, sample_dir):
    reference_sql = """SELECT id AS condition_occurrence_id, code AS actual_code FROM latest_conditions
        WHERE trim(code_text, ' ') != '' AND (code IS NULL OR load_date >= DATE '2025-04-01')"""
    pdf = verify_against_sql(
        queries.code_from_text(spark, data_dir), reference_sql, data_dir
    )
    assert pdf.predicted_code.notna().all() and pdf.confidence.between(0, 1).all()
    if data_dir == sample_dir:
        pdf = pdf.dropna()
        is_correct = pdf.actual_code == pdf.predicted_code
        assert is_correct.mean() > 0.9
        assert (
            is_correct[pdf.confidence > 0.8].mean()
            > is_correct[pdf.confidence <= 0.8].mean()
        )


def test_lasting_condition_risk(spark, data_dir, sample_dir):
    reference_sql = """SELECT id AS condition_occurrence_id,
            coalesce(end_date - start_date > 90, true) AS lasted
        FROM latest_conditions WHERE code IS NOT NULL AND load_date - start_date > 90
            AND coalesce(end_date >= start_date, true) AND year(start_date) >= 2023"""
    pdf = verify_against_sql(
        queries.lasting_condition_risk(spark, data_dir), reference_sql, data_dir
    )
    assert pdf.risk.between(0, 1).all()
    if data_dir == sample_dir:
        positives = pdf.lasted.sum()
        roc_auc = (pdf.risk.rank()[pdf.lasted].mean() - (positives + 1) / 2) / (
            len(pdf) - positives
        )
        assert roc_auc > 0.8
        assert pdf.risk.mean() == pytest.approx(pdf.lasted.mean(), abs=0.03)


def test_next_year_burden(spark, data_dir, sample_dir):
    reference_sql = """SELECT person_id, count(*) FILTER (year(start_date) < 2024) AS prior_conditions,
            count(*) FILTER (year(start_date) = 2024) AS actual_conditions
        FROM latest_patients LEFT JOIN latest_conditions USING (person_id)
        WHERE year(birth_date) < 2024 GROUP BY 1"""
    pdf = verify_against_sql(
        queries.next_year_burden(spark, data_dir), reference_sql, data_dir
    )
    assert pdf.predicted_conditions.between(0, 1e6).all()
    if data_dir == sample_dir:
        mse = ((pdf.predicted_conditions - pdf.actual_conditions) ** 2).mean()
        assert mse < 0.9 * pdf.actual_conditions.var()


def test_monthly_case_forecast(spark, data_dir, sample_dir):
    reference_sql = """SELECT code, make_date(2024, month, 1) AS month_start,
            count(*) FILTER (year(start_date) = 2024 AND month(start_date) = month) AS actual_cases,
            count(*) FILTER (year(start_date) = 2023 AND month(start_date) = month)
                AS last_year_cases
        FROM (SELECT code, start_date, unnest(range(1, 13)) AS month FROM latest_conditions)
        WHERE code IS NOT NULL GROUP BY code, month HAVING year(min(start_date)) < 2024"""
    pdf = verify_against_sql(
        queries.monthly_case_forecast(spark, data_dir), reference_sql, data_dir
    )
    assert pdf.forecast_cases.between(0, 1e6).all()
    if data_dir == sample_dir:
        total_abs_error = (pdf.forecast_cases - pdf.actual_cases).abs().sum()
        assert (
            total_abs_error < 0.9 * (pdf.last_year_cases - pdf.actual_cases).abs().sum()
        )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.next_year_burden, ["person_id", "predicted_conditions"]),
        (queries.monthly_case_forecast, ["code", "month_start", "forecast_cases"]),
        (queries.next_condition_suggestions, ["person_id", "place", "code"]),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, data_root, tmp_path, query, columns
):
    full_dir = data_root / "sf0.01"
    conditions = pq.read_table(full_dir / "raw_conditions.parquet").to_pylist()
    history_dir = write_snapshot(
        tmp_path,
        raw_patients=pq.read_table(full_dir / "raw_patients.parquet").to_pylist(),
        raw_conditions=[
            (
                row | {"onsetdatetime": None}
                if (row["onsetdatetime"] or "") >= "2024"
                else row
            )
            for row in conditions
        ],
    )
    assert collect_sorted_rows(
        query(spark, history_dir), *columns
    ) == collect_sorted_rows(query(spark, str(full_dir)), *columns)


def test_patient_segments(spark, data_dir):
    code_sets = query_code_sets_by_person("true", data_dir)
    pdf = queries.patient_segments(spark, data_dir).toPandas()
    assert sorted(pdf.person_id) == sorted(code_sets)
    codes = sorted(set().union(*code_sets.values()))
    has_code = np.array(
        [[code in code_sets[person] for code in codes] for person in pdf.person_id]
    )
    features = pd.DataFrame(has_code / np.sqrt(has_code.sum(axis=1, keepdims=True)))
    distances = ((features - features.groupby(pdf.segment).transform("mean")) ** 2).sum(
        axis=1
    )

    assert (pdf.codes == has_code.sum(axis=1)).all()
    assert np.allclose(pdf.distance, distances, rtol=0, atol=1e-9)
    assert set(pdf.segment) == set(range(8))
    assert pdf.groupby([row.tobytes() for row in has_code]).segment.nunique().max() == 1
    assert distances.sum() < 0.93 * ((features - features.mean()) ** 2).sum().sum()


def test_next_condition_suggestions(spark, data_dir, sample_dir):
    histories = query_code_sets_by_person("year(start_date) < 2024", data_dir)
    holdout = defaultdict(
        set, query_code_sets_by_person("year(start_date) >= 2024", data_dir)
    )
    counts = Counter(code for history in histories.values() for code in history)
    suggestions = defaultdict(list)
    for row in (
        queries.next_condition_suggestions(spark, data_dir).orderBy("place").collect()
    ):
        suggestions[row.person_id].append(row)

    most_common = sorted(counts, key=lambda code: (-counts[code], code))
    hits = 0
    baseline_hits = 0
    assert suggestions.keys() <= histories.keys()
    for person, history in histories.items():
        rows, codes = suggestions[person], {row.code for row in suggestions[person]}
        baseline = [
            code for code in most_common[: len(history) + 5] if code not in history
        ][:5]
        assert [row.place for row in rows] == list(range(1, len(baseline) + 1))
        assert (
            len(codes) == len(rows)
            and codes <= counts.keys()
            and codes.isdisjoint(history)
        )
        assert rows == sorted(rows, key=lambda row: -row.score)
        hits += len(holdout[person] & codes)
        baseline_hits += len(holdout[person] & set(baseline))
    if data_dir == sample_dir:
        assert hits > baseline_hits


def test_matching_recovers_held_out_links_without_merging_twin_siblings(
    spark, sample_dir, tmp_path
):
    groups = run_sql(
        load_statements("chartloom.identity")["patient_identity_groups"], sample_dir
    )
    master_ids = {row["person_id"]: row["master_id"] for row in groups.to_pylist()}
    patients, held_out = (
        pq.read_table(f"{sample_dir}/raw_patients.parquet").to_pylist(),
        set(),
    )
    for row in patients:
        if row["link"] and master_ids[row["id"]][-1] in "0123":
            linked_ids = [
                link["other"]["reference"].split(":")[-1]
                for link in json.loads(row["link"])
            ]
            known_ids = (master_ids.keys() & linked_ids) - {row["id"]}
            held_out |= {tuple(sorted((row["id"], id))) for id in known_ids}
            row["link"] = None

    scores = patient_match_model(
        spark, write_snapshot(tmp_path, raw_patients=patients)
    ).toPandas()
    probability = scores.set_index(
        ["id_a", "id_b"], verify_integrity=True
    ).match_probability
    assert probability.between(0, 1).all()
    assert np.mean([probability.get(pair, 0) > 0.5 for pair in held_out]) > 0.85
    twins = scores.query(
        "given_agreement == 'different' and birth_order_agreement == 'different'"
    )
    assert len(twins) > 20 and twins.match_probability.max() < 0.2


def test_matching_handles_edge_case_rows(spark, awkward_dir):
    scores = patient_match_model(spark, awkward_dir).toPandas()
    assert len(scores) and (scores.id_a < scores.id_b).all()
    assert scores.match_probability.dropna().between(0, 1).all()


def child(id, family_name, birth_date, phone, given_name="Ann", **columns):
    name = json.dumps([{"given": [given_name], "family": family_name}])
    telecom = json.dumps([{"system": "phone", "value": phone}])
    return raw_patient(id, name=name, birthdate=birth_date, telecom=telecom, **columns)


def test_duplicates_pair_with_representative_and_common_phone_is_downweighted(
    spark, tmp_path
):
    link = json.dumps([{"other": {"reference": "urn:uuid:known"}}])
    rows = [child(f"p{n}", "Doe", "1900-01-01", "000") for n in range(1000)]
    rows += [child("known", "Elm", "2020-01-01", "7")]
    rows += [child("k", "Elm", "2020-01-01", "7", link=link)]
    rows += [child(f"clinic{n}", "Birch", "2021-01-01", "000") for n in range(2)]
    rows += [child(f"home{n}", "Willow", "2022-02-02", "1-2") for n in range(2)]
    scores = patient_match_model(
        spark, write_snapshot(tmp_path, raw_patients=rows)
    ).toPandas()

    # Candidate pairs: the first placeholder with the other 999, the next three with each other,
    # those four with both clinic records, and the clinic and home pairs.
    assert len(scores) == 999 + 3 + 4 * 2 + 2
    assert {*scores.id_a, *scores.id_b} >= {f"p{n}" for n in range(1000)}
    assert set(scores.phone_agreement) == {"same"}
    probability = scores.set_index(["id_a", "id_b"]).match_probability
    assert probability["clinic0", "clinic1"] < probability["home0", "home1"]


def test_similar_records_with_shared_phone_are_compared_regardless_of_id(
    spark, tmp_path
):
    # The patients and their phone number are synthetic.
    names = ["Alder", "Cedar", "Hazel", "Maple", "Poplar", "Spruce"]
    rows = [
        child(f"a{n}", name, f"201{n}-01-01", "000") for n, name in enumerate(names)
    ]
    rows += [
        child(f"b{n}", name, f"200{n}-01-01", "000", "Anne")
        for n, name in enumerate(names)
    ]
    rows += [
        child("x", "Birch", "2021-03-04", "000"),
        child("y", "Birch", "2021-04-03", "000"),
    ]
    rows += [child("z", "Birch", "unreadable", "000", "Anne")]
    scores = patient_match_model(
        spark, write_snapshot(tmp_path, raw_patients=rows)
    ).toPandas()

    pairs = sorted(zip(scores.id_a, scores.id_b, strict=True))
    assert len(pairs) == 15 * 14 // 2
    assert pairs == list(itertools.combinations([row["id"] for row in rows], 2))


@pytest.mark.parametrize("children", [1, 199, 200])
def test_burden_model_trains_on_any_cohort_size(spark, tmp_path, children):
    patients = [
        raw_patient(f"p{n}", birthdate=f"{2008 + n % 5}-01-01") for n in range(children)
    ]
    conditions = [
        raw_condition(f"c{n}", f"p{n // 9}", "A", "2023-05-01")
        for n in range(9 * children)
    ]
    snapshot_dir = write_snapshot(
        tmp_path, raw_patients=patients, raw_conditions=conditions
    )
    # Each child averages under one condition per year, so only a trained model predicts near nine.
    assert (
        queries.next_year_burden(spark, snapshot_dir)
        .where("predicted_conditions < 8")
        .isEmpty()
    )


def test_suggestion_scores_depend_on_history_with_few_patients(spark, data_root):
    suggestions = queries.next_condition_suggestions(
        spark, str(data_root / "sf0.001")
    ).toPandas()
    assert suggestions.groupby("code").score.nunique().max() > 5


@pytest.fixture
def related_conditions(spark):
    """Conditions for 300 synthetic persons, each with 12 of the 40 codes in one of three groups."""
    rng = random.Random(1)
    conditions = [
        raw_condition(
            f"c{person}-{code}", f"p{person}", f"{'ABC'[person % 3]}{code}", day(0)
        )
        for person in range(300)
        for code in rng.sample(range(40), 12)
    ]
    return make_source_df(spark, "raw_conditions", conditions)


def test_only_top_k_suggestions_are_materialized(related_conditions):
    rows, output_row_counts = collect_with_metric(
        recommend_next_codes(related_conditions, day(1), 5), "numOutputRows"
    )
    assert len(rows) == 300 * 5
    assert max(output_row_counts) < 3 * related_conditions.count()


def test_suggestions_are_independent_of_chunk_sizes(related_conditions, monkeypatch):
    expected = recommend_next_codes(related_conditions, day(1), 5).toArrow()
    monkeypatch.setattr("chartloom.learning.suggestions._GROUP_CODES", 550)
    monkeypatch.setattr("chartloom.learning.suggestions._STRIPE_RISES", 2_000)
    assert_same_rows(recommend_next_codes(related_conditions, day(1), 5), expected)


def test_suggestions_handle_fewer_than_k_codes_and_break_ties_by_lowest_code(spark):
    person_codes = ["pA", "qB", "rC", "sA", "sB", "sC"]
    conditions = make_source_df(
        spark, "raw_conditions", [raw_condition(id, *id, day(0)) for id in person_codes]
    )
    rows = collect_sorted_rows(
        recommend_next_codes(conditions, day(1), 5), "person_id", "place", "code"
    )
    assert [person + code for person, _, code in rows] == [
        "pB",
        "pC",
        "qA",
        "qC",
        "rA",
        "rB",
    ]
    assert not recommend_next_codes(conditions, day(0), 5).collect()


def test_forecast_uses_all_prior_years(spark, tmp_path):
    conditions = [
        raw_condition(f"n{n}", "p", "AB"[n % 2], "2023-01-01") for n in range(600)
    ]
    conditions += [raw_condition(f"o{n}", "p", "A", "2014-01-01") for n in range(2000)]
    conditions += [raw_condition(f"x{n}", "p", "B", "1990-01-01") for n in range(2000)]
    snapshot_dir = write_snapshot(tmp_path, raw_conditions=conditions)
    forecast = queries.monthly_case_forecast(spark, snapshot_dir)
    january = dict(
        collect_sorted_rows(
            forecast.where("month(month_start) = 1"), "code", "forecast_cases"
        )
    )
    assert january["A"] < january["B"]


def test_text_feature_size_scales_linearly_with_text_length(spark):
    def measure_feature_bytes(num_words):
        text_df = create_small_dataframe(
            spark, [(" ".join(map(str, range(num_words))), 1)], "wording STRING, id INT"
        )
        return text_codes._extract_text_features(text_df, "id").toArrow().nbytes

    assert measure_feature_bytes(8_000) < 2.2 * measure_feature_bytes(4_000)
