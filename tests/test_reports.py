"""Test reports on synthetic data designed to exercise their intended behavior."""

from chartloom.epidemiology.queries import corrected_prevalence, unusual_case_months
from chartloom.identity.queries import anonymous_patient_counts
from tests.builders import (
    coding,
    raw_condition,
    raw_patient,
    collect_sorted_rows,
    write_snapshot,
)


def test_flags_outbreak_but_not_seasonality_or_growth(spark, tmp_path):
    baseline = {("cold", 1): 30, ("cold", 7): 3, ("rash", 1): 5, ("rash", 7): 5}
    baseline |= {("other", month): 100 for month in (1, 7)}
    case_counts = {
        (code, year, month): n
        for (code, month), n in baseline.items()
        for year in (2021, 2022)
    }
    case_counts |= {(code, 2023, month): 4 * n for (code, month), n in baseline.items()}
    case_counts["rash", 2023, 7] = 90
    rows = [
        raw_condition("c", f"p{person_index}", code, f"{year}-{month:02}-15")
        for (code, year, month), count in case_counts.items()
        for person_index in range(count)
    ]
    rows += [raw_condition("c", "placeholder", "cold", "2023-07-01")] * 500

    (anomaly,) = unusual_case_months(
        spark, write_snapshot(tmp_path, raw_conditions=rows)
    ).collect()
    assert (anomaly.code, str(anomaly.month_start), anomaly.cases) == (
        "rash",
        "2023-07-01",
        90,
    )


def test_small_groups_are_generalized_for_k_anonymity(spark, tmp_path):
    demographics = [("2016", "male", "Elm")] * 3 + [
        ("2016", "female", city) for city in "ABC"
    ]
    demographics += [(year, "male", "Oak") for year in ("2010", "2012", "2014")] + [
        ("1900", "", "")
    ]
    rows = [
        raw_patient(
            str(n),
            birthdate=f"{year}-01-01",
            gender=sex,
            address=f'[{{"city":"{city}"}}]',
        )
        for n, (year, sex, city) in enumerate(demographics)
    ]
    counts_df = anonymous_patient_counts(
        spark, write_snapshot(tmp_path, raw_patients=rows * 2), 3
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 2016, 2016, "male", "UNKNOWN", "ELM", 3),
        (1, 2016, 2016, "female", "UNKNOWN", "*", 3),
        (2, 2010, 2014, "male", "UNKNOWN", "*", 3),
        (5, None, None, "*", "*", "*", 1),
    ]


def test_corrected_prevalence_counts_patient_once_across_references_and_mapped_codes(
    spark, tmp_path
):
    standard_fields = {"domain_id": "Condition", "standard_concept": "S"}
    snapshot_dir = write_snapshot(
        tmp_path,
        raw_patients=[
            raw_patient("a"),
            raw_patient("b", link='[{"other": {"reference": "a"}}]'),
        ],
        raw_conditions=[
            raw_condition("1", "a", "new"),
            raw_condition("1", "a", "new", batch_name="B"),
            raw_condition("2", "b", "old"),
            raw_condition("3", "Patient/b", "new"),
            raw_condition("4", "c", "new", verificationstatus_coding=coding("refuted")),
            raw_condition("5", "c", "unknown"),
        ],
        concept=[
            {
                "concept_id": 1,
                "concept_code": "new",
                "concept_name": "Fever",
                **standard_fields,
            },
            {"concept_id": 2, "concept_code": "old", "domain_id": "Condition"},
        ],
        concept_relationship=[
            {"concept_id_1": 2, "concept_id_2": 1, "relationship_id": "Maps to"}
        ],
    )
    assert collect_sorted_rows(corrected_prevalence(spark, snapshot_dir)) == [
        (0, None, 1, 1),
        (1, "Fever", 1, 3),
    ]
