"""Test patient history, visit and comorbidity queries against hand-computed results."""

from datetime import timedelta

from chartloom.identity.queries import patient_history, provider_overlap
from chartloom.models.queries import build_visit_occurrence
from chartloom.patterns import queries as patterns
from tests.builders import (
    NOON,
    bundle,
    bundle_file,
    condition,
    day,
    encounter,
    raw_condition,
    raw_patient,
)


def build_condition_rows(*code_sets):
    return [
        raw_condition("c", f"p{n}", code)
        for n, codes in enumerate(code_sets)
        for code in codes
    ]


def test_reverting_to_previous_value_creates_new_version(answer):
    loads = [
        (0, "A", None),
        (1, "A", None),
        (2, "A", "lost"),
        (2, "B", "x"),
        (3, "A", None),
    ]
    patients = [
        raw_patient("p", load_date=day(n), batch_name=b, gender=g) for n, b, g in loads
    ]
    columns = ["version_no", "gender", "valid_from", "valid_to"]
    assert answer(patient_history, *columns, raw_patients=patients) == [
        (1, None, day(0), day(2)),
        (2, "x", day(2), day(3)),
        (3, None, day(3), None),
    ]


def test_provider_conflicts_require_both_values_to_be_non_null(answer):
    patients = [
        raw_patient("p", batch_name="A", gender="MALE", birthdate="2010-01-01"),
        raw_patient("p", batch_name="B", gender="male", birthdate="2010-01-02"),
        raw_patient("p", batch_name="C", gender=" male", birthdate="2010"),
        raw_patient("q", batch_name="A"),
    ]
    assert answer(provider_overlap, raw_patients=patients * 2) == [
        ("A", "B", 1, 0.5, 0, 1),
        ("A", "C", 1, 0.5, 1, 0),
        ("B", "C", 1, 1.0, 1, 0),
    ]


def test_comorbidity_pairs_require_at_least_five_persons(answer):
    conditions = build_condition_rows(*["ABC"] * 4, "AB", "AA", "D", "D", "D", "D")
    actual = answer(patterns.comorbidity_pairs, raw_conditions=conditions)
    assert actual == [("A", "B", 5, 6, 5, 50 / 30, 5 / 6)]


def test_transitions_require_gap_of_1_to_90_days_inclusive(answer):
    gaps = (-5, 0, 1, 90, 91)
    conditions = [raw_condition("c", f"p{gap}", "A", day(0)) for gap in gaps]
    conditions += [raw_condition("c", f"p{gap}", "B", day(gap)) for gap in gaps]
    actual = answer(patterns.condition_transitions, raw_conditions=conditions)
    assert actual == [("A", "B", 2, 45.5, 0.4, 1)]


def test_frequent_condition_sets_require_one_percent_support(answer):
    conditions = build_condition_rows(*["AB"] * 6, *"C" * 5, *"D" * 589)
    assert answer(patterns.frequent_condition_sets, raw_conditions=conditions) == [
        ("A", 1, 6, 0.01),
        ("A|B", 2, 6, 0.01),
        ("B", 1, 6, 0.01),
        ("D", 1, 589, 589 / 600),
    ]


def test_visit_uses_latest_record_and_counts_distinct_conditions(answer):
    encounter_ref = {"encounter": {"reference": "urn:uuid:v"}}
    older = bundle(encounter("v", "p", day(0)), condition("c", **encounter_ref))
    newer = bundle(encounter("v", "q", day(1), day(2)), condition("c", **encounter_ref))
    files = [bundle_file("B/1", older), bundle_file("A/1", newer, NOON + timedelta(1))]
    actual = answer(build_visit_occurrence, bundle_files=files)
    assert actual == [("v", "q", day(1), day(2), None, "A", 1)]
