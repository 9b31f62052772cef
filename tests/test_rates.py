"""Test rates and timelines against hand-calculated boundary cases."""

import json
from datetime import date

import pytest

from chartloom.epidemiology import queries
from chartloom.models.queries import patient_demographics
from tests.builders import (
    bundle,
    bundle_file,
    coding,
    day,
    encounter,
    make_source_df,
    raw_condition,
    raw_patient,
    collect_sorted_rows,
    visit_file,
)


def test_status_counts_match_statuses_exactly_and_group_null_codes(answer):
    rows = [("A", "Active", "2020"), ("A", "resolved", day(0)), (None, "active", None)]
    conditions = [
        raw_condition("c", "p", code, end=end, clinicalstatus_coding=coding(status))
        for code, status, end in rows
    ]
    assert answer(queries.condition_status_counts, raw_conditions=conditions) == [
        ("A", 0, 1, 0, 0.5),
        ("A", 37109701, 1, 1, 0.5),
        (None, 9181, 1, 0, 1.0),
    ]


def test_prevalence_cube_splits_age_bands_between_four_and_five(answer):
    birthdates = {"four": "2021-12-31", "five": "2020-12-31", "unborn": "2026-01-01"}
    patients = [
        raw_patient(id, birthdate=dob, gender="MALE") for id, dob in birthdates.items()
    ]
    assert answer(
        queries.prevalence_cube,
        *["gender", "age_band", "cases", "population"],
        raw_patients=[
            *patients,
            raw_patient("padded", gender=" male", birthdate="2021-01-01"),
        ],
        raw_conditions=[raw_condition("c", "four", "A")] * 2,
    ) == [
        ("all", "0-4", 1, 2),
        ("all", "all", 1, 4),
        ("male", "0-4", 1, 1),
        ("male", "all", 1, 3),
    ]


def test_city_prevalence_suppresses_counts_below_eleven(answer):
    addresses = [json.dumps([{"city": city, "state": ""}]) for city in ("Ava", " ava")]
    case_counts = {"ten": 10, "eleven": 11}
    assert answer(
        queries.prevalence_by_city,
        raw_patients=[
            raw_patient(f"p{n}", address=addresses[n % 2]) for n in range(22)
        ],
        raw_conditions=[
            raw_condition("c", f"p{n}", c)
            for c in case_counts
            for n in range(case_counts[c])
        ]
        * 2,
    ) == [
        ("UNKNOWN", "AVA", "eleven", 22, 11, 0.5, False),
        ("UNKNOWN", "AVA", "ten", 22, None, None, True),
    ]


def test_expected_cases_use_stratum_specific_rates(answer):
    patients = [
        raw_patient(id, batch_name=batch) for id, batch in ("pA", "qB", "rB", "sB")
    ]
    assert answer(
        queries.provider_standardized_ratios,
        raw_patients=[*patients, raw_patient("t", batch_name="C", gender="male")],
        raw_conditions=[raw_condition("c", "p", "X", batch_name="B")],
    ) == [("A", "X", 1, 0.25, 4.0), ("B", "X", 0, 0.75, 0.0), ("C", "X", 0, 0.0, None)]


def test_top_conditions_excludes_eleventh_tied_code_and_increments_age_on_birthday(
    answer,
):
    conditions = [raw_condition("c", "p", code, "2011-06-14") for code in "ABCDEFGHIJK"]
    conditions += [
        raw_condition("c", "p", "Z", onset) for onset in ("2011-06-15", "2010-06-14")
    ]
    assert answer(
        queries.top_conditions_by_onset_age,
        *["onset_age", "place", "code"],
        raw_patients=[raw_patient("p", birthdate="2010-06-15")],
        raw_conditions=conditions,
    ) == [*[(0, rank, code) for rank, code in enumerate("ABCDEFGHIJ", 1)], (1, 1, "Z")]


def test_population_at_risk_excludes_prior_cases_and_includes_newborns(answer):
    birthdates = {"p": "2010-01-01", "q": "2015-12-31", "r": "2016-01-01", "s": "2010"}
    onsets = [
        ("p", "2015-01-01"),
        ("p", "2020-01-01"),
        ("q", "2025-07-01"),
        ("r", "2025-07-02"),
    ]
    assert answer(
        queries.yearly_incidence,
        raw_patients=[raw_patient(id, birthdate=dob) for id, dob in birthdates.items()],
        raw_conditions=[
            raw_condition("c", person_id, "A", onset) for person_id, onset in onsets
        ],
    ) == [("A", 2015, 1, 2, 500.0), ("A", 2025, 1, 2, 500.0)]


def test_monthly_active_patients_uses_inclusive_bounds_and_distinct_patients(answer):
    episodes = [
        ("p", "2025-05-01", "2025-06-01"),
        ("p", "2025-05-20", "2025-06-30"),
        ("q", "2025-05-02", None),
        ("r", "2025-06-01", "2025-05-01"),
    ]
    conditions = [
        raw_condition("c", person_id, "A", *dates) for person_id, *dates in episodes
    ]
    assert answer(queries.monthly_active_patients, raw_conditions=conditions) == [
        ("A", date(2025, month, 1), count) for month, count in [(5, 1), (6, 2), (7, 1)]
    ]


def test_observation_periods_include_visits_and_split_on_549_day_gap(answer):
    assert answer(
        queries.observation_periods,
        raw_patients=[raw_patient("well"), raw_patient("unseen")],
        bundle_files=[
            bundle_file("A/1", bundle(encounter("a", "well", day(0), day(548))))
        ],
        visit_files=[visit_file(1, bundle(encounter("b", "well", day(548 + 549))))],
    ) == [
        ("unseen", 0, None, None, 0),
        ("well", 1, day(0), day(548), 2),
        ("well", 2, day(1097), day(1097), 1),
    ]


def test_time_to_resolution_includes_day_90_and_counts_case_censored_that_day_as_at_risk(
    answer,
):
    conditions = [
        raw_condition(str(n), "p", "A", day(0), day(n)) for n in (-1, 90, 91, 365, 366)
    ]
    conditions.append(raw_condition("open", "p", "A", day(0), load_date=day(90)))
    (row,) = answer(queries.time_to_resolution, raw_conditions=conditions)
    assert row == pytest.approx(("A", 5, 4, 1.0, 4 / 5, 4 / 5 * 2 / 3 * 1 / 2))


def test_profile_uses_latest_versions_and_includes_patients_without_conditions(answer):
    conditions = [
        raw_condition("1", "q", "moved", day(50), load_date=day(60)),
        raw_condition("1", "p", "b", day(5), encounter_reference="e"),
        raw_condition("2", "p", "Z", day(5), day(6), encounter_reference="e"),
        raw_condition("3", "p", None, day(9)),
    ]
    assert answer(
        queries.patient_condition_profile,
        raw_patients=map(raw_patient, "ppq"),
        raw_conditions=conditions,
    ) == [("p", 3, 2, 1, 2, day(5), day(9), "Z"), ("q", 0, 0, 0, 0, None, None, None)]


def test_case_confirmation_requires_gap_of_30_to_365_days(answer):
    gaps = (29, 30, 365, 366)
    conditions = [
        raw_condition("c", str(n), "A", day(offset)) for n in gaps for offset in (0, n)
    ]
    conditions += [
        raw_condition("c", "30", f"other{n}", day(-n)) for n in (0, 1, 365, 366)
    ]
    assert answer(queries.confirmed_case_cohorts, raw_conditions=conditions) == [
        ("A", "30", day(0), day(30), 2),
        ("A", "365", day(0), day(365), 0),
    ]


def test_approx_duration_quantiles(answer):
    conditions = [raw_condition("c", "p", "A", day(0), day(n)) for n in range(-1, 100)]
    actual = answer(queries.approx_duration_quantiles, raw_conditions=conditions)
    assert actual == [("A", 100, 0, 49, 89, 98, 99)]


def test_live_warehouse_computes_ages_as_of_today(spark, warehouse):
    patients = [raw_patient("p", birthdate="2010-01-01")]
    warehouse.source("raw_patients").replace(
        make_source_df(spark, "raw_patients", patients)
    )
    assert collect_sorted_rows(patient_demographics(spark, warehouse), "age") == [
        (date.today().year - 2010,)
    ]
