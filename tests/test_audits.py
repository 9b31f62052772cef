"""Test the audit queries against hand-computed results. The malformed inputs are synthetic."""

import hashlib
from datetime import date

from chartloom.quality import queries
from tests.builders import (
    bundle,
    bundle_file,
    coding,
    condition,
    day,
    landed,
    patient,
    raw_condition,
    raw_patient,
)

RECENT = {"load_date": date(2025, 4, 1)}


def test_entry_census_counts_kept_duplicate_and_skipped_entries(answer):
    files = [
        bundle_file("A/1", bundle(patient("p"), patient("p"), patient(""), {})),
        bundle_file(
            "A/2", bundle(patient("p"), {"resourceType": "condition", "id": "c"})
        ),
        bundle_file("A/cut", bundle(patient("q"))[:-1]),
    ]
    assert answer(queries.bundle_entry_census, bundle_files=files) == [
        ("A", "Patient", 4, 2, 1, 2, 1),
        ("A", "condition", 1, 1, 0, 0, 1),
        ("A", None, 1, 1, 0, 0, 1),
    ]


def test_references_resolve_only_within_same_file(answer):
    files = [
        bundle_file("A/1", bundle(condition("c"), patient("p"), patient("p"))),
        bundle_file("A/2", bundle(condition("d"), condition("d"))),
    ]
    actual = answer(queries.bundle_reference_check, bundle_files=files)
    assert actual == [("A", "Condition", "subject", 3, 2, 1)]


def test_rejected_object_is_recoverable_from_first_file_in_batch(answer):
    objects = [
        landed("A/patient/p.json", ""),
        landed("B/patient/p.json", "{é"),
        landed("A/encounter/e.json", ""),
    ]
    files = [bundle_file(f"A/{name}", bundle(patient("p"))) for name in ("b", "Z")]
    assert answer(
        queries.landed_rejects, landed_objects=objects, bundle_files=files
    ) == [
        ("A/patient/p.json", "A", "patient", "empty", 0, "A/Z"),
        ("B/patient/p.json", "B", "patient", "malformed", 3, None),
    ]


def test_missing_ids_count_as_stranded_only_when_stage_is_marked_complete(answer):
    assert answer(
        queries.ledger_reconciliation,
        bundle_files=[bundle_file("A/1", bundle(*map(patient, "pqr")))],
        landed_objects=[landed("A/patient/p.json", "")],
        raw_patients=[raw_patient("x")] * 2,
        batch_tracking=[{"batch_name": "A", "upload_gcs_complete": True}],
    ) == [("A", "patient", 3, 1, 1, 2, 1, 2)]


def test_duplicate_keys_distinguishes_exact_duplicates_from_versions(answer):
    patients = [*map(raw_patient, "ppqr"), raw_patient("q", gender="x")]
    concepts = [{"concept_id": id} for id in (2**33, 2**33, None, None)]
    assert answer(queries.duplicate_keys, raw_patients=patients, concept=concepts) == [
        ("build_concept", "8589934592", 2, 1),
        ("build_person", "p", 2, 1),
        ("build_person", "q", 2, 2),
    ]


def test_orphan_conditions_are_reported_with_cause(answer):
    person_ids = ["p", None, "Patient/p", "P", "P"]
    assert answer(
        queries.orphan_conditions,
        "person_id",
        "cause",
        raw_patients=[raw_patient("p")] * 2,
        raw_conditions=[raw_condition("c", person_id) for person_id in person_ids],
    ) == [
        ("P", "unknown_patient"),
        ("P", "unknown_patient"),
        ("Patient/p", "relative_reference"),
    ]


def test_column_profile_counts_nulls_blanks_and_code_points(answer):
    genders = [None, "", "  ", "\t", "😀😀😀", "😀😀😀"]
    patients = [raw_patient("p", gender=gender) for gender in genders]
    profile = {
        row[2]: row[3:]
        for row in answer(queries.raw_column_profile, raw_patients=patients)
    }
    assert (profile["gender"], profile["name"]) == ((6, 1, 2, 4, 3), (6, 6, 0, 0, None))


def test_plausibility_rules_use_strict_inequalities(answer):
    conditions = [
        raw_condition("birthday", "p", "A", day(0), day(0)),
        raw_condition("unborn", "p", "A", day(-1), day(-2)),
        raw_condition("last day", "p", "A", day(9)),
        raw_condition("dead", "p", "A", day(10)),
        raw_condition("today", "stranger", "A", "2025-07-01"),
        raw_condition("tomorrow", "stranger", "A", "2025-07-02", recordeddate=""),
    ]
    assert answer(
        queries.condition_plausibility,
        "condition_occurrence_id",
        "rule_name",
        raw_patients=[
            raw_patient("p", birthdate=str(day(0)), deceaseddatetime=str(day(9)))
        ],
        raw_conditions=conditions,
    ) == [
        ("dead", "start_after_death"),
        ("tomorrow", "start_in_future"),
        ("tomorrow", "unreadable_time"),
        ("unborn", "end_before_start"),
        ("unborn", "start_before_birth"),
    ]


def test_chart_review_sample_selects_first_25_ids_by_hash(answer):
    def hash_id(id):
        return hashlib.sha256(f"review-2025:{id}".encode()).hexdigest()

    ids = sorted(map(str, range(26)), key=hash_id)
    actual = answer(
        queries.chart_review_sample, raw_conditions=map(raw_condition, ids * 2)
    )
    assert actual == sorted(
        ("A", id, rank, 26, 26 / 25) for rank, id in enumerate(ids[:25], 1)
    )


def test_recording_delays_use_latest_load_of_each_condition(answer):
    def make_condition(id, delay, **columns):
        return raw_condition(
            id, "p", "A", day(0), recordeddate=str(day(delay)), **columns
        )

    conditions = [make_condition("a", 500), make_condition("a", -1, **RECENT)]
    conditions += [make_condition("b", 2), make_condition("c", 9)]
    assert answer(queries.recording_delays, raw_conditions=conditions) == [
        ("A", 3, -1, 2, 9, 9, 9)
    ]


def test_missed_corrections_include_retractions_and_address_changes(answer):
    retracted = coding("entered-in-error")
    assert answer(
        queries.missed_corrections,
        *["id", "field", "stored_value", "latest_value"],
        raw_patients=[
            raw_patient("p", address="[1]"),
            raw_patient("p", address="[2]", **RECENT),
            raw_patient("new", address="[3]", **RECENT),
        ],
        raw_conditions=[
            raw_condition("c"),
            raw_condition("c", verificationstatus_coding=retracted, **RECENT),
        ],
    ) == [
        ("c", "verification_status_coding", None, retracted),
        ("p", "address", "[1]", "[2]"),
    ]
