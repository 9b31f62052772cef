"""Test measurements, hospital stays, controls and data releases against hand-calculated results."""

import hashlib
from collections import Counter

import pytest

from chartloom.epidemiology import queries
from chartloom.identity.pseudonyms import PseudonymizedRelease
from chartloom.models.queries import build_measurement
from tests.builders import (
    bundle,
    day,
    encounter,
    make_source_df,
    observation,
    raw_condition,
    raw_patient,
    collect_sorted_rows,
    visit_file,
    write_snapshot,
)

MEASUREMENT_CONCEPT = {
    "concept_code": "T",
    "domain_id": "Measurement",
    "standard_concept": "S",
}
CONCEPTS = [MEASUREMENT_CONCEPT | {"concept_id": id} for id in (8, 7)] + [
    {"concept_id": 1, "concept_code": "T"}
]


def test_measurements_explode_panels_keep_first_copy_and_quarantine_malformed_files(
    spark, tmp_path, warehouse
):
    components = [{"valueString": "high"}, {"valueQuantity": {"value": 1e3}}]
    files = [
        visit_file(2, bundle(observation("o", "p", day(0), 2))),
        visit_file(
            1,
            bundle(
                observation("o", "p", day(0), 1), observation("t", "p", "2020", "5")
            ),
        ),
        visit_file(
            3, bundle(observation("o", "p", day(1), 9, component=components)), batch="B"
        ),
        # Synthetic truncated file.
        visit_file(4, '{"entry": ['),
    ]
    snapshot_dir = write_snapshot(tmp_path, visit_files=files, concept=CONCEPTS)
    columns = [
        "batch_name",
        "component_no",
        "measurement_concept_id",
        "measurement_date",
    ]
    measurements_df = build_measurement(spark, snapshot_dir, warehouse.root)
    assert collect_sorted_rows(
        measurements_df, *columns, "value_as_number", "value_as_string"
    ) == [
        ("A", 0, 7, day(0), 1.0, None),
        ("A", 0, 7, None, None, None),
        ("B", 1, 0, day(1), None, "high"),
        ("B", 2, 0, day(1), 1000.0, None),
    ]
    assert collect_sorted_rows(
        warehouse.quarantine("broken_visit_files").read(), "file_id"
    ) == [(4,)]


def test_hospital_stays_merge_overlapping_visits_and_flag_30_day_readmissions(
    spark, tmp_path
):
    visits = [
        encounter("long", "p", day(0), day(9)),
        encounter("inside", "p", day(1), day(2)),
        encounter("shares a day", "p", day(9), day(10)),
        encounter("next day", "p", day(11), day(3)),
        encounter("office", "p", day(20), kind="AMB"),
        encounter("after 30", "p", day(41)),
        encounter("after 31", "p", day(72)),
    ]
    snapshot_dir = write_snapshot(
        tmp_path, visit_files=[visit_file(1, bundle(*visits))]
    )
    assert collect_sorted_rows(
        queries.hospital_stays(spark, snapshot_dir).drop("person_id")
    ) == [
        (day(0), day(10), 3, 10, 1, True),
        (day(11), day(11), 1, 0, 30, True),
        (day(41), day(41), 1, 0, 31, False),
        (day(72), day(72), 1, 0, None, False),
    ]


def test_uses_latest_lab_result_within_30_days_before_diagnosis(spark, tmp_path):
    reference_range = [{"low": {"value": 2}, "high": {"value": 3}}]
    lab_results = [
        observation("older", "p", day(35), 100),
        observation("same day", "p", day(40), 4, referenceRange=reference_range),
        observation("afterwards", "p", day(41), 100),
        observation("day 30", "q", day(10), 2, referenceRange=reference_range),
        observation("withdrawn", "q", day(20), 100, status="entered-in-error"),
        observation("day 31", "r", day(9), 100),
    ]
    snapshot_dir = write_snapshot(
        tmp_path,
        visit_files=[visit_file(1, bundle(*lab_results))],
        concept=CONCEPTS,
        raw_conditions=[
            raw_condition("c", id, "A", day(n)) for id in "pqr" for n in (40, 45)
        ],
    )
    assert collect_sorted_rows(
        queries.lab_results_at_diagnosis(spark, snapshot_dir)
    ) == [("A", 7, "u", 2, 3.0, 0, 1)]


def test_eligible_controls_are_sampled_uniformly_without_replacement(spark, tmp_path):
    def make_confirmed_case(person_id, code):
        return [
            raw_condition(f"{person_id}{code}{n}", person_id, code, day(n))
            for n in (400, 440)
        ]

    patients = [
        raw_patient(f"p{n}", gender="male", birthdate="2010-05-05") for n in range(9)
    ]
    patients += [
        raw_patient(f"g{n}", gender="female", birthdate="2010-05-05") for n in range(3)
    ]
    conditions = [
        row
        for person_id in ("g0", "g1")
        for row in make_confirmed_case(person_id, "scarce")
    ]
    conditions += [
        raw_condition(f"h{n}", "g2", f"h{n}", day(n)) for n in (34, 35, 399, 400)
    ]
    for code in map(str, range(300)):
        conditions += make_confirmed_case("p0", code) + make_confirmed_case("p1", code)
        conditions.append(raw_condition(code, "p2", code))

    def match_controls(snapshot_name, conditions, patients):
        snapshot_dir = write_snapshot(
            tmp_path / snapshot_name, raw_patients=patients, raw_conditions=conditions
        )
        matches_df = queries.matched_controls(spark, snapshot_dir)
        return collect_sorted_rows(
            matches_df, "code", "control_id", "control_prior_codes", "person_id"
        )

    matches = match_controls("first", conditions, patients)
    assert [row[1:3] for row in matches if row[0] == "scarce"] == [
        ("g2", 2),
        (None, None),
    ]
    assert len({row[:2] for row in matches}) == len(matches) == 602
    selection_counts = Counter(row[1] for row in matches if row[0] != "scarce")
    assert selection_counts == pytest.approx(
        {f"p{n}": 100 for n in range(3, 9)}, abs=30
    )
    assert matches == match_controls("again", conditions[::-1] * 2, patients[::-1] * 2)


def test_pseudonymized_release_preserves_intervals_and_stores_key_separately(
    spark, tmp_path
):
    # The secret is a dummy value for this test.
    def hash_id(namespace, id):
        return hashlib.sha256(f"hush:{namespace}:{id}".encode()).hexdigest()

    patients_df = make_source_df(
        spark, "raw_patients", [raw_patient("p", birthdate="2010-01-01")]
    )
    conditions = [
        raw_condition("c", "p", "A", day(0), day(7)),
        raw_condition("orphan", "nobody"),
    ]
    raw_dfs = patients_df, make_source_df(spark, "raw_conditions", conditions)
    with pytest.raises(ValueError, match="apart"):
        PseudonymizedRelease(str(tmp_path), f"{tmp_path}/key").write(*raw_dfs, "hush")

    release = PseudonymizedRelease(f"{tmp_path}/out", f"{tmp_path}/key")
    assert release.write(*raw_dfs, "hush") == 1
    shift_days = 1 + int(hash_id("shift", "p")[:8], 16) % 365
    assert collect_sorted_rows(release.read(spark)) == [
        (
            hash_id("person", "p"),
            hash_id("condition", "c"),
            0,
            2009,
            "A",
            day(-shift_days),
            day(7 - shift_days),
        )
    ]
    assert collect_sorted_rows(spark.read.parquet(release.key_folder)) == [
        (hash_id("person", "p"), "p")
    ]
