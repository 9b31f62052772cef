"""A small snapshot of edge cases. All data, including the corrupt text, is synthetic.

Values are sampled from short lists to produce duplicate keys, ties and exact boundary dates.
"""

import csv
import io
import json
import random
from datetime import date, timedelta

from tests.builders import (
    CSV_HEADER,
    NOON,
    bundle,
    bundle_file,
    coding,
    condition,
    encounter,
    landed,
    observation,
    patient,
    raw_condition,
    raw_patient,
    visit_file,
)

LOADS = [
    ("007", date(2025, 1, 6)),
    ("Kids+Care 2", date(2025, 3, 31)),
    ("é=50%", date(2025, 3, 31)),
    ("a[1]", date(2025, 4, 1)),
    ("007", date(2025, 5, 5)),
]
INBOX_BATCHES = ["New one", "Kids+Care 2", "é=50%", "a[1]", "Broken", "007"]
PERSONS = [f"p{number}" for number in range(40)]
CODES = ["01", "1", "A", "a", " A", "B", "Ä", "active", "resolved", "zz"]
UNREADABLE_TIMES = [
    None,
    "",
    "2010",
    "2010-05",
    "2019-02-30",
    "2020-01-01T24:00:00",
    "2020-01-01Z",
]
ODD_CODINGS = [
    None,
    "[]",
    "not json",
    '{"code": "A"}',
    '[{"code": 1}]',
    '[{"code": ""}]',
    '[{"code": "A"}] and more',
    '[3, {"code": "A"}]',
    '[{"system": "x", "code": "A"}, {"system": "y", "code": 7}, {"system": "y", "code": "7"}, 3]',
    '[{"system": "x", "code": "A"}, {"system": "y", "code": "8"}, {"code": "9"}]',
]
GENDERS = ["male", "MALE", "female", "Female", "male ", "other", "", None]
BIRTH_DATES = ["2016-02-29", "2020-03-01T23:00:00-05:00", "2031-01-01", "2010", None]
VERIFICATION_STATUSES = [coding("confirmed"), coding("entered-in-error"), None]
CORRUPT_TEXTS = ["", " ", "[]", "null", '{"id": "x"', '{"id": "x"} tail', "<html>"]
_TEST_CONCEPT = {
    "concept_id": 900,
    "concept_code": "T",
    "domain_id": "Measurement",
    "standard_concept": "S",
}


def build_edge_case_tables():
    rng = random.Random(11)
    concepts = [_random_concept(rng) for _ in range(40)]
    return {
        "raw_patients": _generate_versions(rng, PERSONS[:34], _random_raw_patient),
        "raw_conditions": _generate_versions(
            rng, [f"c{number}" for number in range(500)], _random_raw_condition
        ),
        "concept": concepts + concepts[:4] + [_TEST_CONCEPT],
        "concept_csv": _csv_lines(
            concepts[5:] + [_random_concept(rng) for _ in range(8)]
        ),
        "concept_relationship": [_random_relationship(rng) for _ in range(110)],
        "bundle_files": _files(rng),
        "landed_objects": _objects(rng),
        "batch_tracking": [
            {
                "batch_name": "007",
                "upload_gcs_complete": True,
                "upload_postgres_complete": True,
            },
            {
                "batch_name": "a[1]",
                "upload_gcs_complete": False,
                "upload_postgres_complete": True,
            },
            {
                "batch_name": "é=50%",
                "upload_gcs_complete": True,
                "upload_gcs_datetime": NOON,
            },
            {"batch_name": "Kids+Care 2"},
            {"batch_name": "Gone"},
        ],
        "visit_files": _second_inbox(rng),
    }


def _generate_versions(rng, ids, build_row):
    rows = [
        {**build_row(rng, id), "batch_name": batch, "load_date": load_date}
        for id in ids
        for batch, load_date in rng.sample(LOADS, rng.choice([1, 1, 2, 4]))
    ]
    return rows + rng.sample(rows, len(rows) // 10)


def _random_timestamp(rng, base_date):
    if rng.random() < 0.12:
        return rng.choice(UNREADABLE_TIMES)
    day = base_date + timedelta(
        rng.choice([-366, -365, -1, 0, 1, 29, 30, 31, 32, 90, 91, 365, 366])
    )
    return f"{day}{rng.choice(['', 'T23:59:59-06:00', 'T02:30:00.120Z', 'T00:00:00.000001+14:00'])}"


def _random_raw_patient(rng, id):
    name = {
        "given": [rng.choice(["Ann", " ANN ", "Anna", "Änne", "Bo", ""])],
        "family": "Li",
    }
    city = rng.choice(["Elm", " elm", "", None])
    address = {"city": city, "state": "ZQ", "postalCode": rng.choice("12")}
    links = [
        {"other": {"reference": f"urn:uuid:{rng.choice(PERSONS)}"}},
        {"other": None},
        5,
    ]
    return raw_patient(
        id,
        name=rng.choice([json.dumps([name])] * 6 + ["[]", json.dumps(name), None]),
        gender=rng.choice(GENDERS),
        birthdate=rng.choice(BIRTH_DATES),
        deceaseddatetime=rng.choice([None, None, "2021-03-01"]),
        address=rng.choice([json.dumps([address])] * 4 + ["[]", None]),
        multiplebirthinteger=rng.choice([None, 1, 2]),
        link=json.dumps(links) if rng.random() < 0.3 else None,
    )


def _random_raw_condition(rng, id):
    base_date = rng.choice(
        [date(2021, 2, 28), date(2021, 3, 1), date(2024, 1, 1), date(2025, 7, 1)]
    )
    person = "p0" if rng.random() < 0.33 else rng.choice(PERSONS)
    prefix = rng.choice(
        ["urn:uuid:"] * 8 + ["", "Patient/", "urn:uuid:urn:uuid:", None]
    )
    return raw_condition(
        id,
        subject_reference=None if prefix is None else prefix + person,
        code_coding=(
            coding(rng.choice(CODES)) if rng.random() < 0.8 else rng.choice(ODD_CODINGS)
        ),
        code_text=rng.choice(["Cough", " cough", "Rash", "  ", "", "?", None]),
        onsetdatetime=_random_timestamp(rng, base_date),
        abatementdatetime=rng.choice(
            [None, _random_timestamp(rng, base_date + timedelta(1))]
        ),
        recordeddate=_random_timestamp(rng, base_date),
        encounter_reference=rng.choice([None, "urn:uuid:e1", "e1", "urn:uuid:e2"]),
        clinicalstatus_coding=coding(
            rng.choice(["active", "Active", "resolved", None])
        ),
        verificationstatus_coding=rng.choice(VERIFICATION_STATUSES),
    )


def _random_concept(rng):
    return {
        "concept_id": rng.choice([None, 2**40, *range(1, 25)]),
        "concept_name": rng.choice([None, "Fever", 'Fever, "mild"', "A\\B", " ß"]),
        "domain_id": rng.choice(["Condition"] * 4 + ["Drug", None]),
        "vocabulary_id": rng.choice(["Terms", "Local", None]),
        "concept_class_id": "Disorder",
        "standard_concept": rng.choice(["S", "C", None]),
        "concept_code": rng.choice([None, "ZZ", *CODES[:7]]),
        "valid_start_date": rng.choice([20200229, 20190229, 2020011, 0, None]),
        "valid_end_date": 20991231,
        "invalid_reason": rng.choice([None, None, "U"]),
    }


def _random_relationship(rng):
    return {
        "concept_id_1": rng.choice([None, *range(1, 30)]),
        "concept_id_2": rng.choice([None, *range(1, 30)]),
        "relationship_id": rng.choice(["Is a", "Maps to", "Concept replaced by"]),
        "invalid_reason": rng.choice([None] * 8 + ["D"]),
    }


def _csv_lines(concepts):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(concept.values() for concept in concepts)
    corrupt_lines = ["", "1,short", "n/a,,,,,,,,,", '2,,,,,,,,,"open']
    corrupt_lines += ["3,,,,,,,2002-01-31,,", "4,,,,,,,,,,"]
    lines = [
        CSV_HEADER,
        *buffer.getvalue().splitlines(),
        "99,New,,,,,zz,,,",
        *corrupt_lines,
    ]
    return [
        {"line_no": 10 + index, "line_text": line} for index, line in enumerate(lines)
    ][::-1]


def _random_resource(rng, resource_type, id):
    if resource_type == "patient":
        return patient(
            id,
            gender=rng.choice(GENDERS),
            birthDate=rng.choice(["2016-02-29", "2010"]),
            name=[{"given": ["Änne"]}],
            extension=[{"valueDecimal": 4.0}],
            maritalStatus=rng.choice(["S", {}, {"text": "Single", "coding": []}, None]),
            multipleBirthBoolean=rng.choice([True, "true", 1]),
            multipleBirthInteger=rng.choice([2, "2", 2.5, False]),
        )
    return condition(
        id,
        rng.choice(PERSONS[:8]),
        code={
            "coding": rng.choice(
                [[{"code": rng.choice(CODES)}], {"code": "A"}, [], [{"code": 1}]]
            )
        },
        onsetDateTime=_random_timestamp(rng, date(2024, 1, 1)),
        encounter=rng.choice([{"reference": "urn:uuid:e1"}, {"reference": 5}, "e1"]),
        recorder=rng.choice(
            ["someone", {"identifier": {"type": {"text": "t", "a.b": {"C": 1}}}}]
        ),
    )


def _visit_files():
    def make_encounter(id, start, **fields):
        return {
            "resourceType": "Encounter",
            "id": id,
            "period": {"start": start},
            **fields,
        }

    latest = make_encounter(
        "e1", "2024-01-02T23:00:00-06:00", subject={"reference": "urn:uuid:p1"}
    )
    edge_cases = [
        make_encounter("e2", "2010", type="visit"),
        make_encounter("e3", None, type=[{"text": "call"}]),
    ]
    return [
        bundle_file(
            "007/visits.json",
            bundle(
                make_encounter("e1", "2020-01-01"),
                make_encounter("", None),
                *edge_cases,
            ),
        ),
        bundle_file(
            "a[1]/visits.json", bundle(make_encounter("e1", "2021-01-01"), latest)
        ),
    ]


def _files(rng):
    lowercase_type = {"resourceType": "condition", "id": "c0"}
    invalid_resources = [patient(""), patient(None), patient(7), lowercase_type, {}]
    mixed_entries = [1, None, {"resource": patient("q")}]
    files = [
        bundle_file("Broken/empty.json", ""),
        bundle_file("007/cut.json", '{"entry": ['),
        bundle_file("New one/no entries.json", '{"entry": {"resource": {"id": "x"}}}'),
        bundle_file("New one/mixed.json", json.dumps({"entry": mixed_entries})),
    ]
    files += _visit_files()
    for number in range(40):
        resources = [
            _random_resource(rng, "condition", f"c{rng.randrange(15)}")
            for _ in range(3)
        ]
        resources += [
            _random_resource(rng, "patient", rng.choice(PERSONS[:8])),
            rng.choice(invalid_resources),
        ]
        rng.shuffle(resources)
        modified_at = NOON + timedelta(
            minutes=30 * rng.randrange(8), microseconds=rng.choice([0, 0, 1])
        )
        path = f"{rng.choice(INBOX_BATCHES)}/{number}.json"
        files.append(bundle_file(path, bundle(*resources), modified_at))
    return files


def _objects(rng):
    objects_by_path = {}
    for _ in range(130):
        resource_type = rng.choice(["patient"] * 2 + ["condition"] * 3 + ["encounter"])
        id = (
            rng.choice(PERSONS[:8])
            if resource_type == "patient"
            else f"c{rng.randrange(25)}"
        )
        path = f"{rng.choice([*INBOX_BATCHES[1:], 'Only landed'])}/{resource_type}/{id}.json"
        resource = (
            rng.choice(CORRUPT_TEXTS)
            if rng.random() < 0.15
            else _random_resource(rng, resource_type, id)
        )
        hours = rng.choice([0, 24, 48, 100])
        landed_at = NOON + timedelta(hours=hours, microseconds=rng.choice([0, 0, -1]))
        objects_by_path[path] = landed(path, resource, landed_at)
    return list(objects_by_path.values())


def _second_inbox(rng):
    def random_visit_resource():
        id = f"v{rng.randrange(400)}"
        person = rng.choice(PERSONS[:4])
        start = date(2020, 1, 1) + timedelta(rng.randrange(900))
        if rng.random() < 0.5:
            end = rng.choice([None, "2020", start + timedelta(rng.randrange(-2, 40))])
            return encounter(
                id, person, start, end, rng.choice(["IMP", "IMP", "imp", None])
            )
        value = rng.choice([None, "3", -1, 2.5, 4])
        components = rng.choice([None, [], [None, 7, observation("", "", None, 1e2)]])
        reference_range = rng.choice(
            [[], [{"low": {"value": 0}}], [{"high": {"value": 2.5}}]]
        )
        return observation(
            id,
            person,
            start,
            value,
            component=components,
            referenceRange=reference_range,
        )

    texts = [
        bundle(*[random_visit_resource() for _ in range(20)]) for _ in range(30)
    ] + CORRUPT_TEXTS
    return [
        visit_file(2**40 - n, text, rng.choice("AB")) for n, text in enumerate(texts)
    ]
