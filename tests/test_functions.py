"""Test the JSON, datetime and clinical code functions. The malformed inputs are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from chartloom import session
from chartloom.functions import times
from chartloom.functions.clinical import (
    strip_uuid_prefix,
    extract_first_code,
    gender_concept,
    status_concept,
)
from chartloom.functions.documents import JsonPath, is_single_json_object, parse_framed
from chartloom.sources.scratch import create_small_dataframe
from tests.builders import coding


def check(spark, expression, cases, sql_type="STRING"):
    df = create_small_dataframe(spark, zip(cases), f"x {sql_type}").select(
        "x", expression
    )
    assert dict(df.collect()) == cases


def test_accepts_only_single_complete_json_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}', '{"a": "\\u00e9"}']
    malformed = [
        '{"a": 1' + end for end in ("", "} x", '}{"b": 2}', '}, {"b": 2}', "}]}")
    ]
    other_invalid = [None, "", " ", "null", "[{}]", '"{}"', "{'a': 1}", "<html>"]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(malformed + other_invalid, False)
    check(spark, is_single_json_object(parse_framed("x")), cases)


def test_typed_accessors_do_not_coerce_values(spark):
    value = JsonPath.parse("x")
    check(
        spark,
        value.string(),
        {'"1"': "1", '""': "", "1": None, "null": None, '["a"]': None},
    )
    check(spark, value.boolean(), {"false": False, '"true"': None, "1": None})
    check(
        spark,
        value.integer(),
        {"2": 2} | dict.fromkeys(['"2"', "2.5", "true", "3000000000"]),
    )
    check(
        spark, value.length(), {"[]": 0, "[1, null, {}]": 3, "{}": None, '"[]"': None}
    )


def test_json_path_supports_special_characters_in_keys(spark):
    path = JsonPath.parse("x").at("a.b", 'it\'s "so" [0]', "", "c")
    check(
        spark,
        path.text(),
        {'{"a.b": {"it\'s \\"so\\" [0]": {"": {"c": 1}}}}': "1", "{}": None},
    )


def test_extract_first_code(spark):
    cases = {
        '[{"system": "s", "code": " 01", "display": "d"}, {"code": "2"}]': " 01",
        '[{"code":"a","code":"b"}]': "b",
        '[{"code": "a", "co\\u0064e": "b"}]': "b",
        '[{"display": "\\"code\\": \\"no\\"", "code": "\\u00e9"}]': "é",
        '[{"code": 123}]': "123",
        '[{"code": ""}]': "",
        '[{"code": "a"}, 5]': "a",
        '[{"display": "d"}, {"code": "2"}]': None,
        '[{"Code": "a"}]': None,
        '[{"code": null}]': None,
        '[{"code": "a"}': None,
        '[{"code": "a"}]]': None,
        '{"code": "a"}': None,
        "[]": None,
        None: None,
    }
    check(spark, extract_first_code("x"), cases)


def test_extract_first_code_returns_null_for_trailing_content(spark):
    suffixes = [",1", ',"x":1', "]", "}", "]}", " x"]
    check(
        spark,
        extract_first_code("x"),
        {'[{"code":"A"}]' + suffix: None for suffix in suffixes},
    )


def test_extract_first_code_preserves_numeric_formatting(spark):
    codes = ["250.00", "250.10", "250.1", "250", "-0.50"]
    check(
        spark,
        extract_first_code("x"),
        {f'[{{"code": {code} }}]': code for code in codes},
    )


def test_rejects_session_without_utf8_encoding(spark, monkeypatch):
    monkeypatch.setattr(session, "_keeps_accents", lambda spark: False)
    with pytest.raises(RuntimeError, match="UTF-8"):
        session.configure_session(spark)


def test_extract_first_code_matches_json_parser_on_single_character_edits(spark):
    # Mutate a synthetic coding at every character position.
    coding_json = '[{"system": "s", "code": "é1", "display": "a \\"b\\""}, {"system":"t","code":"2"}]'
    mutations = {
        coding_json[:position] + replacement + coding_json[position + delete_count :]
        for position in range(len(coding_json) + 1)
        for replacement in ("", '"', "\\", "\t", ",", "}", "x")
        for delete_count in (0, 1)
    }

    def parse_code(text):
        try:
            return json.loads(text)[0]["code"]
        except (ValueError, KeyError):
            return None

    check(
        spark, extract_first_code("x"), {text: parse_code(text) for text in mutations}
    )


def test_extract_first_code_handles_very_long_input(spark):
    coding_json = json.dumps(
        [{"system": "s", "code": "a", "display": '"' * 20_000}] * 20
    )
    check(
        spark, extract_first_code("x"), {coding_json: "a", coding(*"a" * 20_000): "a"}
    )
    check(
        spark,
        extract_first_code("x"),
        {"[" + ", ".join(['{"code": "a"}'] * 20_000) + "]": "a"},
    )


def test_datetime_parsing_preserves_local_time_and_rejects_partial_or_invalid_values(
    spark,
):
    invalid = [None, "", "2010", "2010-05", "2019-02-30", "0000-01-01"]
    invalid += ["2020-1-1", " 2020-01-01"]
    invalid += [
        "2020-01-01\n",
        "2020-01-01Z",
        "2020-01-01T10:00",
        "2020-01-01 10:00:00",
    ]
    invalid += [
        "2020-01-01T24:00:00",
        "2020-01-01T10:00:00.1234567",
        "2020-01-01T10:00:00+0100",
    ]
    cases = dict.fromkeys(invalid) | {
        "2020-02-29": datetime(2020, 2, 29),
        "2020-12-31T23:28:43-06:00": datetime(2020, 12, 31, 23, 28, 43),
        "2021-03-14T02:30:00.120Z": datetime(2021, 3, 14, 2, 30, 0, 120_000),
    }
    check(spark, times.parse_timestamp_ntz("x"), cases)
    check(
        spark,
        times.parse_local_date("x"),
        {text: ts and ts.date() for text, ts in cases.items()},
    )


def test_time_of_day_has_no_trailing_zeros(spark):
    cases = {
        datetime(2020, 1, 1): "00:00:00",
        datetime(2020, 1, 1, 18, 28, 40, 120_000): "18:28:40.12",
    }
    check(spark, times.format_time_of_day("x"), cases, "TIMESTAMP_NTZ")


def test_instant_conversion_round_trips_across_dst_transitions(spark):
    dst_gap = datetime(2021, 3, 14, 2, 30, 0, 1)
    dst_overlap = datetime(2021, 11, 7, 1, 30)
    timestamps = [dst_gap, dst_overlap, datetime(1960, 1, 1)]
    df = create_small_dataframe(spark, zip(timestamps), "x TIMESTAMP_NTZ")
    round_trip = df.select(times.from_instant(times.to_instant("x")))
    assert [row[0] for row in round_trip.collect()] == timestamps


def test_parse_yyyymmdd(spark):
    cases = {20991231: date(2099, 12, 31)} | dict.fromkeys(
        [20190229, 2020011, -2020101, None]
    )
    check(spark, times.parse_yyyymmdd("x"), cases, "INT")


def test_age_for_leap_day_birth_increments_on_march_1_in_non_leap_years(spark):
    age = times.age_in_years(lit(date(2016, 2, 29)), "x")
    check(
        spark,
        age,
        {date(2017, 2, 28): 0, date(2017, 3, 1): 1, date(2020, 2, 29): 4},
        "DATE",
    )


def test_maps_concept_ids_and_strips_uuid_prefix(spark):
    genders = {"MALE": 8507, "Female": 8532, "male ": 0, "male\n": 0, None: 0}
    check(spark, gender_concept("x"), genders)
    check(
        spark,
        status_concept("x"),
        {"active": 9181, "resolved": 37109701, "Active": 0, None: 0},
    )
    check(
        spark,
        strip_uuid_prefix("x"),
        {"urn:uuid:urn:uuid:a": "a", "URN:UUID:a": "URN:UUID:a", None: None},
    )
