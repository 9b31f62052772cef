"""Test column discovery and value extraction for flattened JSON."""

import pandas as pd
import pytest
from pyspark.sql.types import StringType

from chartloom.operators import flatten
from chartloom.operators.resources import with_document
from tests.builders import make_source_df, landed


def create_landed_objects_df(spark, *resources):
    rows = [
        landed(f"B{n % 2}/patient/{n}.json", resource)
        for n, resource in enumerate(resources)
    ]
    return with_document(make_source_df(spark, "landed_objects", rows), "resource_json")


def collect_flattened_rows(objects):
    columns = flatten.discover_columns(objects).columns
    df = objects.select(
        *[column.value(StringType()).alias(column.name) for column in columns]
    )
    return [
        {k: v for k, v in row.asDict().items() if v is not None} for row in df.collect()
    ]


def test_column_names_match_pandas_at_any_depth(spark):
    resources = [
        {"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": {"J": "deep"}}}}}}}}}},
        {
            "a": "scalar",
            "empty": {},
            "hollow": {"inside": {}},
            "none": None,
            "list": [{"x": 1}],
        },
        {"with.dot": {"it's": 1}, "with space": True},
    ]
    expected = {
        name.replace(".", "_").lower() for name in pd.json_normalize(resources).columns
    }
    columns = flatten.discover_columns(
        create_landed_objects_df(spark, *resources)
    ).columns
    assert {column.name for column in columns} == expected


def test_flattens_field_with_mixed_scalar_array_and_object_values(spark):
    objects = create_landed_objects_df(
        spark, {"a": "{x}"}, {"a": [1]}, {"a": {"b": 2}}, {"a": None}, "{made up"
    )
    assert collect_flattened_rows(objects) == [
        {"a": "{x}"},
        {"a": "[1]"},
        {"a_b": "2"},
        {},
        {},
    ]
    columns = flatten.discover_columns(objects).columns
    actual = [(c.name, c.kind, c.filled_objects, c.batches) for c in columns]
    assert actual == [("a", "json", 2, 2), ("a_b", "scalar", 1, 1)]


def test_excluded_columns_are_dropped_by_exact_name_only(spark):
    text = {"status": "s", "div": "d", "other": "kept"}
    objects = create_landed_objects_df(
        spark, {"extension": [], "identifier": {"value": "kept"}, "text": text}
    )
    assert collect_flattened_rows(objects) == [
        {"identifier_value": "kept", "text_other": "kept"}
    ]


def test_colliding_paths_count_each_object_once(spark):
    objects = create_landed_objects_df(
        spark, {"a_b": "1", "a": {"B": "1"}}, {"A.b": "2"}
    )
    (column,) = flatten.discover_columns(objects).columns
    assert (column.name, len(column.paths), column.filled_objects) == ("a_b", 3, 2)
    assert collect_flattened_rows(objects) == [{"a_b": "1"}, {"a_b": "2"}]


@pytest.mark.parametrize("surplus", [0, 1])
def test_column_limit_applies_per_batch(spark, surplus):
    wide = {f"key{n}": n for n in range(flatten.MAX_COLUMNS + surplus)}
    result = flatten.discover_columns(
        create_landed_objects_df(spark, wide, {"sound": 1}), known_names=["key7"]
    )
    assert result.overflowing_batches == ["B0"] * surplus
    assert {column.name for column in result.columns} == {
        "sound",
        *(["key7"] if surplus else wide),
    }
