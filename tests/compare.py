"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from chartloom.sources.schemas import SOURCE_SCHEMAS

# These columns hold reserialized JSON, so they must be compared by parsed value rather than text.
RESERIALIZED_JSON_COLUMNS = {
    "load_raw_patients": ("name", "address", "maritalstatus_coding"),
    "load_raw_conditions": ("clinicalstatus_coding", "code_coding"),
}


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, json_columns: Collection[str] = ()
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    (actual_rows, actual_floats), (expected_rows, expected_floats) = _split(
        actual, json_columns
    ), _split(expected, json_columns)
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert not (
        extra or missing
    ), f"surplus: {list(extra)[:3]}, missing: {list(missing)[:3]}"
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-12)


def _split(
    table: pa.Table, json_columns: Collection[str]
) -> tuple[list[str], list[float]]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    rows = []
    for row in table.to_pylist():
        float_values = [row.pop(name) for name in float_columns]
        float_values = [math.inf if value is None else value for value in float_values]
        for name in json_columns:
            row[name] = row[name] and json.dumps(json.loads(row[name]), sort_keys=True)
        rows.append((repr(tuple(row.values())), float_values))
    rows.sort(key=lambda row: row[0])
    return [row_key for row_key, _ in rows], [
        value for _, float_values in rows for value in float_values
    ]
