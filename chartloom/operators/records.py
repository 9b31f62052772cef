"""Narrow, typed projections of the raw tables that all reports are built on."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, count, expr, sort_array

from chartloom.functions.clinical import (
    strip_uuid_prefix,
    extract_first_code,
    gender_concept,
)
from chartloom.functions.documents import JsonPath
from chartloom.functions.times import parse_local_date
from chartloom.operators.keyed import last_per_key
from chartloom.operators.projection import select_once

# Among rows with the same id, the one that sorts last by these columns is the latest version.
LOAD_ORDER = ("load_date", "batch_name")

_CONDITION_FIELDS: Mapping[str, Callable[[], Column]] = {
    "person_id": lambda: strip_uuid_prefix("subject_reference"),
    "code": lambda: extract_first_code("code_coding"),
    "start_date": lambda: parse_local_date("onsetdatetime"),
    "end_date": lambda: parse_local_date("abatementdatetime"),
}
_PATIENT_FIELDS: Mapping[str, Callable[[], Column]] = {
    "birth_date": lambda: parse_local_date("birthdate"),
    "death_date": lambda: parse_local_date("deceaseddatetime"),
    "gender_concept_id": lambda: gender_concept("gender"),
    "main_name": lambda: JsonPath.parse("name")
    .at(0)
    .cast("struct<given:array<string>,family:string>"),
    "home": lambda: (
        JsonPath.parse("address")
        .at(0)
        .cast("struct<line:array<string>,city:string,state:string,postalCode:string>")
    ),
}


def condition_rows(
    raw_conditions: DataFrame, *col_names: str, **extra_cols: Column
) -> DataFrame:
    """Select the given raw columns or derived fields from every raw condition row.

    The derived fields are `person_id`, `code`, `start_date` and `end_date`.
    """
    return _select_fields(raw_conditions, _CONDITION_FIELDS, col_names, extra_cols)


def patient_rows(
    raw_patients: DataFrame, *col_names: str, **extra_cols: Column
) -> DataFrame:
    """Select the given raw columns or derived fields from every raw patient row.

    The derived fields are `birth_date`, `death_date`, `gender_concept_id`, and the first listed
    name and address as the structs `main_name` and `home`.
    """
    return _select_fields(raw_patients, _PATIENT_FIELDS, col_names, extra_cols)


def latest_conditions(
    raw_conditions: DataFrame, *col_names: str, **extra_cols: Column
) -> DataFrame:
    """Return the latest version of each condition.

    The result has `id`, `load_date`, `batch_name` and the requested columns.
    """
    versions = condition_rows(
        raw_conditions, "id", *LOAD_ORDER, *col_names, **extra_cols
    )
    return last_per_key(versions, ["id"], LOAD_ORDER)


def latest_patients(
    raw_patients: DataFrame, *col_names: str, **extra_cols: Column
) -> DataFrame:
    """Return the latest version of each patient.

    The result has `person_id`, `load_date`, `batch_name` and the requested columns.
    """
    versions = patient_rows(raw_patients, "id", *LOAD_ORDER, *col_names, **extra_cols)
    return last_per_key(versions, ["id"], LOAD_ORDER).withColumnRenamed(
        "id", "person_id"
    )


def home_area_columns() -> list[Column]:
    """Return `state` and `city` from `home`, trimmed and uppercased; UNKNOWN if null or blank."""
    return [
        expr(f"coalesce(nullif(upper(trim(home.{field})), ''), 'UNKNOWN')").alias(field)
        for field in ("state", "city")
    ]


def select_condition_person_ids(raw_conditions: DataFrame) -> DataFrame:
    """Select `person_id` from every raw row, as a single-column scan for detecting key skew."""
    return raw_conditions.select(_CONDITION_FIELDS["person_id"]().alias("person_id"))


def person_codes(raw_conditions: DataFrame) -> DataFrame:
    """Return distinct (`person_id`, `code`) pairs. Code cardinality bounds the rows per person."""
    return condition_rows(raw_conditions, "person_id", "code").dropna().distinct()


def collect_code_sets(conditions: DataFrame) -> DataFrame:
    """Return one row per `person_id` with a sorted array of their distinct `codes`.

    Sets are partially aggregated before the shuffle, and their size is bounded by the number of
    distinct codes, regardless of how many rows a person has.
    """
    valid_df = conditions.dropna(subset=["person_id", "code"])
    return valid_df.groupBy("person_id").agg(
        sort_array(collect_set("code")).alias("codes")
    )


def count_code_occurrences(raw_conditions: DataFrame) -> DataFrame:
    """Count the `occurrences` of each non-null `code`, including duplicate rows."""
    codes = condition_rows(raw_conditions, "code").dropna()
    return codes.groupBy("code").agg(count("*").alias("occurrences"))


def _select_fields(
    raw_df: DataFrame,
    fields: Mapping[str, Callable[[], Column]],
    col_names: tuple[str, ...],
    extra_cols: Mapping[str, Column],
) -> DataFrame:
    derived = {name: fields[name]() for name in col_names if name in fields}
    return select_once(
        raw_df,
        *[name for name in col_names if name not in fields],
        **derived,
        **extra_cols,
    )
