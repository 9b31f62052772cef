"""The OMOP clinical model: persons, condition occurrences and concepts. No shuffles are required."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, lit, month, year

from chartloom.functions.clinical import (
    PROBLEM_LIST_CONCEPT,
    extract_first_code,
    gender_concept,
    status_concept,
)
from chartloom.functions.times import parse_yyyymmdd, format_time_of_day
from chartloom.operators.projection import select_once


def person_columns() -> list[Column]:
    """Return the person table's column expressions. Requires `id`, `gender` and `birth_date`."""
    return [
        col("id").alias("person_id"),
        gender_concept("gender").alias("gender_concept_id"),
        year("birth_date").alias("year_of_birth"),
        month("birth_date").alias("month_of_birth"),
        dayofmonth("birth_date").alias("day_of_birth"),
        col("birth_date"),
        col("gender").alias("gender_source_value"),
    ]


def persons(staged_patients: DataFrame) -> DataFrame:
    """Map each staged patient row to a person row."""
    return staged_patients.select(*person_columns())


def condition_occurrences(staged_conditions: DataFrame) -> DataFrame:
    """Map each staged condition row to a condition occurrence.

    The standard concept is left null (`map_condition_concepts` populates it). The status is derived
    from the diagnosis code, so it is 0 for real diagnoses (`condition_status_counts` reads the
    clinical status). Downstream consumers of the published table depend on both behaviours.
    """
    with_code = select_once(
        staged_conditions, "*", code=extract_first_code("code_coding")
    )
    return with_code.select(
        col("id").alias("condition_occurrence_id"),
        col("subject_reference").alias("person_id"),
        lit(None).cast("bigint").alias("condition_concept_id"),
        col("onset_date_time").cast("date").alias("condition_start_date"),
        format_time_of_day("onset_date_time").alias("condition_start_date_time"),
        col("abatement_date_time").cast("date").alias("condition_end_date"),
        format_time_of_day("abatement_date_time").alias("condition_end_date_time"),
        lit(PROBLEM_LIST_CONCEPT).alias("condition_type_concept_id"),
        status_concept("code").alias("condition_status_concept_id"),
        col("code").alias("condition_source_value"),
    )


def concepts(seed: DataFrame) -> DataFrame:
    """Map each seed row to a concept, parsing its validity columns as dates."""
    validity_columns = ("valid_start_date", "valid_end_date")
    return seed.withColumns({name: parse_yyyymmdd(name) for name in validity_columns})
