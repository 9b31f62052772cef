"""Reporting marts built on the clinical model.

An occurrence is counted once per matching concept row and matching person row. This join fan-out
is never materialized: each side is pre-aggregated by join key and the counts are multiplied, which
avoids data skew from common codes or placeholder patients.

Condition code marts that are built together share one `compute_code_counts` result, passed as
`counts`. A mart built on its own computes only the aggregates it needs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_date,
    expr,
    lit,
    row_number,
    year,
)


def with_concept_names(
    code_counts: DataFrame, concepts: DataFrame, *count_columns: str
) -> DataFrame:
    """Left join concept names on `snomed_code`, scaling `count_columns` by each name's row count."""
    concept_names = concepts.groupBy(
        col("concept_code").alias("snomed_code"), "concept_name"
    ).agg(count("*").alias("concept_rows"))
    columns = code_counts.columns
    insert_index = columns.index("snomed_code") + 1
    return (
        code_counts.join(concept_names, "snomed_code", "left")
        .withColumns(
            {
                name: col(name) * expr("coalesce(concept_rows, 1)")
                for name in count_columns
            }
        )
        .select(*columns[:insert_index], "concept_name", *columns[insert_index:])
    )


def compute_code_counts(
    occurrences: DataFrame, concepts: DataFrame, persons: DataFrame
) -> DataFrame:
    """Compute the counts for all three code marts in one pass, by gender, code and concept name.

    `count` includes an occurrence once per matching person row. `patient_count` and
    `total_occurrences` attribute each person to one gender, so they are additive across genders.
    """
    person_code_counts = (
        _select_person_codes(occurrences).groupBy("person_id", "snomed_code").count()
    )
    person_genders = (
        persons.groupBy("person_id", col("gender_source_value").alias("gender"))
        .agg(count("*").alias("person_rows"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("person_id").orderBy("gender")),
        )
    )
    code_counts = (
        person_code_counts.join(person_genders, "person_id", "left")
        .groupBy("gender", "snomed_code")
        .agg(
            expr("sum(count * coalesce(person_rows, 1)) AS count"),
            expr("count(if(place > 1, NULL, person_id)) AS patient_count"),
            expr("sum(if(place > 1, 0, count)) AS total_occurrences"),
        )
    )
    return with_concept_names(code_counts, concepts, "count", "total_occurrences")


def code_summary(
    occurrences: DataFrame, concepts: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Count occurrences per code. Null and unmatched codes are retained with a null name."""
    if counts is not None:
        return _aggregate_across_genders(
            counts, F.sum("total_occurrences").alias("count")
        )
    code_counts = _select_person_codes(occurrences).groupBy("snomed_code").count()
    return with_concept_names(code_counts, concepts, "count")


def code_prevalence(
    occurrences: DataFrame, concepts: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return the exact distinct person count and total occurrences for each code."""
    if counts is not None:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("patient_count", "total_occurrences")
        ]
        return _aggregate_across_genders(counts, *sum_exprs)
    code_counts = (
        _select_person_codes(occurrences)
        .groupBy("snomed_code")
        .agg(
            count_distinct("person_id").alias("patient_count"),
            count("*").alias("total_occurrences"),
        )
    )
    return with_concept_names(code_counts, concepts, "total_occurrences")


def codes_by_gender(
    occurrences: DataFrame,
    concepts: DataFrame,
    persons: DataFrame,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Count occurrences by source gender value and code. Unmatched persons have a null gender."""
    if counts is None:
        counts = compute_code_counts(occurrences, concepts, persons)
    return counts.select("gender", "snomed_code", "concept_name", "count")


def demographics(persons: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each person row with its age in calendar years on `as_of` (default: today)."""
    as_of_year = lit(as_of.year) if as_of else year(current_date())
    age = as_of_year - col("year_of_birth")
    return persons.select(
        "person_id", "gender_source_value", "year_of_birth", age.alias("age")
    )


def age_distribution(persons: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count person rows by age, including null ages."""
    return (
        demographics(persons, as_of)
        .groupBy("age")
        .agg(count("*").alias("patient_count"))
    )


def _aggregate_across_genders(counts: DataFrame, *agg_exprs: Column) -> DataFrame:
    return counts.groupBy("snomed_code", "concept_name").agg(*agg_exprs)


def _select_person_codes(occurrences: DataFrame) -> DataFrame:
    return occurrences.selectExpr("person_id", "condition_source_value AS snomed_code")
