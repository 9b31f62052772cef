"""Dashboard metrics computed from bounded-size summaries to avoid shuffling person ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
    year,
)

from chartloom.models.marts import with_concept_names
from chartloom.operators.quantiles import day_quantiles
from chartloom.operators.records import condition_rows

# HyperLogLog with 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def estimate_prevalence(raw_conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Build the prevalence report with approximate distinct patients and exact occurrences."""
    code_counts = (
        condition_rows(raw_conditions, "code", "person_id")
        .groupBy(col("code").alias("snomed_code"))
        .agg(
            hll_sketch_estimate(_person_sketch()).alias("approx_patients"),
            count("*").alias("total_occurrences"),
        )
    )
    return with_concept_names(code_counts, concepts, "total_occurrences")


def build_patient_sketches(raw_conditions: DataFrame) -> DataFrame:
    """Return exact `occurrences` and an HLL `sketch` of person ids per batch and onset year."""
    return (
        condition_rows(raw_conditions, "batch_name", "person_id", "start_date")
        .dropna()
        .groupBy("batch_name", year("start_date").alias("onset_year"))
        .agg(count("*").alias("occurrences"), _person_sketch().alias("sketch"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge `build_patient_sketches` output by batch and year, by batch, by year and overall."""
    level = expr(
        "elt(int(grouping_id()) + 1, 'batch_year', 'batch', 'year', 'all') AS level"
    )
    return (
        sketches.cube("batch_name", "onset_year")
        .agg(
            level,
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients"),
        )
        .select("level", "batch_name", "onset_year", "occurrences", "approx_patients")
    )


def compute_duration_quantiles(
    raw_conditions: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute duration quantiles, in days, for each code's resolved conditions."""
    durations = (
        condition_rows(raw_conditions, "code", "start_date", "end_date")
        .filter("code IS NOT NULL AND end_date >= start_date")
        .withColumn("days", datediff("end_date", "start_date"))
    )
    return day_quantiles(durations, "code", percents, count="resolved")


def _person_sketch() -> Column:
    # Hash the ids first because the sketch would otherwise ignore empty strings.
    hashed_id = when(isnotnull("person_id"), xxhash64("person_id"))
    return hll_sketch_agg(hashed_id, _SKETCH_PRECISION)
