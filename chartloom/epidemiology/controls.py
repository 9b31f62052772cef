"""Stratified case-control matching for all condition codes at once.

Enumerating every candidate control would require a cross join of codes and patients. Instead, the
patients in each stratum are assigned to slots once, in random order, and each code probes those
slots with its own offset and stride. A prime modulus guarantees that a probe sequence never
repeats a slot. The number of probes depends on the code's cases and diagnosed patients in the
stratum, so the cost scales with the number of diagnoses.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from chartloom.operators.intervals import join_days_to_intervals
from chartloom.operators.keyed import rank_by_hash
from chartloom.operators.records import condition_rows, latest_patients
from chartloom.session import get_shuffle_partitions
from chartloom.sources.scratch import materialize, create_small_dataframe

_STRATUM_COLUMNS = ["gender_concept_id", "year_of_birth"]
_MATCH_KEYS = ["code", *_STRATUM_COLUMNS]
_STEPS_PER_ROW = 4096


def match_cases_to_controls(
    cases: DataFrame,
    raw_conditions: DataFrame,
    raw_patients: DataFrame,
    lookback_days: int,
    seed: int,
) -> DataFrame:
    """Match each confirmed case of a known patient to a control by gender and year of birth.

    Controls are sampled without replacement for each code, from patients who never had that code.
    `control_id` is null if no eligible control remains. `control_prior_codes` counts the control's
    distinct codes in the lookback window before the case's index date.
    """

    def seeded_hash(salt: str, *cols: str) -> Column:
        return xxhash64(lit(f"{seed}:{salt}"), *cols)

    patients = (
        latest_patients(raw_patients, "gender_concept_id", "birth_date")
        .selectExpr(
            "person_id", "gender_concept_id", "year(birth_date) AS year_of_birth"
        )
        .dropna()
    )
    patient_slots = materialize(
        rank_by_hash(
            patients, _STRATUM_COLUMNS, seeded_hash("seat", "person_id"), "seat"
        )
    )
    conditions = condition_rows(raw_conditions, "person_id", "code", "start_date")
    onsets = materialize(conditions.distinct())
    diagnosed = (
        onsets.select("person_id", "code").distinct().join(patient_slots, "person_id")
    )
    cases = cases.join(patient_slots.drop("seat"), "person_id")
    ranked_cases = rank_by_hash(
        cases, _MATCH_KEYS, seeded_hash("case", "code", "person_id"), "turn"
    )

    case_counts = (
        ranked_cases.select(_MATCH_KEYS)
        .groupBy(_MATCH_KEYS)
        .count()
        .toDF(*_MATCH_KEYS, "cases")
    )
    probe_params = case_counts.join(
        diagnosed.groupBy(_MATCH_KEYS).count(), _MATCH_KEYS
    ).join(_compute_stratum_moduli(patient_slots), _STRATUM_COLUMNS)
    eligible_controls = (
        _generate_candidate_slots(
            probe_params,
            seeded_hash("start", *_MATCH_KEYS),
            seeded_hash("stride", *_MATCH_KEYS),
        )
        .join(diagnosed, [*_MATCH_KEYS, "seat"], "left_anti")
        .join(
            patient_slots.withColumnRenamed("person_id", "control_id"),
            [*_STRATUM_COLUMNS, "seat"],
        )
    )
    ranked_controls = rank_by_hash(
        eligible_controls,
        _MATCH_KEYS,
        seeded_hash("control", "code", "control_id"),
        "turn",
    )
    pairs = materialize(
        ranked_cases.join(ranked_controls, [*_MATCH_KEYS, "turn"], "left")
    )
    return _with_control_history(pairs, onsets, lookback_days).select(
        *["code", "person_id", "index_date", "prior_codes", *_STRATUM_COLUMNS],
        *["control_id", "control_prior_codes"],
    )


def _compute_stratum_moduli(patient_slots: DataFrame) -> DataFrame:
    """Return each stratum's size (`seats`) and the smallest prime at least that large (`ring`).

    There are few strata, so their sizes are safe to collect to the driver.
    """

    def is_prime(number: int) -> bool:
        return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))

    sizes = patient_slots.groupBy(_STRATUM_COLUMNS).count().collect()
    moduli = [
        (*row, next(filter(is_prime, itertools.count(max(2, row[-1])))))
        for row in sizes
    ]
    schema = "gender_concept_id INT, year_of_birth INT, seats BIGINT, ring BIGINT"
    return create_small_dataframe(patient_slots.sparkSession, moduli, schema)


def _generate_candidate_slots(
    probe_params: DataFrame, offset: Column, stride: Column
) -> DataFrame:
    """Generate slots per code and stratum to cover `cases`, plus all diagnosed and empty slots."""
    last_step = expr("least(ring, cases + count + ring - seats) - 1")
    modulus = col("ring")
    chunk_start = col("first_step")
    step = explode(
        sequence(chunk_start, least(last_step, chunk_start + _STEPS_PER_ROW - 1))
    )
    slot = (
        pmod(offset, modulus) + (1 + pmod(stride, modulus - 1)) * col("step")
    ) % modulus
    chunk_starts = explode(sequence(lit(0), last_step, lit(_STEPS_PER_ROW)))
    return (
        probe_params.withColumn("first_step", chunk_starts)
        .repartition(
            get_shuffle_partitions(probe_params.sparkSession),
            *_MATCH_KEYS,
            "first_step",
        )
        .withColumn("step", step)
        .select(*_MATCH_KEYS, slot.alias("seat"))
    )


def _with_control_history(
    pairs: DataFrame, onsets: DataFrame, lookback_days: int
) -> DataFrame:
    join_keys = ["control_id", "index_date"]
    lookback_bounds = (
        f"index_date - {lookback_days} AS first_day",
        "index_date - 1 AS last_day",
    )
    intervals = (
        pairs.select(join_keys).dropna().distinct().selectExpr("*", *lookback_bounds)
    )
    onset_days = onsets.dropna().toDF("control_id", "code", "day")
    counts = (
        join_days_to_intervals(onset_days, intervals, "control_id", lookback_days)
        .groupBy(join_keys)
        .agg(count_distinct("code").alias("codes"))
    )
    prior_code_count = when(isnotnull("control_id"), zeroifnull("codes"))
    return pairs.join(counts, join_keys, "left").withColumn(
        "control_prior_codes", prior_code_count
    )
