"""Queries that train and apply the models on the source tables in `data`.

Predictive models are trained on records before a cutoff and score those after it, so their output
can be used for out-of-time evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartloom.learning import (
    burden,
    forecasts,
    risk,
    segments,
    suggestions,
    text_codes,
)
from chartloom.sources.snapshot import RECENT_LOADS_FROM, Data, read_tables

_RAW_TABLES = ("raw_conditions", "raw_patients")


def code_from_text(
    spark: SparkSession, data: Data, learn_before: date = RECENT_LOADS_FROM
) -> DataFrame:
    """Predict a code from the free text of each recently loaded or uncoded condition."""
    return text_codes.predict_codes_from_text(
        *read_tables(spark, data, "raw_conditions"), learn_before
    )


def lasting_condition_risk(
    spark: SparkSession,
    data: Data,
    learn_before: date = date(2023, 1, 1),
    threshold_days: int = 90,
) -> DataFrame:
    """Predict at diagnosis whether a condition will persist longer than `threshold_days`."""
    return risk.predict_persistence_risk(
        *read_tables(spark, data, *_RAW_TABLES), learn_before, threshold_days
    )


def next_year_burden(spark: SparkSession, data: Data, year: int = 2024) -> DataFrame:
    """Predict how many conditions each child will have in `year`, for care planning."""
    return burden.predict_condition_burden(
        *read_tables(spark, data, *_RAW_TABLES), year
    )


def monthly_case_forecast(
    spark: SparkSession, data: Data, year: int = 2024
) -> DataFrame:
    """Forecast each condition's monthly cases in `year` from its trend and seasonality."""
    return forecasts.forecast_monthly_cases(
        *read_tables(spark, data, "raw_conditions"), year
    )


def patient_segments(
    spark: SparkSession, data: Data, num_segments: int = 8
) -> DataFrame:
    """Cluster patients into segments with similar diagnosis profiles."""
    return segments.segment_by_diagnoses(
        *read_tables(spark, data, "raw_conditions"), num_segments
    )


def next_condition_suggestions(
    spark: SparkSession,
    data: Data,
    learn_before: date = date(2024, 1, 1),
    places: int = 5,
) -> DataFrame:
    """Rank each patient's most likely new diagnoses based on similar patient histories."""
    (conditions,) = read_tables(spark, data, "raw_conditions")
    return suggestions.recommend_next_codes(conditions, learn_before, places)
