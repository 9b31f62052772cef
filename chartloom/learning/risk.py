"""Predict at diagnosis whether a condition will persist."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    expr,
    get,
    isnull,
    lit,
    log,
    pmod,
    quarter,
    when,
    width_bucket,
)

from chartloom.functions.clinical import extract_first_code
from chartloom.functions.documents import JsonPath
from chartloom.functions.times import age_in_years
from chartloom.learning.classifier import fit_binary_classifier
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import (
    LOAD_ORDER,
    select_condition_person_ids,
    latest_conditions,
    latest_patients,
)
from chartloom.sources.scratch import materialize_with_metric

_FEATURES = ("code_log_odds", "severity", "kind", "season", "age_band", "gender")

# Pseudo-count for smoothing each code's rate toward the overall rate.
_PRIOR_CASES = 2
_NUM_FOLDS = 5


def predict_persistence_risk(
    raw_conditions: DataFrame,
    raw_patients: DataFrame,
    train_cutoff: date,
    threshold_days: int,
) -> DataFrame:
    """Train on conditions that start before `train_cutoff` and predict `risk` for the rest.

    Codes are target-encoded by their persistence rate. Training examples use out-of-fold rates to
    avoid target leakage.
    """
    cases = _get_labeled_cases(
        raw_conditions, raw_patients, train_cutoff, threshold_days
    )
    smoothed_rate_sql = (
        "(count_if(is_example AND lasted) + 1) / (count_if(is_example) + 2)"
    )
    cases, overall_rate = materialize_with_metric(cases, expr(smoothed_rate_sql))

    out_of_fold_rates = [
        expr(
            f"(count_if(fold != {fold} AND lasted) + {_PRIOR_CASES * overall_rate}D)"
            f" / (count_if(fold != {fold}) + {_PRIOR_CASES})"
        )
        for fold in range(_NUM_FOLDS + 1)
    ]
    code_rates = (
        cases.filter("is_example")
        .groupBy("code")
        .agg(array(*out_of_fold_rates).alias("rates"))
    )
    rate = coalesce(get("rates", "fold"), lit(overall_rate))
    encoded_cases = (
        Lookup(code_rates, "code")
        .join(cases)
        .withColumn("code_log_odds", F.round(log(rate / (1 - rate)), 1))
    )
    with_risk = fit_binary_classifier(
        encoded_cases.filter("is_example"), _FEATURES, "lasted", "risk"
    )
    scored = with_risk(encoded_cases.filter("NOT is_example"))
    return scored.selectExpr("id AS condition_occurrence_id", "lasted", "risk")


def _get_labeled_cases(
    raw_conditions: DataFrame,
    raw_patients: DataFrame,
    train_cutoff: date,
    threshold_days: int,
) -> DataFrame:
    """Return conditions with enough follow-up to be labeled, with their features at onset."""
    conditions = latest_conditions(
        raw_conditions,
        "person_id",
        "code",
        "start_date",
        "end_date",
        severity=extract_first_code("severity_coding"),
        kind=JsonPath.parse("category").at(0, "coding", 0, "code").text(),
    ).filter(
        expr("code IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)")
        & (datediff("load_date", "start_date") > threshold_days)
    )
    patients = latest_patients(raw_patients, "birth_date", "gender_concept_id").drop(
        *LOAD_ORDER
    )
    is_train = col("start_date") < lit(train_cutoff)
    is_persistent = isnull("end_date") | (
        datediff("end_date", "start_date") > threshold_days
    )
    age_band = width_bucket(
        age_in_years("birth_date", "start_date"), lit(0), lit(18), 6
    )
    return (
        Lookup(patients, "person_id")
        .join(conditions, "left", select_condition_person_ids(raw_conditions))
        .select(
            "id",
            "code",
            "severity",
            "kind",
            quarter("start_date").cast("string").alias("season"),
            age_band.cast("string").alias("age_band"),
            col("gender_concept_id").cast("string").alias("gender"),
            is_persistent.alias("lasted"),
            is_train.alias("is_example"),
            when(is_train, pmod(F.hash("id"), lit(_NUM_FOLDS)))
            .otherwise(_NUM_FOLDS)
            .alias("fold"),
        )
    )
