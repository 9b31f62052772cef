"""Rate, timeline and cohort queries over the source tables in `data`."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartloom.epidemiology import (
    care,
    controls,
    corrected,
    estimates,
    rates,
    signals,
    timelines,
)
from chartloom.models.measurements import Observations
from chartloom.sources.snapshot import Data, read_tables, resolve_report_date
from chartloom.sources.warehouse import stored

logger = logging.getLogger(__name__)

_RAW_TABLES = ("raw_conditions", "raw_patients")


def condition_status_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count conditions by code and clinical status, such as active or resolved."""
    return rates.count_by_status(*read_tables(spark, data, "raw_conditions"))


def corrected_prevalence(spark: SparkSession, data: Data) -> DataFrame:
    """Count children per standard concept, merging linked ids and dropping reloads and retractions."""
    tables = read_tables(spark, data, *_RAW_TABLES, "concept", "concept_relationship")
    return corrected.count_children_per_concept(*tables)


def prevalence_cube(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write each code's prevalence by gender and age band, with all subtotals."""
    as_of = resolve_report_date(spark, data, as_of)
    cube = rates.compute_rates_by_gender_and_age(
        *read_tables(spark, data, *_RAW_TABLES), as_of
    )
    return stored(cube, "prevalence_cube", output_dir)


def prevalence_by_city(
    spark: SparkSession, data: Data, min_cases: int = 11
) -> DataFrame:
    """Compute prevalence by home city, suppressing small counts that could identify a child."""
    return rates.compute_rates_by_city(
        *read_tables(spark, data, *_RAW_TABLES), min_cases
    )


def provider_standardized_ratios(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each provider's observed-to-expected case ratios, standardized by age and gender."""
    return rates.compute_standardized_ratios(*read_tables(spark, data, *_RAW_TABLES))


def top_conditions_by_onset_age(
    spark: SparkSession, data: Data, places: int = 10
) -> DataFrame:
    """Return the most common conditions at each age of onset."""
    return rates.get_top_codes_by_age(
        *read_tables(spark, data, *_RAW_TABLES, "concept"), places
    )


def yearly_incidence(
    spark: SparkSession, data: Data, as_of: date | None = None
) -> DataFrame:
    """Compute yearly incidence per code as first diagnoses over the population at risk."""
    as_of = resolve_report_date(spark, data, as_of)
    return rates.compute_incidence(*read_tables(spark, data, *_RAW_TABLES), as_of)


def monthly_active_patients(
    spark: SparkSession, data: Data, as_of: date | None = None
) -> DataFrame:
    """Count the patients who have each condition on the first day of every month."""
    as_of = resolve_report_date(spark, data, as_of)
    return timelines.compute_monthly_census(
        *read_tables(spark, data, "raw_conditions"), as_of
    )


def unusual_case_months(
    spark: SparkSession,
    data: Data,
    as_of: date | None = None,
    baseline_years: int = 5,
    min_cases: int = 5,
    min_z: float = 3.0,
) -> DataFrame:
    """Detect months when a condition's cases far exceed the seasonal baseline of prior years."""
    as_of = resolve_report_date(spark, data, as_of)
    (conditions,) = read_tables(spark, data, "raw_conditions")
    return signals.detect_excess_case_months(
        conditions, as_of, baseline_years, min_cases, min_z
    )


def observation_periods(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    as_of: date | None = None,
    max_gap_days: int = 548,
) -> DataFrame:
    """Write each patient's observation periods, for use as study denominators."""
    as_of = resolve_report_date(spark, data, as_of)
    *raw_dfs, bundles, visits = read_tables(
        spark, data, *_RAW_TABLES, "bundle_files", "visit_files"
    )
    files = bundles.select("bundle_json").union(visits.select("bundle_json"))
    periods = timelines.build_observation_periods(*raw_dfs, files, as_of, max_gap_days)
    return stored(periods, "observation_period", output_dir)


def condition_eras(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    max_gap_days: int = 30,
) -> DataFrame:
    """Write condition eras, merging a person's occurrences of a condition across short gaps."""
    eras = timelines.build_condition_eras(
        *read_tables(spark, data, "raw_conditions"), max_gap_days
    )
    return stored(eras, "condition_era", output_dir)


def time_to_resolution(
    spark: SparkSession, data: Data, after_days: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Estimate each condition's unresolved fraction over time, treating open cases as censored."""
    return timelines.estimate_unresolved_fraction(
        *read_tables(spark, data, "raw_conditions"), after_days
    )


def patient_condition_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Return one row per patient summarizing their conditions across providers."""
    return timelines.build_patient_summaries(*read_tables(spark, data, *_RAW_TABLES))


def confirmed_case_cohorts(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    confirm_days: tuple[int, int] = (30, 365),
    lookback_days: int = 365,
) -> DataFrame:
    """Write a cohort per condition of patients whose first diagnosis is confirmed by a second."""
    (conditions,) = read_tables(spark, data, "raw_conditions")
    cases = timelines.find_confirmed_cases(conditions, confirm_days, lookback_days)
    return stored(cases, "confirmed_case_cohort", output_dir)


def matched_controls(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    confirm_days: tuple[int, int] = (30, 365),
    lookback_days: int = 365,
    seed: int = 0,
) -> DataFrame:
    """Sample a matched control without the condition for each confirmed case and write the pairs."""
    conditions, patients = read_tables(spark, data, *_RAW_TABLES)
    cases = timelines.find_confirmed_cases(conditions, confirm_days, lookback_days)
    pairs = controls.match_cases_to_controls(
        cases, conditions, patients, lookback_days, seed
    )
    pairs = stored(pairs, "matched_control", output_dir)
    if unmatched_count := pairs.filter("control_id IS NULL").count():
        logger.warning("no control was left for %d cases", unmatched_count)
    return pairs


def hospital_stays(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    readmission_days: int = 30,
) -> DataFrame:
    """Write hospital stays merged across providers, with length of stay and a readmission flag."""
    stays = care.build_inpatient_stays(
        *read_tables(spark, data, "visit_files"), readmission_days
    )
    return stored(stays, "hospital_stay", output_dir)


def lab_results_at_diagnosis(
    spark: SparkSession, data: Data, lookback_days: int = 30
) -> DataFrame:
    """Summarize lab results, including out-of-range values, at each condition's first diagnosis."""
    table_names = ("raw_conditions", "visit_files", "concept")
    conditions, files, concepts = read_tables(spark, data, *table_names)
    measurements = Observations(files).measurements(concepts)
    return care.summarize_results_at_diagnosis(conditions, measurements, lookback_days)


def approx_condition_prevalence(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate distinct patients per condition, for dashboards over very large tables."""
    return estimates.estimate_prevalence(
        *read_tables(spark, data, "raw_conditions", "concept")
    )


def approx_patient_rollup(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per provider, per year and overall from stored HLL sketches."""
    sketches = estimates.build_patient_sketches(
        *read_tables(spark, data, "raw_conditions")
    )
    return estimates.roll_up_sketches(stored(sketches, "patient_sketch", output_dir))


def approx_duration_quantiles(
    spark: SparkSession, data: Data, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute duration percentiles for each code's resolved conditions."""
    return estimates.compute_duration_quantiles(
        *read_tables(spark, data, "raw_conditions"), percents
    )
