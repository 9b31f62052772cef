"""Prevalence and incidence among known patients, using each patient's latest record.

To avoid skew, conditions are deduplicated by person and code before the join to patients. Even a
placeholder patient with a third of all rows then contributes at most one row per code.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from chartloom.functions.clinical import (
    extract_first_code,
    gender_label,
    status_concept,
)
from chartloom.functions.times import age_in_years
from chartloom.operators.keyed import top_per_key
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import (
    select_condition_person_ids,
    condition_rows,
    home_area_columns,
    latest_patients,
    person_codes,
)
from chartloom.vocabulary.links import filter_condition_concepts


def count_by_status(raw_conditions: DataFrame) -> DataFrame:
    """Count all rows and rows with an end date by code and status, with each status's share."""
    status = extract_first_code("clinicalstatus_coding")
    counts = (
        condition_rows(raw_conditions, "code", "end_date", status=status)
        .groupBy(
            expr("code AS snomed_code"),
            status_concept("status").alias("status_concept_id"),
        )
        .agg(count("*").alias("occurrences"), count("end_date").alias("with_end"))
    )
    code_total = F.sum("occurrences").over(Window.partitionBy("snomed_code"))
    return counts.withColumn("share", col("occurrences") / code_total)


def compute_rates_by_gender_and_age(
    raw_conditions: DataFrame, raw_patients: DataFrame, as_of: date
) -> DataFrame:
    """Compute cases, population and rate per code, gender and age band; 'all' marks a subtotal.

    Each patient belongs to exactly one group, so subtotals are sums of the finest-grained counts.
    """
    age = as_of.year - year("birth_date")
    age_band = (
        when(age >= 15, "15+")
        .when(age >= 10, "10-14")
        .when(age >= 5, "5-9")
        .when(age >= 0, "0-4")
        .otherwise("unknown")
    )
    patients = latest_patients(raw_patients, "gender_concept_id", "birth_date").select(
        "person_id",
        gender_label("gender_concept_id").alias("gender"),
        age_band.alias("age_band"),
    )
    group_cols = ["gender", "age_band"]

    def with_subtotals(counts: DataFrame, measure: str, *fixed_cols: str) -> DataFrame:
        grouping_sets = [
            [*fixed_cols, *cols] for cols in (group_cols, ["gender"], ["age_band"], [])
        ]
        totals = counts.groupingSets(grouping_sets, *fixed_cols, *group_cols).agg(
            F.sum(measure).alias(measure)
        )
        return totals.fillna("all", group_cols)

    cases, population = _count_cases_and_population(
        raw_conditions, patients, group_cols
    )
    return (
        with_subtotals(cases, "cases", "code")
        .join(with_subtotals(population, "population"), group_cols)
        .selectExpr(
            "code", *group_cols, "cases", "population", "cases / population AS rate"
        )
    )


def compute_rates_by_city(
    raw_conditions: DataFrame, raw_patients: DataFrame, min_cases: int
) -> DataFrame:
    """Compute prevalence per home city and code.

    Counts below `min_cases` are suppressed because they could identify a child.
    """
    group_cols = ["state", "city"]
    patients = latest_patients(raw_patients, "home").select(
        "person_id", *home_area_columns()
    )
    cases, population = _count_cases_and_population(
        raw_conditions, patients, group_cols
    )
    unsuppressed_cases = when(col("cases") >= min_cases, col("cases"))
    return cases.join(population, group_cols).select(
        *group_cols,
        "code",
        "population",
        unsuppressed_cases.alias("cases"),
        (unsuppressed_cases / col("population")).alias("rate"),
        unsuppressed_cases.isNull().alias("suppressed"),
    )


def compute_standardized_ratios(
    raw_conditions: DataFrame, raw_patients: DataFrame
) -> DataFrame:
    """Compute observed/expected cases per provider and code, adjusted for birth year and gender."""
    stratum = struct(year("birth_date"), "gender_concept_id")
    patients = latest_patients(raw_patients, "birth_date", "gender_concept_id").select(
        "person_id", "batch_name", stratum.alias("stratum")
    )
    cases, population = _count_cases_and_population(
        raw_conditions, patients, ["batch_name", "stratum"]
    )
    stratum_populations = population.groupBy("stratum").agg(
        F.sum("population").alias("stratum_size"),
        collect_list(struct("batch_name", "population")).alias("providers"),
    )
    expected = (
        cases.groupBy("stratum", "code")
        .agg(F.sum("cases").alias("cases"))
        .join(stratum_populations, "stratum")
        .selectExpr("code", "cases / stratum_size AS share", "inline(providers)")
        .selectExpr(
            "batch_name", "code", "0L AS observed", "share * population AS expected"
        )
    )
    observed = cases.selectExpr(
        "batch_name", "code", "cases AS observed", "0D AS expected"
    )
    # Zero-fill so that every provider appears under every code, even with no expected cases.
    providers = population.agg(collect_set("batch_name")).scalar()
    zero_counts = (
        cases.select("code")
        .distinct()
        .withColumn("providers", providers)
        .selectExpr(
            "explode(providers) AS batch_name",
            "code",
            "0L AS observed",
            "0D AS expected",
        )
    )
    return (
        expected.union(observed)
        .union(zero_counts)
        .groupBy("batch_name", "code")
        .agg(F.sum("observed").alias("observed"), F.sum("expected").alias("expected"))
        .withColumn("ratio", try_divide("observed", "expected"))
    )


def get_top_codes_by_age(
    raw_conditions: DataFrame, raw_patients: DataFrame, concepts: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` codes by distinct patients for each onset age, in completed years."""
    conditions = condition_rows(
        raw_conditions, "person_id", "code", "start_date"
    ).dropna()
    counts = (
        Lookup(_get_birth_dates(raw_patients), "person_id")
        .join(conditions, "inner", select_condition_person_ids(raw_conditions))
        .filter("start_date >= birth_date")
        .groupBy(age_in_years("birth_date", "start_date").alias("onset_age"), "code")
        .agg(count_distinct("person_id").alias("patients"))
    )
    min_concept_name = F.min("concept_name").alias("concept_name")
    concept_names = (
        filter_condition_concepts(concepts).groupBy("code").agg(min_concept_name)
    )
    return (
        top_per_key(counts, ["onset_age"], [desc("patients"), "code"], top_n, "place")
        .join(concept_names, "code", "left")
        .select("onset_age", "place", "code", "concept_name", "patients")
    )


def compute_incidence(
    raw_conditions: DataFrame, raw_patients: DataFrame, as_of: date
) -> DataFrame:
    """Compute the incidence of first diagnoses per code and year.

    The population at risk is all patients born by that year with no earlier diagnosis of the code.
    """
    birth_date_lookup = Lookup(_get_birth_dates(raw_patients), "person_id")
    conditions = condition_rows(
        raw_conditions, "person_id", "code", "start_date"
    ).dropna()
    new_cases = (
        birth_date_lookup.join(
            conditions, "inner", select_condition_person_ids(raw_conditions)
        )
        .filter(col("start_date").between(col("birth_date"), as_of))
        .groupBy("person_id", "code")
        .agg(year(F.min("start_date")).alias("onset_year"))
        .groupBy("code", "onset_year")
        .agg(count("*").alias("new_cases"))
    )
    cumulative_births = (
        birth_date_lookup.rows.groupBy(year("birth_date").alias("birth_year"))
        .count()
        .filter(col("birth_year") <= as_of.year)
        .withColumn("onset_year", explode(sequence("birth_year", lit(as_of.year))))
        .groupBy("onset_year")
        .agg(F.sum("count").alias("born"))
    )
    cumulative_cases = F.sum("new_cases").over(
        Window.partitionBy("code").orderBy("onset_year")
    )
    return (
        new_cases.join(cumulative_births, "onset_year")
        .withColumn("at_risk", col("born") - cumulative_cases + col("new_cases"))
        .selectExpr(
            *new_cases.columns, "at_risk", "1000 * new_cases / at_risk AS rate_per_1000"
        )
    )


def _get_birth_dates(raw_patients: DataFrame) -> DataFrame:
    return (
        latest_patients(raw_patients, "birth_date")
        .select("person_id", "birth_date")
        .dropna()
    )


def _count_cases_and_population(
    raw_conditions: DataFrame, patients: DataFrame, group_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the `cases` per patient group and code, and the `population` per group."""
    diagnosed = person_codes(raw_conditions).join(patients, "person_id")
    return (
        diagnosed.groupBy(*group_cols, "code").agg(count("*").alias("cases")),
        patients.groupBy(*group_cols).agg(count("*").alias("population")),
    )
