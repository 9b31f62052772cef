"""Inpatient stays and lab results at the time of diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lead, least, when

from chartloom.functions.clinical import NO_CONCEPT, RETRACTED
from chartloom.models.visits import encounters
from chartloom.operators.intervals import join_days_to_intervals
from chartloom.operators.keyed import first_per_key, last_per_key
from chartloom.operators.quantiles import medians
from chartloom.operators.records import condition_rows

INPATIENT = "IMP"


def build_inpatient_stays(visit_files: DataFrame, readmission_days: int) -> DataFrame:
    """Merge each person's overlapping inpatient encounters into stays, across providers.

    Encounters are deduplicated by id, keeping the first record. Those without a valid end date
    are treated as lasting one day. Pre-aggregating by admission date limits each person's window
    partition to one row per calendar day.
    """
    admissions = (
        first_per_key(encounters(visit_files), ["id"], ["file_id", "entry_index"])
        .filter(col("visit_class") == INPATIENT)
        .dropna(subset=["person_id", "visit_start_date"])
        .groupBy("person_id", col("visit_start_date").alias("day"))
        .agg(
            expr("max(greatest(visit_start_date, visit_end_date)) until"),
            expr("count(*) n"),
        )
    )
    person_window = Window.partitionBy("person_id").orderBy("day")
    prev_max_end = F.max("until").over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_stay_start = when(col("day") <= prev_max_end, None).otherwise(col("day"))
    next_admission = lead("admitted_on").over(
        Window.partitionBy("person_id").orderBy("admitted_on")
    )
    return (
        admissions.withColumn("opens_on", new_stay_start)
        .withColumn("admitted_on", F.max("opens_on").over(person_window))
        .groupBy("person_id", "admitted_on")
        .agg(F.max("until").alias("discharged_on"), F.sum("n").alias("encounters"))
        .withColumn("length_of_stay", datediff("discharged_on", "admitted_on"))
        .withColumn("days_to_next", datediff(next_admission, "discharged_on"))
        .withColumn(
            "readmitted", (col("days_to_next") <= readmission_days).eqNullSafe(True)
        )
    )


def summarize_results_at_diagnosis(
    raw_conditions: DataFrame, measurements: DataFrame, lookback_days: int
) -> DataFrame:
    """Summarize patients' latest lab results as of first diagnosis, by code, test and unit.

    A result is valid from its measurement date until the lookback expires or the next result for
    the same test supersedes it. Each diagnosis therefore matches at most one result per test, so
    no deduplication is needed after the join.
    """
    diagnoses = (
        condition_rows(raw_conditions, "person_id", "code", "start_date")
        .dropna()
        .groupBy("person_id", "code")
        .agg(F.min("start_date").alias("day"))
    )
    valid_results = measurements.dropna(
        subset=["person_id", "measurement_date", "value_as_number"]
    ).filter(
        f"measurement_concept_id != {NO_CONCEPT} AND comparator IS NULL "
        f"AND status IS DISTINCT FROM '{RETRACTED}'"
    )
    test_keys = ["person_id", "measurement_concept_id"]
    order_cols = [
        "measurement_datetime",
        "batch_name",
        "observation_id",
        "component_no",
    ]
    next_result_date = lead("first_day").over(
        Window.partitionBy(*test_keys).orderBy("first_day")
    )
    result_intervals = (
        last_per_key(valid_results, [*test_keys, "measurement_date"], order_cols)
        .withColumnRenamed("measurement_date", "first_day")
        .withColumn(
            "last_day",
            least(date_add("first_day", lookback_days), next_result_date - 1),
        )
    )
    group_cols = ["code", "measurement_concept_id", "unit_source_value"]
    return medians(
        join_days_to_intervals(
            diagnoses, result_intervals, "person_id", lookback_days + 1
        ),
        group_cols,
        "value_as_number",
        below_range=expr("value_as_number < range_low"),
        above_range=expr("value_as_number > range_high"),
    ).selectExpr(
        *group_cols,
        "count patients",
        "median median_value",
        "below_range",
        "above_range",
    )
