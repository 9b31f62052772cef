"""Conditions over time: eras, monthly censuses, survival, cohorts and patient summaries.

Rows are aggregated to calendar days or months before any per-person window runs, so window size is
bounded by the date range regardless of how many rows a person has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    month,
    product,
    struct,
    unix_date,
    when,
    year,
)

from chartloom.functions.times import parse_local_date
from chartloom.models.visits import encounters
from chartloom.operators.records import (
    condition_rows,
    latest_conditions,
    latest_patients,
)


def build_condition_eras(raw_conditions: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge a person's occurrences of a code into eras, allowing gaps of up to `max_gap_days`.

    An occurrence without a valid end date lasts one day. Versions of an id may have different start
    dates, so to count the id once per era, a version is skipped if its previous start is in the era.
    """
    effective_end = expr("if(end_date >= start_date, end_date, start_date + 1)")
    id_window = Window.partitionBy("person_id", "code", "id").orderBy("start_date")
    daily_occurrences = (
        condition_rows(
            raw_conditions, "id", "person_id", "code", "start_date", "end_date"
        )
        .dropna(subset=["person_id", "code", "start_date"])
        .groupBy("person_id", "code", "id", "start_date")
        .agg(F.max(effective_end).alias("end_date"))
        .withColumn("previous_start", lag("start_date").over(id_window))
        .groupBy("person_id", "code", "start_date", "previous_start")
        .agg(F.max("end_date").alias("end_date"), count("id").alias("ids"))
    )
    person_code_window = Window.partitionBy("person_id", "code").orderBy("start_date")
    max_prior_end = F.max("end_date").over(
        person_code_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_era = datediff("start_date", max_prior_end) <= max_gap_days
    return (
        daily_occurrences.withColumn(
            "opens_on", when(continues_era, None).otherwise(col("start_date"))
        )
        .withColumn("era_start", F.max("opens_on").over(person_code_window))
        .groupBy("person_id", "code", "era_start")
        .agg(
            F.max("end_date").alias("era_end"),
            expr("sum(if(previous_start >= era_start, 0, ids)) AS occurrences"),
        )
    )


def build_observation_periods(
    raw_conditions: DataFrame,
    raw_patients: DataFrame,
    files: DataFrame,
    as_of: date,
    max_gap_days: int,
) -> DataFrame:
    """Build each patient's periods in care, during which no diagnosis can be read as no illness.

    A contact is a day on which a visit in the bundle `files` began or ended, or a condition began,
    ended or was recorded. Days outside the patient's lifetime or after `as_of` are excluded. A gap
    longer than `max_gap_days` ends a period. A patient with no contacts gets an undated period 0.
    """
    recorded_date = parse_local_date("recordeddate")
    condition_dates = condition_rows(
        raw_conditions, "person_id", "start_date", "end_date", recorded=recorded_date
    )
    visit_days_expr = "explode(array(visit_start_date, visit_end_date))"
    contacts = (
        condition_dates.selectExpr(
            "person_id", "explode(array(start_date, end_date, recorded)) AS day"
        )
        .union(encounters(files).selectExpr("person_id", visit_days_expr))
        .dropna()
        .distinct()
    )
    patients = latest_patients(raw_patients, "birth_date", "death_date")
    valid_date_range = coalesce("birth_date", "day"), least("death_date", lit(as_of))
    person_window = Window.partitionBy("person_id").orderBy("day")
    periods = (
        contacts.join(patients, "person_id")
        .filter(col("day").between(*valid_date_range))
        .withColumn(
            "after_silence",
            datediff("day", lag("day").over(person_window)) > max_gap_days,
        )
        .withColumn(
            "period_no", count_if("after_silence").over(person_window).cast("int") + 1
        )
        .groupBy("person_id", "period_no")
        .agg(
            F.min("day").alias("period_start"),
            F.max("day").alias("period_end"),
            count("*").alias("contact_days"),
        )
    )
    return patients.select("person_id").join(periods, "person_id", "left").fillna(0)


def compute_monthly_census(raw_conditions: DataFrame, as_of: date) -> DataFrame:
    """Count the distinct persons who have each code on the first day of each month up to `as_of`.

    A person's intervals are trimmed to remove overlaps, then converted to +1 and -1 deltas. Only
    the running total per code is exploded into months, never the individual intervals.
    """
    last_day = least("end_date", lit(as_of))
    intervals = (
        condition_rows(raw_conditions, "person_id", "code", "start_date", "end_date")
        .dropna(subset=["person_id", "code", "start_date"])
        .withColumn("arrival", _month_number(date_sub("start_date", 1)) + 1)
        .withColumn("departure", _month_number(last_day) + 1)
        .filter("arrival < departure")
        .groupBy("person_id", "code", "arrival")
        .agg(F.max("departure").alias("departure"))
    )
    person_code_window = Window.partitionBy("person_id", "code").orderBy("arrival")
    max_prior_end = F.max("departure").over(
        person_code_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        intervals.withColumn("arrival", greatest("arrival", max_prior_end))
        .filter("arrival < departure")
        .selectExpr("code", "stack(2, arrival, 1, departure, -1) AS (month, change)")
        .groupBy("code", "month")
        .agg(F.sum("change").alias("change"))
    )
    code_window = Window.partitionBy("code").orderBy("month")
    return (
        deltas.withColumns(
            {
                "active_patients": F.sum("change").over(code_window),
                "until": lead("month").over(code_window),
            }
        )
        .filter("active_patients > 0")
        .withColumn("month", expr("explode(sequence(month, until - 1))"))
        .selectExpr(
            "code",
            "make_date(int(month DIV 12), month % 12 + 1, 1) census_date",
            "active_patients",
        )
    )


def estimate_unresolved_fraction(
    raw_conditions: DataFrame, after_days: Sequence[int]
) -> DataFrame:
    """Compute the Kaplan-Meier fraction of cases still open per code at each of `after_days`.

    A condition without an end date is right-censored at its latest load date.
    """
    durations = (
        latest_conditions(raw_conditions, "code", "start_date", "end_date")
        .withColumn("days", datediff(coalesce("end_date", "load_date"), "start_date"))
        .filter("code IS NOT NULL AND days >= 0")
        .groupBy("code", least("days", lit(max(after_days) + 1)).alias("days"))
        .agg(count("*").alias("conditions"), count("end_date").alias("resolved"))
    )
    at_risk = F.sum("conditions").over(Window.partitionBy("code").orderBy(desc("days")))
    survival_cols = [
        product(expr(f"if(days <= {day}, survives, 1)")).alias(f"open_{day}")
        for day in after_days
    ]
    return (
        durations.withColumn("survives", 1 - col("resolved") / at_risk)
        .groupBy("code")
        .agg(
            expr("sum(conditions) conditions"),
            expr("sum(resolved) resolved"),
            *survival_cols,
        )
    )


def find_confirmed_cases(
    raw_conditions: DataFrame, confirm_days: tuple[int, int], lookback_days: int
) -> DataFrame:
    """Find the first start date confirmed by a later one, per code and person.

    Other codes in the lookback window are counted with a sweep line over the person's days. A code
    is added the day after it starts and removed when its lookback expires or its next start
    supersedes it. This avoids a self-join of each case with the person's other rows.
    """
    starts = (
        condition_rows(raw_conditions, "person_id", "code", "start_date")
        .dropna()
        .distinct()
    )
    annotated_starts = _with_index_cases(starts, confirm_days, lookback_days)
    events = (
        annotated_starts.selectExpr(
            "person_id",
            "stack(3, day + 1, 1, NULL, leaves, -1, NULL, day, 0, index_case) "
            "AS (day, change, index_case)",
        )
        .filter("change != 0 OR index_case IS NOT NULL")
        .groupBy("person_id", "day", "index_case")
        .agg(F.sum("change").alias("change"))
    )
    recent_code_count = F.sum("change").over(
        Window.partitionBy("person_id").orderBy("day")
    )
    return (
        events.withColumn("recent_codes", recent_code_count)
        .filter("index_case IS NOT NULL")
        .selectExpr(
            "index_case.code",
            "person_id",
            "index_case.start_date AS index_date",
            "index_case.confirmed_on",
            "recent_codes - int(index_case.counts_itself) AS prior_codes",
        )
    )


def _with_index_cases(
    starts: DataFrame, confirm_days: tuple[int, int], lookback_days: int
) -> DataFrame:
    """Add each start's epoch day (`day`) and the day it drops out of the lookback (`leaves`).

    A code's first confirmed start also gets an `index_case` struct, whose `counts_itself` flag is
    set if an earlier start of the same code falls within its lookback window.
    """
    window = Window.partitionBy("person_id", "code").orderBy("day")
    day = col("day")
    prev_day = lag("day").over(window)
    next_day = lead("day").over(window)
    is_first_confirmed = isnotnull("confirmed_on") & (
        count("confirmed_on").over(window) == 1
    )
    index_case = struct("code", "start_date", "confirmed_on", "counts_itself")
    return (
        starts.withColumn("day", unix_date("start_date"))
        .withColumn("leaves", least(day + lookback_days, next_day) + 1)
        .withColumn("counts_itself", (day - prev_day <= lookback_days).eqNullSafe(True))
        .withColumn(
            "confirmed_on", F.min("start_date").over(window.rangeBetween(*confirm_days))
        )
        .withColumn("index_case", when(is_first_confirmed, index_case))
    )


def build_patient_summaries(
    raw_conditions: DataFrame, raw_patients: DataFrame
) -> DataFrame:
    """Aggregate the latest version of each condition into one summary row per patient."""
    conditions = latest_conditions(
        raw_conditions,
        "person_id",
        "code",
        "start_date",
        "end_date",
        "encounter_reference",
    )
    summaries = conditions.groupBy("person_id").agg(
        expr("count(*) AS conditions"),
        expr("count(DISTINCT code) AS codes"),
        expr("count(DISTINCT encounter_reference) AS encounters"),
        expr(
            "count_if(start_date IS NOT NULL AND end_date IS NULL) AS open_conditions"
        ),
        expr("min(start_date) AS first_start"),
        expr("max(start_date) AS last_start"),
        expr(
            "min_by(code, (-unix_date(start_date), code)) "
            "FILTER (WHERE code IS NOT NULL AND start_date IS NOT NULL) AS latest_code"
        ),
    )
    patients = raw_patients.selectExpr("id AS person_id").distinct()
    count_cols = ["conditions", "codes", "encounters", "open_conditions"]
    return patients.join(summaries, "person_id", "left").fillna(0, count_cols)


def _month_number(day: Column) -> Column:
    return year(day) * 12 + month(day) - 1
