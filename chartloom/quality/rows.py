"""Row-level audits: details of failed checks, column profiles and review samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    create_map,
    explode,
    isnotnull,
    least,
    lit,
    sha2,
    when,
)

from chartloom.functions.clinical import RELATIVE_PREFIX
from chartloom.functions.names import quoted
from chartloom.functions.times import parse_local_date
from chartloom.operators.keyed import last_per_key, top_per_key
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import (
    LOAD_ORDER,
    select_condition_person_ids,
    condition_rows,
    latest_patients,
)


def find_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return duplicate keys with their row count (`copies`) and distinct row count (`versions`)."""
    version_counts = df.filter(isnotnull(key_col)).groupBy(*df.columns).count()
    return (
        version_counts.groupBy(key_col)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .filter("copies > 1")
        .select(col(key_col).cast("string").alias("key_value"), "copies", "versions")
    )


def find_orphan_conditions(
    raw_conditions: DataFrame, raw_patients: DataFrame
) -> DataFrame:
    """Return condition rows whose `person_id` matches no patient, with the likely cause.

    The cause is computed once per distinct `person_id` and then joined back to the rows.
    """
    conditions = condition_rows(raw_conditions, "id", "batch_name", "person_id")
    patient_ids = raw_patients.selectExpr("id AS person_id").distinct()
    referenced_ids = select_condition_person_ids(raw_conditions)
    unmatched_ids = (
        referenced_ids.dropna().distinct().join(patient_ids, "person_id", "anti")
    )
    relative_refs = patient_ids.select(
        concat(lit(RELATIVE_PREFIX), "person_id").alias("person_id"),
        lit("relative_reference").alias("cause"),
    )
    causes = unmatched_ids.join(relative_refs, "person_id", "left").fillna(
        {"cause": "unknown_patient"}
    )
    return (
        Lookup(causes, "person_id")
        .join(conditions, "inner", referenced_ids)
        .selectExpr("id AS condition_occurrence_id", "person_id", "batch_name", "cause")
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and the maximum length per column and batch."""
    data_cols = [name for name in raw_df.columns if name not in LOAD_ORDER]
    value_map = create_map(
        *[
            expr
            for name in data_cols
            for expr in (lit(name), col(quoted(name)).cast("string"))
        ]
    )
    value_counts = (
        raw_df.select("batch_name", explode(value_map).alias("column_name", "value"))
        .groupBy("batch_name", "column_name", "value")
        .count()
    )
    return value_counts.groupBy("batch_name", "column_name").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        F.expr("sum(if(trim(value) = '', count, 0)) AS blank_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(length(value)) AS max_length"),
    )


def find_implausible_conditions(
    raw_conditions: DataFrame, raw_patients: DataFrame, as_of: date
) -> DataFrame:
    """Return one row for each date validation rule that a condition's latest version violates."""
    versions = condition_rows(
        raw_conditions,
        "id",
        *LOAD_ORDER,
        "person_id",
        "start_date",
        "end_date",
        recorded_date=parse_local_date("recordeddate"),
        has_start=isnotnull("onsetdatetime"),
        has_end=isnotnull("abatementdatetime"),
        has_recorded=isnotnull("recordeddate"),
    )
    patient_dates = latest_patients(raw_patients, "birth_date", "death_date").drop(
        *LOAD_ORDER
    )
    latest_df = last_per_key(versions, ["id"], LOAD_ORDER)
    conditions = Lookup(patient_dates, "person_id").join(
        latest_df, "left", select_condition_person_ids(raw_conditions)
    )
    rules = {
        "unreadable_time": F.expr(
            "has_start AND start_date IS NULL OR has_end AND end_date IS NULL "
            "OR has_recorded AND recorded_date IS NULL"
        ),
        "end_before_start": F.expr("end_date < start_date"),
        "start_before_birth": F.expr("start_date < birth_date"),
        "start_after_death": F.expr("start_date > death_date"),
        "start_in_future": col("start_date") > lit(as_of),
    }
    violations = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return conditions.select(
        col("id").alias("condition_occurrence_id"),
        explode(violations).alias("rule_name"),
        "person_id",
        "batch_name",
    ).filter("rule_name IS NOT NULL")


def sample_for_review(
    raw_conditions: DataFrame, sample_size: int, seed: str
) -> DataFrame:
    """Sample up to `sample_size` distinct conditions per batch and add their sampling weight.

    Conditions are selected in order of the SHA-256 hash of `seed:id`, so an auditor can reproduce
    the sample with any tool.
    """
    ids = raw_conditions.select("batch_name", "id").dropna().distinct()
    hashed_ids = ids.withColumn("ticket", sha2(concat(lit(f"{seed}:"), "id"), 256))
    sampled_ids = top_per_key(
        hashed_ids, ["batch_name"], ["ticket"], sample_size, "draw_no"
    )
    batch_sizes = ids.groupBy("batch_name").agg(count("*").alias("population"))
    return sampled_ids.join(batch_sizes, "batch_name").select(
        "batch_name",
        col("id").alias("condition_occurrence_id"),
        "draw_no",
        "population",
        (col("population") / least("population", lit(sample_size))).alias("weight"),
    )
