"""Patient record history over time and patient overlap across providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    count_distinct,
    expr,
    lag,
    lead,
    lower,
    row_number,
    sort_array,
    struct,
)

from chartloom.operators.baskets import generate_item_pairs
from chartloom.operators.keyed import last_per_key
from chartloom.operators.records import LOAD_ORDER, patient_rows


def build_validity_periods(raw_patients: DataFrame) -> DataFrame:
    """Build a contiguous SCD Type 2 history of each patient's gender, birth date and address.

    Records are deduplicated to the greatest batch name per patient and day, so each window
    partition has at most one row per load date.
    """
    tracked_cols = ["gender", "birth_date", "city", "postal_code"]
    patients = patient_rows(
        raw_patients, "id", *LOAD_ORDER, "gender", "birth_date", "home"
    )
    versions = patients.selectExpr(
        "id AS person_id",
        "load_date AS valid_from",
        "batch_name",
        "gender",
        "birth_date",
        "home.city",
        "home.postalCode AS postal_code",
    )
    history_window = Window.partitionBy("person_id").orderBy("valid_from")
    tracked_values = struct(*tracked_cols)
    return (
        last_per_key(versions, ["person_id", "valid_from"], ["batch_name"])
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(history_window)),
        )
        .filter("NOT unchanged")
        .select(
            "person_id",
            row_number().over(history_window).alias("version_no"),
            *tracked_cols,
            "valid_from",
            lead("valid_from").over(history_window).alias("valid_to"),
        )
    )


def shared_patients(raw_patients: DataFrame) -> DataFrame:
    """Count shared patient ids and conflicts between their latest records for each batch pair.

    Records are first deduplicated by id and batch, so the list collected for each id is bounded
    by the number of providers.
    """
    versions = patient_rows(raw_patients, "id", *LOAD_ORDER, "gender", "birth_date")
    record = struct("batch_name", lower("gender").alias("gender"), "birth_date")
    records_by_id = (
        last_per_key(versions, ["id", "batch_name"], ["load_date"])
        .groupBy("id")
        .agg(sort_array(collect_list(record)).alias("items"))
    )
    overlaps = (
        generate_item_pairs(records_by_id)
        .groupBy(
            expr("item.batch_name AS batch_a"), expr("follower.batch_name AS batch_b")
        )
        .agg(
            expr("count(*) AS shared_patients"),
            expr("count_if(item.gender != follower.gender) AS gender_conflicts"),
            expr(
                "count_if(item.birth_date != follower.birth_date) AS birth_date_conflicts"
            ),
        )
    )
    batch_sizes = raw_patients.groupBy("batch_name").agg(count_distinct("id"))
    return (
        overlaps.join(batch_sizes.toDF("batch_a", "size_a"), "batch_a")
        .join(batch_sizes.toDF("batch_b", "size_b"), "batch_b")
        .selectExpr(
            "batch_a",
            "batch_b",
            "shared_patients",
            "shared_patients / (size_a + size_b - shared_patients) AS jaccard",
            "gender_conflicts",
            "birth_date_conflicts",
        )
    )
