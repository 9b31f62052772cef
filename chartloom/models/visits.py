"""Build the clinical model's visit occurrences from Encounter resources in ingested bundles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, when

from chartloom.functions.clinical import strip_uuid_prefix
from chartloom.functions.times import parse_local_date
from chartloom.operators.keyed import last_per_key
from chartloom.operators.projection import select_once
from chartloom.operators.resources import (
    ARRIVAL_ORDER,
    RESOURCE,
    explode_bundle_entries,
    extract_entries_of_type,
)
from chartloom.sources.scratch import materialize


def build_visit_occurrences(files_df: DataFrame) -> DataFrame:
    """Return the latest record for each encounter id, with its count of distinct conditions."""
    is_encounter = col("declared_type") == "Encounter"
    referenced_visit_id = strip_uuid_prefix(
        RESOURCE.at("encounter", "reference").text()
    )
    detail_columns = _visit_detail_columns()
    # Materialize both resource types in one narrow table so the bundles are parsed only once.
    entries_df = materialize(
        explode_bundle_entries(files_df)
        .filter("declared_type IN ('Encounter', 'Condition') AND id != ''")
        .select(
            when(is_encounter, col("id"))
            .otherwise(referenced_visit_id)
            .alias("visit_occurrence_id"),
            when(~is_encounter, col("id")).alias("condition_id"),
            *[
                when(is_encounter, value).alias(name)
                for name, value in detail_columns.items()
            ],
            "batch_name",
            *ARRIVAL_ORDER,
        )
    )
    condition_counts_df = (
        entries_df.dropna(subset=["visit_occurrence_id", "condition_id"])
        .groupBy("visit_occurrence_id")
        .agg(count_distinct("condition_id").alias("conditions"))
    )
    return (
        last_per_key(
            entries_df.filter("condition_id IS NULL"),
            ["visit_occurrence_id"],
            ARRIVAL_ORDER,
        )
        .join(condition_counts_df, "visit_occurrence_id", "left")
        .select("visit_occurrence_id", *detail_columns, "batch_name", "conditions")
        .fillna({"conditions": 0})
    )


def encounters(files_df: DataFrame) -> DataFrame:
    """Return each encounter with an `id`, with its file metadata, details and `visit_class`.

    Encounters are not deduplicated.
    """
    metadata_columns = [name for name in files_df.columns if name != "bundle_json"]
    encounters_df = extract_entries_of_type(files_df, "Encounter").filter(
        "broken_text IS NULL"
    )
    visit_class = RESOURCE.at("class", "code").text()
    return select_once(
        encounters_df,
        *metadata_columns,
        "entry_index",
        "id",
        visit_class=visit_class,
        **_visit_detail_columns(),
    )


def _visit_detail_columns() -> dict[str, Column]:
    return {
        "person_id": strip_uuid_prefix(RESOURCE.at("subject", "reference").text()),
        "visit_start_date": parse_local_date(RESOURCE.at("period", "start").text()),
        "visit_end_date": parse_local_date(RESOURCE.at("period", "end").text()),
        "visit_source_value": RESOURCE.at("type", 0, "text").text(),
    }
