"""Measurements for the clinical model, extracted from the observations in the visit files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)

from chartloom.functions.clinical import NO_CONCEPT, strip_uuid_prefix
from chartloom.functions.documents import JsonPath
from chartloom.functions.times import parse_timestamp_ntz
from chartloom.operators.keyed import first_per_key
from chartloom.operators.lookup import Lookup
from chartloom.operators.resources import RESOURCE, extract_entries_of_type
from chartloom.sources.scratch import materialize


class Observations:
    """Extracts observations from visit files and tracks malformed files, parsing each file once."""

    def __init__(self, visit_files: DataFrame):
        effective_time = coalesce(
            RESOURCE.at("effectiveDateTime").text(),
            RESOURCE.at("effectivePeriod", "start").text(),
        )
        components = transform(
            RESOURCE.at("component").elements(),
            lambda component, i: _build_result_struct(JsonPath(component), i + 1),
        )
        is_panel = RESOURCE.at("component").length() > 0
        results = when(is_panel, components).otherwise(
            array(_build_result_struct(RESOURCE, lit(0)))
        )
        self._entries = materialize(
            extract_entries_of_type(visit_files, "Observation").select(
                *["file_id", "batch_name", "broken_text", "entry_index", "id"],
                strip_uuid_prefix(RESOURCE.at("subject", "reference").text()).alias(
                    "person_id"
                ),
                strip_uuid_prefix(RESOURCE.at("encounter", "reference").text()).alias(
                    "visit_occurrence_id"
                ),
                parse_timestamp_ntz(effective_time).alias("measurement_datetime"),
                RESOURCE.at("status").text().alias("status"),
                results.alias("results"),
            )
        )

    def broken_files(self) -> DataFrame:
        """Return the files that are not valid JSON objects, with their raw text."""
        malformed = self._entries.filter("broken_text IS NOT NULL")
        return malformed.selectExpr(
            "file_id", "batch_name", "broken_text AS bundle_json"
        )

    def measurements(self, concepts: DataFrame) -> DataFrame:
        """Deduplicate observations per batch, keeping the first, and return one row per result.

        Panel components are numbered from 1. An observation without components uses number 0.
        """
        standard_concepts = (
            concepts.filter("domain_id = 'Measurement' AND standard_concept = 'S'")
            .groupBy(col("concept_code").alias("measurement_source_value"))
            .agg(F.min("concept_id").alias("concept_id"))
        )
        valid_entries = self._entries.filter("broken_text IS NULL")
        deduplicated = first_per_key(
            valid_entries, ["batch_name", "id"], ["file_id", "entry_index"]
        )
        return (
            Lookup(standard_concepts, "measurement_source_value")
            .join(deduplicated.select("*", inline("results")))
            .selectExpr(
                "batch_name",
                "id AS observation_id",
                "component_no",
                "person_id",
                "visit_occurrence_id",
                f"coalesce(concept_id, {NO_CONCEPT}) AS measurement_concept_id",
                "measurement_source_value",
                "date(measurement_datetime) AS measurement_date",
                "measurement_datetime",
                "status",
                *[
                    "value_as_number",
                    "comparator",
                    "unit_source_value",
                    "value_as_string",
                ],
                *["range_low", "range_high"],
            )
        )


def _build_result_struct(component: JsonPath, component_no: Column) -> Column:
    quantity = component.at("valueQuantity")
    reference_range = component.at("referenceRange", 0)
    coded_value = component.at("valueCodeableConcept", "coding", 0, "code").text()
    return struct(
        component_no.alias("component_no"),
        component.at("code", "coding", 0, "code")
        .text()
        .alias("measurement_source_value"),
        quantity.at("value").number().alias("value_as_number"),
        quantity.at("comparator").text().alias("comparator"),
        quantity.at("unit").text().alias("unit_source_value"),
        coalesce(component.at("valueString").text(), coded_value).alias(
            "value_as_string"
        ),
        reference_range.at("low", "value").number().alias("range_low"),
        reference_range.at("high", "value").number().alias("range_high"),
    )
