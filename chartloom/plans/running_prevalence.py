"""Exact patient and occurrence counts per code, updated incrementally from new loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from chartloom.operators.records import condition_rows
from chartloom.sources.warehouse import Warehouse


class IncrementalPrevalence:
    """Maintains a prevalence report and a state table of each load's new (code, person) pairs.

    The list of applied loads is committed atomically with the report, so a load is counted exactly
    once even if it is reapplied or its run is interrupted.
    """

    def __init__(self, warehouse: Warehouse):
        self._report = warehouse.analytics("running_prevalence")
        self._sightings = warehouse.state("running_prevalence_sightings", ["load_name"])

    def apply(self, load_name: str, raw_conditions: DataFrame) -> None:
        """Add a load to the report, skipping it if `load_name` has already been applied."""
        applied_loads = self._report.notes().get("loads", [])
        if load_name in applied_loads:
            return
        load_counts = self._first_sightings(raw_conditions, applied_loads)
        self._sightings.replace_partitions(
            load_counts.withColumn("load_name", lit(load_name)), [load_name]
        )
        self._report.replace(
            self._totals(load_name), {"loads": [*applied_loads, load_name]}
        )

    def read(self) -> DataFrame:
        """Return patient and occurrence counts per code, before and after the latest load."""
        return self._report.read()

    def _first_sightings(
        self, raw_conditions: DataFrame, applied_loads: list[str]
    ) -> DataFrame:
        """Count occurrences per code and person, nulling `person_id` for pairs already counted."""
        pair_counts = (
            condition_rows(raw_conditions, "code", "person_id")
            .groupBy("code", "person_id")
            .agg(count("*").alias("occurrences"))
        )
        if not applied_loads:
            return pair_counts
        seen_pairs = self._stored_sightings(applied_loads).selectExpr(
            "code AS counted_code", "person_id AS counted_person"
        )
        join_condition = expr("code <=> counted_code AND person_id = counted_person")
        return pair_counts.join(seen_pairs, join_condition, "left").selectExpr(
            "code",
            "if(counted_person IS NULL, person_id, NULL) AS person_id",
            "occurrences",
        )

    def _stored_sightings(self, load_names: list[str]) -> DataFrame:
        return self._sightings.read().filter(col("load_name").isin(load_names))

    def _totals(self, load_name: str) -> DataFrame:
        counts = self._stored_sightings([load_name]).selectExpr(
            "code AS snomed_code",
            "0L AS patients_before",
            "0L AS occurrences_before",
            "if(person_id IS NULL, 0L, 1L) AS patient_count",
            "occurrences AS total_occurrences",
        )
        if self._report.exists():
            col_map = {
                "patients_before": "patient_count",
                "occurrences_before": "total_occurrences",
            }
            previous = self.read().withColumns(
                {name: col(src) for name, src in col_map.items()}
            )
            counts = counts.unionByName(previous)
        code_col, *count_cols = counts.columns
        return counts.groupBy(code_col).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
