"""Incrementally maintained tables. They accept arbitrarily late data, so they use no watermark.

Running aggregates are kept in Spark's state store, which emits only the keys updated by each
micro-batch. The cost of a micro-batch therefore scales with its size, not with the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from chartloom.functions.clinical import gender_concept
from chartloom.functions.times import parse_local_date
from chartloom.models.marts import with_concept_names
from chartloom.operators.keyed import last_per_key, last_per_key_with_aggregates
from chartloom.operators.records import condition_rows
from chartloom.operators.resources import (
    ARRIVAL_ORDER,
    RESOURCE,
    extract_ingestible_resources,
)
from chartloom.plans.merges import MergedTable
from chartloom.session import get_salt_bucket_count
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.base import Stream


class PersonStream(Stream):
    """Maintains one row per patient ID from its most recent file, regardless of arrival order."""

    name = "persons"
    feed_table = "bundle_files"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        # `copies` increases monotonically for each person, so it serves as the row version.
        self._persons = MergedTable(
            warehouse,
            "streamed_person",
            "person_id",
            lambda df: last_per_key(df, ["person_id"], ["copies"]),
        )

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        gender = RESOURCE.at("gender").text()
        patients_df = (
            extract_ingestible_resources(feed_df)
            .filter("declared_type = 'Patient'")
            .select(
                col("id").alias("person_id"),
                gender_concept(gender).alias("gender_concept_id"),
                gender.alias("gender_source_value"),
                parse_local_date(RESOURCE.at("birthDate").text()).alias("birth_date"),
                "file_path",
                "modified_at",
                "entry_index",
            )
        )
        latest_df = last_per_key_with_aggregates(
            patients_df, ["person_id"], ARRIVAL_ORDER, copies=count("*")
        )
        return (
            latest_df.drop("entry_index")
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert the persons changed in a micro-batch. The operation is idempotent."""
        self._persons.merge(changes_df)

    def read(self) -> DataFrame:
        return self._persons.read()


class PrevalenceStream(Stream):
    """Keeps the prevalence report exact after each micro-batch. Defaults to the seeded concepts."""

    name = "prevalence"
    feed_table = "raw_conditions"

    def __init__(self, warehouse: Warehouse, concepts_df: DataFrame | None = None):
        super().__init__(warehouse)
        self._concepts = (
            warehouse.read("concept") if concepts_df is None else concepts_df
        )
        self._report = warehouse.analytics("streamed_condition_prevalence")

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        conditions_df = condition_rows(feed_df, "id", "code", "person_id")
        # Deduplicate on a salted key first to spread skewed (code, person_id) pairs across tasks.
        new_patients_df = (
            conditions_df.filter("person_id IS NOT NULL")
            .withColumn(
                "slice",
                pmod(F.hash("id"), lit(get_salt_bucket_count(feed_df.sparkSession))),
            )
            .dropDuplicates(["code", "person_id", "slice"])
            .dropDuplicates(["code", "person_id"])
            .selectExpr(
                "code AS snomed_code", "1L AS patient_count", "0L AS condition_rows"
            )
        )
        changes_df = new_patients_df.union(conditions_df.selectExpr("code", "0L", "1L"))
        return changes_df.writeStream.foreachBatch(self.apply)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's new patient and row counts to the report, unless already applied."""
        last_batch_id = self._report.notes().get("increment", -1)
        if batch_id <= last_batch_id:
            # The report was committed before a restart. Run the batch to update the state store.
            changes_df.write.format("noop").mode("append").save()
            return
        if last_batch_id >= 0:
            changes_df = changes_df.union(
                self._report.read().select(*changes_df.columns).distinct()
            )
        totals_df = changes_df.groupBy("snomed_code").agg(
            F.sum("patient_count").alias("patient_count"),
            F.sum("condition_rows").alias("total_occurrences"),
            F.sum("condition_rows").alias("condition_rows"),
        )
        report_df = with_concept_names(totals_df, self._concepts, "total_occurrences")
        self._report.replace(report_df, {"increment": batch_id})

    def read(self) -> DataFrame:
        return self._report.read().drop("condition_rows")
