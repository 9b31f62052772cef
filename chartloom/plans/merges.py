"""Upsert tables that keep one current row per key, even with out-of-order or replayed loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chartloom.functions.clinical import RETRACTED, extract_first_code
from chartloom.models.clinical import person_columns
from chartloom.operators.keyed import last_per_key, last_per_key_with_aggregates
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import LOAD_ORDER, condition_rows, patient_rows
from chartloom.sources.files import Folder
from chartloom.sources.tables import Table
from chartloom.sources.warehouse import Warehouse


class MergedTable:
    """A merge-on-read table.

    `resolve` reduces each key's versions to the current one and must be unaffected by duplicates.
    IDs are random, so even a small load touches every file of a large table. Changes are therefore
    stored in a separate partition and resolved on read. Once they exceed `settle_share` of the
    base partition's size, the table is compacted. Merge cost scales with change volume rather than
    table size.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: str,
        resolve: Callable[[DataFrame], DataFrame],
        settle_share: float = 0.1,
    ):
        self.table: Table = warehouse.state(name, ["part"])
        self._key = key
        self._resolve = resolve
        self._settle_share = settle_share

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert new versions. An interrupted merge leaves the table readable; rerun it."""
        if not self.table.exists():
            self._settle(self._resolve(changes_df))
            return
        self.table.append(changes_df.withColumn("part", lit("changes")))
        size_bytes = {
            partition: Folder(self.table.spark, folder).usage().bytes
            for partition, folder in self.table.partitions().items()
        }
        if size_bytes.get("changes", 0) > self._settle_share * size_bytes.get(
            "settled", 0
        ):
            self._settle(self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key, resolving only keys with pending changes."""
        df = self.table.read()
        if "changes" not in self.table.partitions():
            return df.drop("part")
        changed_keys = Lookup(
            df.filter("part = 'changes'").select(self._key).distinct(), self._key
        )
        unchanged_df = changed_keys.join(df.drop("part"), "left_anti")
        resolved_df = self._resolve(changed_keys.join(df.drop("part"), "left_semi"))
        return resolved_df.unionByName(unchanged_df)

    def _settle(self, df: DataFrame) -> None:
        self.table.replace(df.withColumn("part", lit("settled")))


class CurrentPersons:
    """One row per person ID. The latest load replaces the entire record, including with nulls."""

    name = "current_person"

    def __init__(self, warehouse: Warehouse):
        self._merged = MergedTable(warehouse, self.name, "person_id", self._latest)

    def exists(self) -> bool:
        return self._merged.table.exists()

    def merge(self, raw_patients_df: DataFrame) -> None:
        versions_df = patient_rows(
            raw_patients_df, "id", "gender", "birth_date", *LOAD_ORDER
        )
        first_load_date = col("load_date").alias("first_load_date")
        self._merged.merge(
            versions_df.select(
                *person_columns(), "batch_name", "load_date", first_load_date
            )
        )

    def read(self) -> DataFrame:
        return self._merged.read()

    @staticmethod
    def _latest(versions_df: DataFrame) -> DataFrame:
        return last_per_key_with_aggregates(
            versions_df,
            ["person_id"],
            LOAD_ORDER,
            first_load_date=F.min("first_load_date"),
        )


class CurrentConditions:
    """One occurrence per condition ID, excluding those whose latest version is a retraction.

    Retractions are kept as tombstones so that replaying an older load cannot restore the row.
    """

    name = "current_condition_occurrence"

    def __init__(self, warehouse: Warehouse):
        self._merged = MergedTable(
            warehouse, self.name, "condition_occurrence_id", self._latest
        )

    def exists(self) -> bool:
        return self._merged.table.exists()

    def merge(self, raw_conditions_df: DataFrame) -> None:
        fields = ("id", "person_id", "code", "start_date", "end_date", *LOAD_ORDER)
        is_retracted = extract_first_code("verificationstatus_coding").eqNullSafe(
            RETRACTED
        )
        self._merged.merge(
            condition_rows(
                raw_conditions_df, *fields, retracted=is_retracted
            ).selectExpr(
                "id AS condition_occurrence_id",
                "person_id",
                "code AS condition_source_value",
                "start_date AS condition_start_date",
                "end_date AS condition_end_date",
                "batch_name",
                "load_date",
                "retracted",
            )
        )

    def read(self) -> DataFrame:
        return self._merged.read().filter("NOT retracted").drop("retracted")

    @staticmethod
    def _latest(versions_df: DataFrame) -> DataFrame:
        return last_per_key(versions_df, ["condition_occurrence_id"], LOAD_ORDER)
