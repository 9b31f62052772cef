"""Loading: flatten landed objects into wide raw tables, evolving the schema for new fields."""

from __future__ import annotations

import functools
import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from chartloom.operators.flatten import (
    ColumnDiscoveryResult,
    FlatColumn,
    discover_columns,
)
from chartloom.operators.resources import with_document
from chartloom.plans.erased import ErasedPersons
from chartloom.sources.schemas import RAW_TABLES, SOURCE_SCHEMAS
from chartloom.sources.tables import Table
from chartloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Holds the full object JSON for batches with too many fields to flatten into columns.
OVERFLOW_COLUMN = "unflattened"

# Columns populated by the load. A source field with the same name is stored as `resource_NAME`.
_METADATA_COLUMNS = ("object_path", "batch_name", "load_date")


def unreadable_objects(warehouse: Warehouse, resource_type: str) -> Table:
    """Return the type's quarantine table, with the raw objects each batch's last load skipped."""
    return warehouse.quarantine(f"unreadable_{resource_type}_objects", ["batch_name"])


class RawLoad:
    """Loads batches into the raw tables. Every step is idempotent, so reruns add no duplicates.

    Reads from the landing zone unless `objects` is provided.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        batches: Sequence[str],
        resource_types: Collection[str] = tuple(RAW_TABLES),
        objects: DataFrame | None = None,
    ):
        self._warehouse = warehouse
        self._batches = list(batches)
        df = (
            warehouse.read("landed_objects", all_columns=True)
            if objects is None
            else objects
        )
        selected_df = df.filter(
            col("batch_name").isin(self._batches)
            & col("resource_type").isin(*resource_types)
        )
        non_erased_df = ErasedPersons(warehouse).removed_from(selected_df)
        self._objects = with_document(non_erased_df, "resource_json")
        # Batches that may contain unreadable objects, by resource type. Narrowed by `write_rows`.
        self._suspect_batches = dict.fromkeys(RAW_TABLES, self._batches)

    @functools.cached_property
    def discovery(self) -> ColumnDiscoveryResult:
        """The flattened columns discovered across all objects to load."""
        tables = [self._raw_table(resource_type) for resource_type in RAW_TABLES]
        existing_columns = {name for table in tables for name in table.schema().names}
        result = discover_columns(self._objects, existing_columns)
        for batch in result.overflowing_batches:
            logger.warning(
                "batch %s has too many fields; they are in %s", batch, OVERFLOW_COLUMN
            )
        return result

    def widen(self, resource_type: str) -> list[str]:
        """Add missing columns to the type's raw table as JSON or text, and return their names."""
        added_columns = self._raw_table(resource_type).add_columns(
            StructField(stored_name, StringType(), metadata={"kind": column.kind})
            for stored_name, column in self._columns_of(resource_type).items()
        )
        if added_columns:
            logger.info(
                "%s: added columns %s",
                RAW_TABLES[resource_type],
                ", ".join(added_columns),
            )
        return added_columns

    def rows(
        self,
        resource_type: str,
        load_date: date,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Evolve the type's raw table schema and return one flattened row per readable object.

        When the result is computed, `observation` collects the `batches` with unreadable objects.
        """
        self.widen(resource_type)
        schema = self._warehouse.source(RAW_TABLES[resource_type]).schema()
        columns = [
            _value_as_stored_type(column, schema[name]).alias(name)
            for name, column in self._columns_of(resource_type).items()
        ]
        if overflow_batches := self.discovery.overflowing_batches:
            raw_json = when(
                col("batch_name").isin(overflow_batches), col("resource_json")
            )
            columns.append(raw_json.alias(OVERFLOW_COLUMN, metadata={"kind": "json"}))
        objects_df = self._objects_of(resource_type).withColumn(
            "load_date", lit(load_date)
        )
        if observation is not None:
            affected_batches = expr("collect_set(if(readable, NULL, batch_name))")
            objects_df = objects_df.observe(
                observation, affected_batches.alias("batches")
            )
        return objects_df.filter("readable").select(*columns, *_METADATA_COLUMNS)

    def write_rows(self, resource_type: str, load_date: date) -> int:
        """Overwrite the batches' partitions in the type's raw table and return the row count."""
        table = self._warehouse.source(RAW_TABLES[resource_type])
        observation = Observation()
        df = self.rows(resource_type, load_date, observation)
        row_count = table.replace_partitions(df, self._batches)
        self._suspect_batches[resource_type] = observation.get["batches"]
        logger.info("%s: %d rows loaded", RAW_TABLES[resource_type], row_count)
        return row_count

    def set_aside_unreadable(self, resource_type: str) -> int:
        """Copy unreadable objects to the quarantine table and return their count.

        After `write_rows`, only the batches where it found unreadable objects are rescanned.
        """
        quarantine = unreadable_objects(self._warehouse, resource_type)
        in_batches = col("batch_name").isin(self._suspect_batches[resource_type])
        unreadable_df = self._objects_of(resource_type).filter(
            in_batches & ~col("readable")
        )
        if "file_path" in unreadable_df.columns:
            # Objects landed from bundle files are valid JSON, so only reparse imported objects.
            unreadable_df = unreadable_df.filter("file_path IS NULL")
        quarantine_df = unreadable_df.select(
            "object_path", "batch_name", "resource_json"
        )
        count = quarantine.replace_partitions(
            quarantine.gathered(quarantine_df), self._batches
        )
        if count:
            logger.warning(
                "%d unreadable objects were skipped; see %s", count, quarantine.path
            )
        return count

    def _raw_table(self, resource_type: str) -> Table:
        name = RAW_TABLES[resource_type]
        table = self._warehouse.source(name)
        if not table.exists():
            table.add_columns(StructType.fromDDL(SOURCE_SCHEMAS[name]))
        return table

    def _objects_of(self, resource_type: str) -> DataFrame:
        return self._objects.filter(col("resource_type") == resource_type)

    def _columns_of(self, resource_type: str) -> dict[str, FlatColumn]:
        reserved_names = (*_METADATA_COLUMNS, OVERFLOW_COLUMN)
        return {
            (
                f"resource_{column.name}"
                if column.name in reserved_names
                else column.name
            ): column
            for column in self.discovery.columns
            if column.resource_type == resource_type
        }


def _value_as_stored_type(column: FlatColumn, target_field: StructField) -> Column:
    is_json = target_field.metadata.get("kind") == "json"
    return column.json_value() if is_json else column.value(target_field.dataType)
