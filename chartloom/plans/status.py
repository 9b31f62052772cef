"""Status queries over the data ingested into a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    zeroifnull,
)

from chartloom.operators.projection import union_all
from chartloom.plans.ingest import IngestReport
from chartloom.sources.ledger import Step, with_batches
from chartloom.sources.schemas import RAW_TABLES
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sources.warehouse import Warehouse

_SUMMARY_COLUMNS = {
    "raw_patients": ("gender", "birthdate"),
    "raw_conditions": ("subject_reference", "onsetdatetime"),
}


def get_batch_status(warehouse: Warehouse, report: IngestReport) -> DataFrame:
    """Return the ledger row, failure flag and raw row counts of each batch in the run or ledger."""
    run_batches = create_small_dataframe(
        warehouse.spark, zip(report.batches), "batch_name STRING"
    )
    aggs = {
        f"{kind}_rows": count_if(col("resource_type") == kind) for kind in RAW_TABLES
    }
    row_counts = (
        _read_raw_ids(warehouse)
        .groupBy("batch_name")
        .agg(*[aggs[n].alias(n) for n in aggs])
    )
    return (
        with_batches(warehouse.ledger.read(), run_batches)
        .withColumn("failed", col("batch_name").isin(report.failed_batches))
        .join(row_counts, "batch_name", "left")
        .fillna(0, list(aggs))
    )


def summarize_batch_contents(warehouse: Warehouse, report: IngestReport) -> DataFrame:
    """Summarize `get_batch_status` with boolean flags and counts of objects and versioned rows."""
    raw_df = union_all(
        warehouse.read(table, all_columns=True) for table in RAW_TABLES.values()
    )
    version = col("meta_versionid") if "meta_versionid" in raw_df.columns else lit(None)
    versioned_counts = raw_df.groupBy("batch_name").agg(
        count(version).alias("versioned_rows")
    )
    object_counts = warehouse.read("landed_objects").groupBy("batch_name").count()
    return (
        get_batch_status(warehouse, report)
        .join(object_counts, "batch_name", "left")
        .join(versioned_counts, "batch_name", "left")
        .select(
            "batch_name",
            "failed",
            Step.LANDED.is_done().alias("landed"),
            Step.LOADED.is_done().alias("loaded"),
            zeroifnull("count").alias("objects"),
            "patient_rows",
            "condition_rows",
            zeroifnull("versioned_rows").alias("versioned_rows"),
        )
    )


def get_batch_rows(warehouse: Warehouse, batch_name: str) -> DataFrame:
    """Return a batch's rows from both raw tables, with ids and unmodified summary columns."""
    return union_all(
        warehouse.read(table)
        .filter(col("batch_name") == batch_name)
        .select(lit(table).alias("raw_table"), "id", *columns)
        for table, columns in _SUMMARY_COLUMNS.items()
    )


def count_stored_records(warehouse: Warehouse) -> DataFrame:
    """Count landed objects, raw rows and distinct ids per batch and type, with the loaded flag."""
    objects = warehouse.read("landed_objects").filter(
        col("resource_type").isin(*RAW_TABLES)
    )
    paths = objects.select("batch_name", "resource_type", "object_path")
    counts = (
        union_all([paths, _read_raw_ids(warehouse)])
        .groupBy("batch_name", "resource_type")
        .agg(
            count("object_path").alias("objects"),
            count_if(isnull("object_path")).alias("raw_rows"),
            count_distinct("id").alias("distinct_ids"),
        )
    )
    return counts.join(warehouse.ledger.read(), "batch_name", "left").select(
        *counts.columns, Step.LOADED.is_done().alias("loaded")
    )


def get_object_lineage(warehouse: Warehouse) -> DataFrame:
    """Return landed objects with their source file and entry index, excluding imported objects."""
    empty_lineage = create_small_dataframe(
        warehouse.spark, [], "id STRING, file_path STRING, entry_index INT"
    )
    objects = union_all(
        [warehouse.read("landed_objects", all_columns=True), empty_lineage]
    )
    return objects.filter("file_path IS NOT NULL").select(
        "object_path",
        "batch_name",
        "resource_type",
        *empty_lineage.columns,
        "resource_json",
    )


def _read_raw_ids(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(table).select(
            "batch_name", lit(kind).alias("resource_type"), "id"
        )
        for kind, table in RAW_TABLES.items()
    )
