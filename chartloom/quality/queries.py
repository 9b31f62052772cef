"""Data quality audit queries over the source tables in `data`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartloom.models.definitions import MODELS, derive_model
from chartloom.operators.checks import Unique
from chartloom.operators.projection import union_all
from chartloom.quality import deliveries, freshness, rows
from chartloom.sources.schemas import RAW_TABLES
from chartloom.sources.snapshot import (
    RECENT_LOADS_FROM,
    Data,
    open_sources,
    read_tables,
    resolve_report_date,
)
from chartloom.sources.warehouse import Warehouse


def pending_batches(spark: SparkSession, data: Data) -> DataFrame:
    """Return the batches pending landing or loading, with the size of each."""
    tables = read_tables(
        spark, data, "bundle_files", "landed_objects", "batch_tracking"
    )
    return deliveries.summarize_pending_batches(*tables)


def bundle_entry_census(spark: SparkSession, data: Data) -> DataFrame:
    """Count bundle entries by ingestion outcome: kept, duplicate or skipped."""
    return deliveries.count_entries_by_outcome(
        *read_tables(spark, data, "bundle_files")
    )


def bundle_reference_check(spark: SparkSession, data: Data) -> DataFrame:
    """Count subject and encounter references that do not resolve within their own bundle."""
    return deliveries.find_unresolved_references(
        *read_tables(spark, data, "bundle_files")
    )


def landed_rejects(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the unreadable landed objects, and find an inbox file to restore each from."""
    objects, files = read_tables(spark, data, "landed_objects", "bundle_files")
    quarantine = Warehouse(spark, output_dir).quarantine("landed_rejects")
    quarantine.replace(deliveries.find_rejected_objects(objects))
    return deliveries.with_restore_source(
        quarantine.read().drop("resource_json"), files
    )


def ledger_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile inbox, landing zone and raw tables by id to find gaps the ledger does not show."""
    read_table = open_sources(spark, data).read
    raw_dfs = {
        resource_type: read_table(table) for resource_type, table in RAW_TABLES.items()
    }
    return deliveries.reconcile(
        read_table("bundle_files"),
        read_table("landed_objects"),
        raw_dfs,
        read_table("batch_tracking"),
    )


def duplicate_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Find keys that fail a uniqueness check, distinguishing exact duplicates from conflicts."""
    read_table = open_sources(spark, data).read
    return union_all(
        rows.find_duplicate_keys(derive_model(model, read_table), check.column).select(
            lit(model.name).alias("model"), "*"
        )
        for model in MODELS
        for check in model.checks
        if isinstance(check, Unique)
    )


def orphan_conditions(spark: SparkSession, data: Data) -> DataFrame:
    """Return conditions with no matching patient, along with the likely cause."""
    return rows.find_orphan_conditions(
        *read_tables(spark, data, "raw_conditions", "raw_patients")
    )


def raw_column_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile every raw column per batch, to detect a provider's missing or malformed fields."""
    read_table = open_sources(spark, data).read
    return union_all(
        rows.profile_columns(read_table(table, all_columns=True)).select(
            lit(table).alias("raw_table"), "*"
        )
        for table in RAW_TABLES.values()
    )


def condition_plausibility(
    spark: SparkSession, data: Data, as_of: date | None = None
) -> DataFrame:
    """Flag the conditions whose dates are unparseable or clinically impossible."""
    as_of = resolve_report_date(spark, data, as_of)
    tables = read_tables(spark, data, "raw_conditions", "raw_patients")
    return rows.find_implausible_conditions(*tables, as_of)


def chart_review_sample(
    spark: SparkSession, data: Data, per_batch: int = 25, draw_name: str = "review-2025"
) -> DataFrame:
    """Draw a reproducible sample of each provider's conditions for chart review."""
    return rows.sample_for_review(
        *read_tables(spark, data, "raw_conditions"), per_batch, draw_name
    )


def recording_delays(
    spark: SparkSession, data: Data, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute each provider's condition recording lag, to estimate when a month is complete."""
    return freshness.compute_recording_lag(
        *read_tables(spark, data, "raw_conditions"), percents
    )


def missed_corrections(
    spark: SparkSession, data: Data, built_before: date = RECENT_LOADS_FROM
) -> DataFrame:
    """Find corrections that insert-only model runs ignore, to show when a full refresh is due."""
    tables = read_tables(spark, data, "raw_conditions", "raw_patients")
    return freshness.find_unapplied_changes(*tables, built_before)
