"""Recovery jobs for data that regular ingestion never picks up.

Ingestion skips batches the ledger marks complete and never overwrites a landed object. As a result,
late-arriving files are never landed, and objects corrupted in transit stay unreadable.
Both jobs are idempotent and leave the ledger unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, struct

from chartloom.operators.lookup import Lookup
from chartloom.operators.projection import union_all
from chartloom.operators.resources import object_path, split_bundles
from chartloom.plans.erased import ErasedPersons
from chartloom.plans.landing import LandingReport, deduplicate_resources, land_batches
from chartloom.plans.loading import RawLoad
from chartloom.plans.rewrites import finish_rewrites, rewrite_batches
from chartloom.quality.deliveries import find_rejected_objects
from chartloom.sources.inbox import Inbox
from chartloom.sources.ledger import Step
from chartloom.sources.schemas import RAW_TABLES
from chartloom.sources.scratch import materialize, materialize_with_metric
from chartloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatchUpReport:
    """Landing results for late-arriving files, and the number of rows added per raw table."""

    landing: LandingReport
    rows: dict[str, int]


def restore_unreadable(warehouse: Warehouse, inbox: Inbox, run_time: datetime) -> int:
    """Replace each unreadable patient or condition with its first copy in the inbox, if any.

    Returns the number of objects restored. Only batches with restored objects are rewritten.
    """
    finish_rewrites(warehouse)
    df = warehouse.read("landed_objects", all_columns=True)
    corrupt_df, batches = materialize_with_metric(
        find_rejected_objects(df).select("object_path", "batch_name"),
        collect_set("batch_name"),
    )
    inbox_df = split_bundles(inbox.files(batches)).filter("readable")
    matched_df = Lookup(corrupt_df.select("object_path"), "object_path").join(
        inbox_df, "left_semi"
    )
    restored_df, (restored_count, batches) = materialize_with_metric(
        ErasedPersons(warehouse).removed_from(
            deduplicate_resources(matched_df, run_time)
        ),
        struct(count("*"), collect_set("batch_name")),
    )
    if restored_count:
        affected_batches_df = df.filter(col("batch_name").isin(batches))
        unchanged_df = affected_batches_df.join(restored_df, "object_path", "left_anti")
        rewrite_batches(
            warehouse.landing_zone, union_all([unchanged_df, restored_df]), batches
        )
    logger.info("restored %d unreadable objects", restored_count)
    return restored_count


def catch_up(warehouse: Warehouse, inbox: Inbox, run_time: datetime) -> CatchUpReport:
    """Land late-arriving files for landed batches and backfill missing rows in loaded batches.

    This is append-only. Fully reloading a batch would reset the load date on all its rows and
    drop rows whose source objects have since been archived.
    """
    finish_rewrites(warehouse)
    ledger = warehouse.ledger
    landed_batches = ledger.finished(Step.LANDED)
    landing = land_batches(
        warehouse, inbox, landed_batches, run_time, only_late_files=True
    )
    batches = ledger.finished(Step.LOADED)
    load = RawLoad(
        warehouse,
        batches,
        objects=materialize(_find_unloaded_objects(warehouse, batches)),
    )
    row_counts = {
        table: warehouse.source(table).append(load.rows(resource_type, run_time.date()))
        for resource_type, table in RAW_TABLES.items()
    }
    logger.info("rows added to loaded batches: %s", row_counts)
    return CatchUpReport(landing, row_counts)


def _find_unloaded_objects(warehouse: Warehouse, batches: Sequence[str]) -> DataFrame:
    """Return the batches' landed objects that have no matching row in the raw tables."""
    in_batches = col("batch_name").isin(list(batches))
    raw_df = union_all(
        warehouse.read(table, all_columns=True).withColumn(
            "resource_type", lit(resource_type)
        )
        for resource_type, table in RAW_TABLES.items()
    )
    # Imported rows have no object path, so derive it from their ID.
    paths = (
        ["object_path", object_path()]
        if "object_path" in raw_df.columns
        else [object_path()]
    )
    loaded_df = (
        raw_df.filter(in_batches)
        .select(coalesce(*paths).alias("object_path"))
        .distinct()
    )
    objects_df = warehouse.read("landed_objects").filter(in_batches)
    return objects_df.join(loaded_df, "object_path", "left_anti")
