"""Landing: split bundle files into one stored object per patient or condition resource."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chartloom.functions.times import timestamp_ntz_literal
from chartloom.operators.keyed import first_per_key
from chartloom.operators.lookup import Lookup
from chartloom.operators.resources import split_bundles
from chartloom.plans.attempts import run_concurrently
from chartloom.plans.erased import ErasedPersons
from chartloom.sources.inbox import Inbox
from chartloom.sources.scratch import materialize_with_metric
from chartloom.sources.tables import Table
from chartloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """Landed and failed batches. See `broken_files` for the files that caused failures."""

    landed_batches: list[str] = field(default_factory=list)
    failed_batches: list[str] = field(default_factory=list)
    new_objects: int = 0

    def __add__(self, other: LandingReport) -> LandingReport:
        return LandingReport(
            self.landed_batches + other.landed_batches,
            self.failed_batches + other.failed_batches,
            self.new_objects + other.new_objects,
        )


def broken_files(warehouse: Warehouse) -> Table:
    """Return the quarantine table of malformed files and their text, per batch's last landing."""
    return warehouse.quarantine("broken_files", ["batch_name"])


def land_batches(
    warehouse: Warehouse,
    inbox: Inbox,
    batches: Sequence[str],
    landed_at: datetime,
    only_late_files: bool = False,
) -> LandingReport:
    """Land the given batches in one job. A malformed file fails its entire batch.

    Landed files are tracked so that scans for late-arriving files can skip them.
    """
    if not batches:
        return LandingReport()
    landed_files = warehouse.state("landed_files")
    known_files_df = (
        landed_files.read() if only_late_files and landed_files.exists() else None
    )
    delivery = inbox.delivery(batches, known_files_df)
    # A batch is only known to be valid once all its files are parsed, so materialize the resources
    # in scratch space to avoid fetching each file twice.
    entries_df, failed_batches = materialize_with_metric(
        split_bundles(delivery.files),
        expr("collect_set(if(readable, NULL, batch_name))"),
    )
    valid_batches = [name for name in batches if name not in failed_batches]

    def quarantine_files() -> None:
        quarantine = broken_files(warehouse)
        if failed_batches or not quarantine.partitions().keys().isdisjoint(batches):
            quarantine.replace_partitions(filter_malformed_files(entries_df), batches)
        for name in failed_batches:
            logger.error(
                "batch %s was not landed; see its files in %s", name, quarantine.path
            )

    def land_valid_batches() -> int:
        if not valid_batches:
            return 0
        appended_count = append_new_objects(
            warehouse, entries_df, valid_batches, landed_at
        )
        landed_files.append(
            delivery.versions.filter(col("batch_name").isin(valid_batches))
        )
        return appended_count

    _, new_object_count = run_concurrently(
        warehouse.spark, quarantine_files, land_valid_batches
    )
    logger.info(
        "landed %d new objects of %d batches", new_object_count, len(valid_batches)
    )
    return LandingReport(valid_batches, sorted(failed_batches), new_object_count)


def filter_malformed_files(df: DataFrame) -> DataFrame:
    """Select the malformed files from the output of `split_bundles`."""
    return df.filter("NOT readable").selectExpr(
        "file_path", "batch_name", "text AS bundle_json"
    )


def deduplicate_resources(resources_df: DataFrame, landed_at: datetime) -> DataFrame:
    """Deduplicate readable `split_bundles` rows into one landing zone row per object path.

    Keeps the first row, ordered by file path and then entry index.
    """
    return first_per_key(
        resources_df, ["object_path"], ["file_path", "entry_index"]
    ).select(
        "object_path",
        "batch_name",
        "resource_type",
        timestamp_ntz_literal(landed_at).alias("landed_at"),
        col("text").alias("resource_json"),
        "id",
        "file_path",
        "entry_index",
    )


def append_new_objects(
    warehouse: Warehouse,
    entries_df: DataFrame,
    batches: Sequence[str],
    landed_at: datetime,
    is_increment: bool = False,
) -> int:
    """Append the batches' resources from `split_bundles` whose object path does not exist yet.

    Existing objects are never overwritten. Only these batches' paths are read from the landing
    zone. An increment is small relative to its batches, so only its own paths are shuffled.
    """
    in_batches = col("batch_name").isin(list(batches))
    df = deduplicate_resources(
        entries_df.filter(col("readable") & in_batches), landed_at
    )
    existing_df = (
        warehouse.read("landed_objects").filter(in_batches).select("object_path")
    )
    if is_increment:
        incoming_paths = Lookup(
            entries_df.select("object_path").distinct(), "object_path"
        )
        existing_df = incoming_paths.join(existing_df, "left_semi")
    new_df = (
        ErasedPersons(warehouse)
        .removed_from(df)
        .join(existing_df, "object_path", "left_anti")
    )
    return warehouse.landing_zone.append(warehouse.landing_zone.gathered(new_df))
