"""CLI command handlers. Each handler returns True only if all of its steps succeeded."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartloom.catalog import STREAM_REGISTRY, discover_queries
from chartloom.identity.pseudonyms import PseudonymizedRelease
from chartloom.models.definitions import MODELS
from chartloom.plans import erasure, publish, recovery, status, upkeep
from chartloom.plans.build import ModelRun, Status
from chartloom.plans.data_checks import run_checks
from chartloom.plans.ingest import Ingest
from chartloom.plans.merges import CurrentConditions, CurrentPersons
from chartloom.plans.running_prevalence import IncrementalPrevalence
from chartloom.plans.seed import seed
from chartloom.plans.workflow import run_workflow
from chartloom.sources.inbox import FolderInbox, Inbox, PackedInbox, read_object_folders
from chartloom.sources.schemas import RAW_TABLES
from chartloom.sources.snapshot import OverlaySources, Snapshot, open_sources
from chartloom.sources.vocabulary_file import VocabularyRecords, read_lines
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming import feeds

_MAX_DISPLAY_ROWS = 100


def run_all(spark: SparkSession, args: Namespace) -> bool:
    """Seed the vocabulary, ingest the pending batches and rebuild every model."""
    report = run_workflow(
        Warehouse(spark, args.warehouse),
        _inbox(spark, args),
        VocabularyRecords.from_file(spark, args.vocabulary, args.separator),
        retry_delay_seconds=args.retry_delay,
    )
    return not report.ingest.failed_batches


def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Land and load all pending batches, or one named batch."""
    warehouse = Warehouse(spark, args.warehouse)
    report = Ingest(warehouse, _inbox(spark, args)).run(args.batch)
    if args.show_status:
        _write_or_show(status.get_batch_status(warehouse, report).orderBy("batch_name"))
    return not report.failed_batches


def seed_vocabulary(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite the stored vocabulary with the contents of a CSV file."""
    records = VocabularyRecords.from_file(spark, args.vocabulary, args.separator)
    seed(Warehouse(spark, args.warehouse), records)
    return True


def build_models(spark: SparkSession, args: Namespace) -> bool:
    """Build the staging, clinical and reporting tables."""
    warehouse = Warehouse(spark, args.warehouse)
    selected = [
        model for model in MODELS if not args.select or model.table in args.select
    ]
    results = ModelRun(warehouse, warehouse, args.full_refresh, args.as_of).build_all(
        selected
    )
    return all(result.status is Status.BUILT for result in results.values())


def check_models(spark: SparkSession, args: Namespace) -> bool:
    """Run the declared data quality checks on the model tables."""
    warehouse = Warehouse(spark, args.warehouse)
    return run_checks(lambda table: warehouse.analytics(table).read()).passed


def publish_models(spark: SparkSession, args: Namespace) -> bool:
    """Publish the ten model tables, overwriting any previous copies."""
    options = dict(args.option)
    if args.folder:
        destination = publish.FolderDestination(args.folder, args.format, options)
    elif args.database:
        destination = publish.CatalogDestination(args.database, args.format, options)
    else:
        destination = publish.ConnectorDestination(args.connector, options)
    warehouse = Warehouse(spark, args.warehouse)
    return not publish.publish(
        warehouse, destination, retry_delay_seconds=args.retry_delay
    ).errors


def merge_load(spark: SparkSession, args: Namespace) -> bool:
    """Merge one completed load date into the current person, condition and prevalence tables."""
    warehouse = Warehouse(spark, args.warehouse)
    load_date_filter = col("load_date") == lit(args.load_date)
    conditions = warehouse.read("raw_conditions").filter(load_date_filter)
    CurrentPersons(warehouse).merge(
        warehouse.read("raw_patients").filter(load_date_filter)
    )
    CurrentConditions(warehouse).merge(conditions)
    IncrementalPrevalence(warehouse).apply(str(args.load_date), conditions)
    return True


def import_snapshot(spark: SparkSession, args: Namespace) -> bool:
    """Import an existing landing zone, ledger, raw tables and vocabulary from a snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    upkeep.import_tables(warehouse, Snapshot(spark, args.snapshot), args.tables)
    return True


def repair(spark: SparkSession, args: Namespace) -> bool:
    """Remove duplicate raw rows appended by retried loads."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in RAW_TABLES.values():
        upkeep.remove_duplicate_loads(warehouse.source(name))
    return True


def recover(spark: SparkSession, args: Namespace) -> bool:
    """Restore unreadable objects, then ingest late-arriving data for completed batches."""
    warehouse = Warehouse(spark, args.warehouse)
    inbox = _inbox(spark, args)
    now = datetime.now()
    recovery.restore_unreadable(warehouse, inbox, now)
    return not recovery.catch_up(warehouse, inbox, now).landing.failed_batches


def erase(spark: SparkSession, args: Namespace) -> bool:
    """Permanently delete the given persons from the landing zone, raw tables and models."""
    person_ids = spark.read.text(args.ids).toDF("person_id").filter("person_id != ''")
    erasure.erase(Warehouse(spark, args.warehouse), person_ids)
    return True


def release(spark: SparkSession, args: Namespace) -> bool:
    """Export pseudonymized, date-shifted person and condition records for research."""
    raw_dfs = map(
        Warehouse(spark, args.warehouse).read, ("raw_patients", "raw_conditions")
    )
    PseudonymizedRelease(args.folder, args.key_folder).write(
        *raw_dfs, Path(args.secret_file).read_text().strip()
    )
    return True


def compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact the landing zone into a few large files, optionally adding single-object files."""
    warehouse = Warehouse(spark, args.warehouse)
    extra_objects = read_object_folders(spark, args.objects) if args.objects else None
    upkeep.compact_landing_zone(warehouse, extra_objects, args.file_bytes)
    return True


def run_stream(spark: SparkSession, args: Namespace) -> bool:
    """Start or resume a stream."""
    options = {"lateness": timedelta(hours=args.late_hours)} if args.late_hours else {}
    stream = STREAM_REGISTRY[args.name](Warehouse(spark, args.warehouse), **options)
    interval = timedelta(seconds=args.interval) if args.interval else None
    if args.feed:
        return not stream.follow(
            feeds.read_packed_feed(spark, args.feed, stream.feed_table), interval
        )
    return not stream.follow_folders(args.inbox, interval)


def send_heartbeat(spark: SparkSession, args: Namespace) -> bool:
    """Send a heartbeat to an idle feed to advance the watermark and flush pending results."""
    feeds.send_heartbeat(spark, args.feed, args.table, args.now)
    return True


def run_query(spark: SparkSession, args: Namespace) -> bool:
    """Run one of the library's queries on a warehouse or a snapshot."""
    overrides = {}
    if args.inbox:
        inbox = _inbox(spark, args)
        overrides["bundle_files"] = inbox.files(inbox.batches())
    if args.visits:
        overrides["visit_files"] = spark.read.parquet(args.visits)
    if args.release:
        overrides["concept_csv"] = read_lines(spark, args.release)
    query = discover_queries()[args.name]
    sources = OverlaySources(open_sources(spark, args.data), overrides)
    _write_or_show(
        query(spark, sources, **_parse_query_params(query, dict(args.set))), args.output
    )
    return True


def run_sql(spark: SparkSession, args: Namespace) -> bool:
    """Run a Spark SQL statement over a warehouse's tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_views()
    for table in (CurrentPersons(warehouse), CurrentConditions(warehouse)):
        if table.exists():
            table.read().createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(args.statement), args.output)
    return True


def _inbox(spark: SparkSession, args: Namespace) -> Inbox:
    if args.packed:
        return PackedInbox(spark.read.parquet(args.inbox))
    return FolderInbox(spark, args.inbox)


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_query_params(
    query: Callable[..., DataFrame], raw_params: Mapping[str, str]
) -> dict[str, Any]:
    """Parse string parameter values according to the query's type annotations."""
    _, _, *optional = inspect.signature(query).parameters.values()
    param_types = {
        param.name: param.annotation.removesuffix(" | None") for param in optional
    }
    if unknown := raw_params.keys() - param_types.keys():
        raise ValueError(
            f"{query.__name__} takes {sorted(param_types)}, not {sorted(unknown)}"
        )
    parsers = {
        "str": str,
        "date": date.fromisoformat,
        "datetime": datetime.fromisoformat,
    }
    return {
        name: parsers.get(param_types[name], json.loads)(value)
        for name, value in raw_params.items()
    }
