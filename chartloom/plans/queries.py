"""Dry runs of the jobs that modify a warehouse.

Each query copies the tables its job modifies from `data` to scratch space, runs the job
there and returns the stored results. `data` itself is never modified.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, crc32, expr, lit, octet_length

from chartloom.functions.times import timestamp_ntz_literal
from chartloom.operators.projection import union_all
from chartloom.operators.resources import with_document
from chartloom.plans.attempts import map_concurrently
from chartloom.plans.erasure import STORES, find_persons_born_before, erase
from chartloom.plans.ingest import ingest_batches_concurrently
from chartloom.plans.loading import RawLoad
from chartloom.plans.merges import CurrentConditions, CurrentPersons
from chartloom.plans.recovery import catch_up, restore_unreadable
from chartloom.plans.running_prevalence import IncrementalPrevalence
from chartloom.plans.status import summarize_batch_contents, count_stored_records
from chartloom.plans.upkeep import (
    DEFAULT_PACKED_BYTES,
    pack_objects,
    remove_duplicate_loads,
    create_scratch_warehouse,
)
from chartloom.sources.inbox import PackedInbox
from chartloom.sources.ledger import Step
from chartloom.sources.schemas import INGEST_TABLES, RAW_TABLES
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sources.snapshot import (
    RECENT_LOADS_FROM,
    SNAPSHOT_DATE,
    SNAPSHOT_TIME,
    OverlaySources,
    Data,
    open_sources,
    read_tables,
    split_by_load_date,
)
from chartloom.sources.warehouse import Warehouse

_LOADED_PATIENT_COLUMNS = (
    "id",
    "resourcetype",
    "name",
    "gender",
    "birthdate",
    "deceaseddatetime",
    "address",
    "maritalstatus_coding",
    "maritalstatus_text",
    "multiplebirthboolean",
    "multiplebirthinteger",
    "meta_versionid",
    "managingorganization_identifier_value",
)
_LOADED_CONDITION_COLUMNS = (
    "id",
    "resourcetype",
    "clinicalstatus_coding",
    "code_coding",
    "code_text",
    "subject_reference",
    "encounter_reference",
    "onsetdatetime",
    "abatementdatetime",
    "recordeddate",
    "meta_versionid",
    "recorder_identifier_type_text",
)


def load_raw_patients(
    spark: SparkSession, data: Data, load_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Flatten landed patients from pending batches into the raw patient table."""
    return _load_pending_rows(
        spark, data, "patient", _LOADED_PATIENT_COLUMNS, load_date
    )


def load_raw_conditions(
    spark: SparkSession, data: Data, load_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Flatten landed conditions from pending batches into the raw condition table."""
    return _load_pending_rows(
        spark, data, "condition", _LOADED_CONDITION_COLUMNS, load_date
    )


def raw_schema_evolution(spark: SparkSession, data: Data) -> DataFrame:
    """Discover the columns in pending batches and add any new ones to the raw tables."""
    load = RawLoad(*_copy_pending_batches(spark, data, *RAW_TABLES))
    added_columns = {(kind, name) for kind in RAW_TABLES for name in load.widen(kind)}
    rows = [
        (
            RAW_TABLES[column.resource_type],
            column.name,
            column.kind,
            column.filled_objects,
            column.batches,
            (column.resource_type, column.name) in added_columns,
        )
        for column in load.discovery.columns
    ]
    schema = (
        "raw_table STRING, column_name STRING, kind STRING, filled_objects BIGINT, "
        "batches BIGINT, is_new BOOLEAN"
    )
    return create_small_dataframe(spark, rows, schema)


def person_upsert(
    spark: SparkSession, data: Data, cutoff_date: date = RECENT_LOADS_FROM
) -> DataFrame:
    """Upsert recent loads into earlier ones and return the current row for each person."""
    persons = CurrentPersons(Warehouse(spark))
    for load_df in split_by_load_date(
        *read_tables(spark, data, "raw_patients"), cutoff_date
    ):
        persons.merge(load_df)
    return persons.read()


def condition_merge_retractions(
    spark: SparkSession, data: Data, cutoff_date: date = RECENT_LOADS_FROM
) -> DataFrame:
    """Return the current conditions after applying recent corrections and retractions."""
    conditions = CurrentConditions(Warehouse(spark))
    for load_df in split_by_load_date(
        *read_tables(spark, data, "raw_conditions"), cutoff_date
    ):
        conditions.merge(load_df)
    return conditions.read()


def prevalence_incremental_refresh(
    spark: SparkSession, data: Data, cutoff_date: date = RECENT_LOADS_FROM
) -> DataFrame:
    """Count patients and occurrences per code, before and after an incremental refresh."""
    old_df, new_df = split_by_load_date(
        *read_tables(spark, data, "raw_conditions"), cutoff_date
    )
    prevalence = IncrementalPrevalence(Warehouse(spark))
    prevalence.apply(f"before {cutoff_date}", old_df)
    prevalence.apply(f"from {cutoff_date}", new_df)
    return prevalence.read()


def double_load_repair(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate batches appended twice by a retried load and return row counts per batch."""
    warehouse = create_scratch_warehouse(spark, data, *RAW_TABLES.values())

    def deduplicate_table(name: str) -> DataFrame:
        table = warehouse.source(name)
        schema = "batch_name STRING, rows_before BIGINT, repeated_ids BIGINT"
        before_df = create_small_dataframe(spark, remove_duplicate_loads(table), schema)
        after_df = (
            table.read().groupBy("batch_name").agg(count("*").alias("rows_after"))
        )
        return before_df.join(after_df, "batch_name").select(
            lit(name).alias("raw_table"),
            "*",
            expr("rows_after < rows_before AS repaired"),
        )

    futures = map_concurrently(spark, deduplicate_table, RAW_TABLES.values())
    return union_all(future.result() for future in futures.values())


def landing_compaction(
    spark: SparkSession, data: Data, target_file_bytes: int = DEFAULT_PACKED_BYTES
) -> DataFrame:
    """Compact landed objects into a few large files and compute checksums of the result."""
    compacted_table = Warehouse(spark).landing_zone
    pack_objects(
        *read_tables(spark, data, "landed_objects"), compacted_table, target_file_bytes
    )
    return (
        compacted_table.read()
        .groupBy("batch_name", "resource_type")
        .agg(
            count("*").alias("objects"),
            F.sum(octet_length("resource_json")).alias("text_bytes"),
            F.sum(crc32("resource_json")).alias("checksum"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def restore_landed_objects(
    spark: SparkSession, data: Data, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Restore unreadable objects from the inbox and count those restored and still unreadable."""
    warehouse = create_scratch_warehouse(spark, data, "landed_objects")
    restore_unreadable(
        warehouse, PackedInbox(*read_tables(spark, data, "bundle_files")), run_time
    )
    objects_df = warehouse.read("landed_objects").filter(
        col("resource_type").isin(*RAW_TABLES)
    )
    return (
        with_document(objects_df, "resource_json")
        .groupBy("batch_name", "resource_type")
        .agg(
            count("*").alias("objects"),
            count_if(col("landed_at") == timestamp_ntz_literal(run_time)).alias(
                "restored"
            ),
            count_if(~col("readable")).alias("still_unreadable"),
        )
    )


def catch_up_finished_batches(
    spark: SparkSession, data: Data, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Land and load late-arriving data for completed batches and return stored record counts."""
    warehouse = create_scratch_warehouse(spark, data, *INGEST_TABLES)
    catch_up(
        warehouse, PackedInbox(*read_tables(spark, data, "bundle_files")), run_time
    )
    return count_stored_records(warehouse)


def ingest_side_by_side(
    spark: SparkSession, data: Data, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest all providers concurrently as independent tasks and return counts per batch."""
    warehouse = create_scratch_warehouse(spark, data, *INGEST_TABLES)
    inbox = PackedInbox(*read_tables(spark, data, "bundle_files"))
    return summarize_batch_contents(
        warehouse, ingest_batches_concurrently(warehouse, inbox, run_time)
    )


def erase_patients(spark: SparkSession, data: Data, adult_age: int = 18) -> DataFrame:
    """Erase adult patients from all stores and return row counts per batch, before and after."""
    sources = open_sources(spark, data)
    today = sources.today()
    cutoff = date(today.year - adult_age, today.month, 1) + timedelta(today.day - 1)
    adults = find_persons_born_before(
        sources.read("raw_patients"), sources.read("landed_objects"), cutoff
    )
    warehouse = create_scratch_warehouse(spark, sources, *STORES, "concept")
    schema = (
        "store STRING, batch_name STRING, rows_before BIGINT, persons_erased BIGINT"
    )
    before_df = create_small_dataframe(
        spark, erase(warehouse, adults, today).batches, schema
    )
    after_df = union_all(
        warehouse.read(store).groupBy(lit(store).alias("store"), "batch_name").count()
        for store in STORES
    )
    return before_df.join(after_df, ["store", "batch_name"], "left").selectExpr(
        "store",
        "batch_name",
        "rows_before",
        "zeroifnull(count) AS rows_after",
        "persons_erased",
    )


def _copy_pending_batches(
    spark: SparkSession, data: Data, *resource_types: str
) -> tuple[Warehouse, list[str]]:
    """Copy batches not yet loaded to a scratch warehouse and return it with the batch names."""
    sources = open_sources(spark, data)
    loaded_batches = (
        sources.read("batch_tracking").filter(Step.LOADED.is_done()).collect()
    )
    is_pending = ~col("batch_name").isin([row.batch_name for row in loaded_batches])
    names = [
        "landed_objects",
        *[RAW_TABLES[resource_type] for resource_type in resource_types],
    ]
    pending_dfs = {
        name: sources.read(name, all_columns=True).filter(is_pending) for name in names
    }
    warehouse = create_scratch_warehouse(
        spark, OverlaySources(sources, pending_dfs), *names
    )
    return warehouse, sorted(warehouse.landing_zone.partitions())


def _load_pending_rows(
    spark: SparkSession,
    data: Data,
    resource_type: str,
    columns: tuple[str, ...],
    load_date: date,
) -> DataFrame:
    raw_table = RAW_TABLES[resource_type]
    warehouse, batches = _copy_pending_batches(spark, data, resource_type)
    load = RawLoad(warehouse, batches, [resource_type])
    load.write_rows(resource_type, load_date)
    load.set_aside_unreadable(resource_type)
    df = warehouse.read(raw_table, all_columns=True).filter(
        col("batch_name").isin(batches)
    )
    missing_columns = {
        name: lit(None).cast("string") for name in set(columns) - set(df.columns)
    }
    return df.withColumns(missing_columns).select("object_path", "batch_name", *columns)
