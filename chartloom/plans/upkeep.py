"""Warehouse maintenance: table imports, deduplication and small-file compaction."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length

from chartloom.operators.keyed import first_per_key
from chartloom.operators.projection import union_all
from chartloom.plans.attempts import map_concurrently
from chartloom.plans.erased import ErasedPersons
from chartloom.plans.rewrites import finish_rewrite, rewrite_batches
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sources.snapshot import Data, Sources, open_sources
from chartloom.sources.tables import Table
from chartloom.sources.warehouse import SOURCE_LAYOUT, Warehouse

logger = logging.getLogger(__name__)

# Target uncompressed size of a compacted file. JSON compresses about 8:1 in Parquet.
DEFAULT_PACKED_BYTES = 1 << 30


def import_tables(
    warehouse: Warehouse,
    sources: Sources,
    table_names: Collection[str] = tuple(SOURCE_LAYOUT),
) -> dict[str, int]:
    """Overwrite source tables with copies from `sources` and return the row count per table."""

    def copy_table(name: str) -> int:
        table = warehouse.source(name)
        finish_rewrite(table)
        return table.replace(
            table.gathered_if_scattered(sources.read(name, all_columns=True))
        )

    futures = map_concurrently(warehouse.spark, copy_table, table_names)
    return {name: future.result() for name, future in futures.items()}


def create_scratch_warehouse(
    spark: SparkSession, data: Data, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse with copies of the given tables, for trial runs of a job."""
    warehouse = Warehouse(spark)
    import_tables(warehouse, open_sources(spark, data), table_names)
    return warehouse


class BatchDuplicateStats(NamedTuple):
    """Row and duplicate id counts for one batch of a raw table, before deduplication."""

    batch_name: str
    rows_before: int
    repeated_ids: int


def remove_duplicate_loads(raw_table: Table) -> list[BatchDuplicateStats]:
    """Keep the earliest row per id and batch. Only batches with duplicates are rewritten."""
    finish_rewrite(raw_table)
    raw_df = raw_table.read()
    id_counts = raw_df.groupBy("batch_name", "id").count()
    per_batch = id_counts.groupBy("batch_name").agg(
        F.sum("count"), expr("count_if(count > 1)")
    )
    batch_stats = [BatchDuplicateStats(*row) for row in per_batch.collect()]
    affected_batches = [stats.batch_name for stats in batch_stats if stats.repeated_ids]
    if affected_batches:
        affected_df = raw_df.filter(col("batch_name").isin(affected_batches))
        deduplicated_df = first_per_key(
            affected_df, ["id", "batch_name"], ["load_date"]
        )
        rewrite_batches(raw_table, deduplicated_df, affected_batches)
        logger.info(
            "%s: repaired batches %s",
            raw_table.path,
            ", ".join(sorted(affected_batches)),
        )
    return batch_stats


def pack_objects(
    landed_objects: DataFrame, target: Table, file_bytes: int = DEFAULT_PACKED_BYTES
) -> int:
    """Overwrite `target` with the objects, compacted into files of about `file_bytes` of text.

    Each batch and resource type is sized and assigned its own range of Spark partition ids, one
    per output file. The target may be the table that the objects are read from.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    partition_cols = ["batch_name", "resource_type"]
    sizes = landed_objects.groupBy(*partition_cols).agg(
        F.sum(octet_length("resource_json"))
    )
    id_ranges, num_partitions = [], 0
    for batch_name, resource_type, size in sizes.collect():
        num_files = max(1, math.ceil(size / file_bytes))
        id_ranges.append((batch_name, resource_type, num_partitions, num_files))
        num_partitions += num_files
    layout = create_small_dataframe(
        target.spark,
        id_ranges,
        "batch_name STRING, resource_type STRING, first INT, files INT",
    )
    partition_id = expr("first + pmod(hash(object_path), files)")
    # Safe to broadcast: one row per batch and resource type, regardless of the object count.
    compacted_df = landed_objects.join(
        broadcast(layout), partition_cols
    ).repartitionById(max(1, num_partitions), partition_id)
    return target.replace(compacted_df.select(*landed_objects.columns))


def compact_landing_zone(
    warehouse: Warehouse,
    extra_objects: DataFrame | None = None,
    file_bytes: int = DEFAULT_PACKED_BYTES,
) -> int:
    """Compact the landing zone in place, adding any `extra_objects` whose path is not yet in it."""
    finish_rewrite(warehouse.landing_zone)
    objects = warehouse.read("landed_objects", all_columns=True)
    if extra_objects is not None:
        allowed_objects = ErasedPersons(warehouse).removed_from(extra_objects)
        objects = union_all(
            [objects, allowed_objects.join(objects, "object_path", "left_anti")]
        )
    return pack_objects(objects, warehouse.landing_zone, file_bytes)
