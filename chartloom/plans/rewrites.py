"""Crash-safe rewrites of a table's batch partitions from the table's own data.

Replacing a partition takes two steps, and a crash between them would lose its rows. The new rows
are therefore written to a staging table first, and the next job completes any interrupted rewrite.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from chartloom.sources.schemas import RAW_TABLES
from chartloom.sources.tables import Table
from chartloom.sources.warehouse import Warehouse


def rewrite_batches(
    table: Table, df: DataFrame, batches: Collection[str], gather: bool = True
) -> None:
    """Overwrite the given batches with `df`, which may be read from the same table.

    Pass `gather=False` to skip the shuffle when `df` still matches the table's file layout.
    """
    output_df = table.gathered(df) if gather else df
    _get_staging_table(table).replace(output_df, {"batches": list(batches)})
    finish_rewrite(table)


def finish_rewrite(table: Table) -> None:
    """Commit the table's staged rewrite, if any."""
    staging_table = _get_staging_table(table)
    if batches := staging_table.notes().get("batches"):
        table.replace_partitions(staging_table.read(), batches)
        staging_table.replace(staging_table.read().limit(0))
        staging_table.forget_earlier()


def finish_rewrites(warehouse: Warehouse) -> None:
    """Commit any staged rewrites of the landing zone and the raw tables."""
    for name in ("landed_objects", *RAW_TABLES.values()):
        finish_rewrite(warehouse.source(name))


def _get_staging_table(table: Table) -> Table:
    return Table(table.spark, f"{table.path}/rewrite", table.partition_by)
