"""Warehouse layout and access for all tables written by the jobs, under a single root path."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartloom.session import configure_session
from chartloom.sources.files import Folder
from chartloom.sources.ledger import Ledger
from chartloom.sources.schemas import SOURCE_SCHEMAS
from chartloom.sources.scratch import new_scratch_path, create_small_dataframe
from chartloom.sources.tables import MissingTableError, Table

# Namespace and partition columns of each source table in the warehouse.
SOURCE_LAYOUT = {
    "landed_objects": ("landing", ("batch_name", "resource_type")),
    "batch_tracking": ("raw", ()),
    "raw_patients": ("raw", ("batch_name",)),
    "raw_conditions": ("raw", ("batch_name",)),
    "concept": ("seeds", ()),
    "concept_relationship": ("seeds", ()),
}


class Warehouse:
    """Tables stored under `root`, which defaults to a scratch path kept until the run ends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure_session(spark)
        self.root = root or new_scratch_path(spark, "warehouse")
        self.landing_zone = self.source("landed_objects")
        self.ledger = Ledger(self.source("batch_tracking"))

    def today(self) -> date:
        return date.today()

    def source(self, name: str) -> Table:
        """Return a source table: the landing zone, the ledger, a raw table or a seed."""
        if name not in SOURCE_LAYOUT:
            raise MissingTableError(f"a warehouse does not store {name}")
        namespace, partition_by = SOURCE_LAYOUT[name]
        return Table(self.spark, f"{self.root}/{namespace}/{name}", partition_by)

    def analytics(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a model or report table, stored in a separate namespace from the raw tables."""
        return Table(self.spark, f"{self.root}/analytics/{name}", partition_by)

    def state(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table of job state persisted between runs. Its format is private to the job."""
        return Table(self.spark, f"{self.root}/state/{name}", partition_by)

    def quarantine(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table of rejected input records, stored with their original text."""
        return Table(self.spark, f"{self.root}/quarantine/{name}", partition_by)

    def stream_folder(self, name: str) -> str:
        """Return the path for a stream's checkpoint, state and append-only output."""
        return f"{self.root}/streams/{name}"

    def read(self, name: str, all_columns: bool = False) -> DataFrame:
        """Read a source table's declared columns, plus any additional ones if `all_columns` is set.

        Fields that no provider has sent yet are null. Tables that ingestion has not populated yet
        are returned empty, but a missing seed table raises `MissingTableError`.
        """
        if name == "batch_tracking":
            return self.ledger.read()
        table = self.source(name)
        empty_df = create_small_dataframe(self.spark, [], SOURCE_SCHEMAS[name])
        if SOURCE_LAYOUT[name][0] != "seeds" and not table.exists():
            return empty_df
        df = empty_df.unionByName(table.read(), allowMissingColumns=True)
        return df if all_columns else df.select(*empty_df.columns)

    def create_views(self) -> list[str]:
        """Register a temporary view for each existing source table, model and report."""
        analytics_folder = Folder(self.spark, f"{self.root}/analytics")
        tables = {name: self.source(name) for name in SOURCE_LAYOUT}
        if analytics_folder.exists():
            tables |= {
                name: self.analytics(name) for name in analytics_folder.subfolders()
            }
        view_names = sorted(name for name, table in tables.items() if table.exists())
        for name in view_names:
            df = self.ledger.read() if name == "batch_tracking" else tables[name].read()
            df.createOrReplaceTempView(name)
        return view_names


def stored(df: DataFrame, name: str, warehouse_dir: str | None = None) -> DataFrame:
    """Overwrite a report table with `df` and read it back."""
    table = Warehouse(df.sparkSession, warehouse_dir).analytics(name)
    table.replace(df)
    return table.read()
