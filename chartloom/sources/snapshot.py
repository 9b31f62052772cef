"""Point-in-time snapshots of the source tables, stored as `NAME.parquet` in one folder."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartloom.session import configure_session
from chartloom.sources.files import escape_glob
from chartloom.sources.schemas import RAW_TABLES, SOURCE_SCHEMAS
from chartloom.sources.warehouse import Warehouse

# Query defaults for the as-of time and the cutoff date for recent loads. They are fixed so that
# queries over a snapshot return the same results regardless of the run date.
SNAPSHOT_TIME = datetime(2025, 7, 1)
SNAPSHOT_DATE = SNAPSHOT_TIME.date()
RECENT_LOADS_FROM = date(2025, 4, 1)


class Sources(Protocol):
    """Interface for reading source tables by name, implemented by snapshots and warehouses."""

    def read(self, name: str, all_columns: bool = False) -> DataFrame:
        """Read a table's declared columns, plus any additional ones if `all_columns` is set."""

    def today(self) -> date:
        """Return the as-of date: the current date for a warehouse, a fixed date for a snapshot."""


# Query input: the path of a snapshot or warehouse, or an existing `Sources` instance.
Data = str | os.PathLike | Sources


class Snapshot:
    """A read-only folder of source tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = configure_session(spark)
        self._folder = escape_glob(str(folder))

    def read(self, name: str, all_columns: bool = False) -> DataFrame:
        schema = None if all_columns else SOURCE_SCHEMAS[name]
        return self._spark.read.load(
            f"{self._folder}/{name}.parquet", "parquet", schema
        )

    def today(self) -> date:
        return SNAPSHOT_DATE


@dataclass(frozen=True)
class OverlaySources:
    """Sources with some tables overridden, e.g. to use the next vocabulary release."""

    sources: Sources
    substitutes: Mapping[str, DataFrame]

    def read(self, name: str, all_columns: bool = False) -> DataFrame:
        if name in self.substitutes:
            return self.substitutes[name]
        return self.sources.read(name, all_columns)

    def today(self) -> date:
        return self.sources.today()


@dataclass(frozen=True)
class PointInTimeSources:
    """Sources whose raw tables are filtered to rows loaded before `day`."""

    sources: Sources
    day: date

    def read(self, name: str, all_columns: bool = False) -> DataFrame:
        df = self.sources.read(name, all_columns)
        return (
            split_by_load_date(df, self.day)[0] if name in RAW_TABLES.values() else df
        )

    def today(self) -> date:
        return self.sources.today()


def open_sources(spark: SparkSession, data: Data) -> Sources:
    """Open a path as a live warehouse if it has a ledger, otherwise as a snapshot."""
    if not isinstance(data, str | os.PathLike):
        return data
    warehouse = Warehouse(spark, str(data))
    return (
        warehouse
        if warehouse.source("batch_tracking").exists()
        else Snapshot(spark, data)
    )


def read_tables(spark: SparkSession, data: Data, *names: str) -> list[DataFrame]:
    """Read the named source tables."""
    sources = open_sources(spark, data)
    return [sources.read(name) for name in names]


def resolve_report_date(spark: SparkSession, data: Data, as_of: date | None) -> date:
    """Return `as_of` if given, otherwise the as-of date of the sources."""
    return as_of or open_sources(spark, data).today()


def split_by_load_date(
    raw_df: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those loaded before `cutoff_date` and those loaded on or after it."""
    is_recent = col("load_date") >= lit(cutoff_date)
    return raw_df.filter(~is_recent), raw_df.filter(is_recent)
