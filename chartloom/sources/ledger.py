"""Batch tracking ledger: the landed and loaded status of each provider batch."""

from __future__ import annotations

import enum
import time
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct, when
from pyspark.sql.types import StructType

from chartloom.functions.times import timestamp_ntz_literal
from chartloom.sources.schemas import SOURCE_SCHEMAS
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sources.tables import Table

_STORED_SCHEMA = f"{SOURCE_SCHEMAS['batch_tracking']}, mark_no BIGINT"


class Step(enum.Enum):
    """An ingestion step, with its completion flag and timestamp columns in the ledger."""

    LANDED = ("upload_gcs_complete", "upload_gcs_datetime")
    LOADED = ("upload_postgres_complete", "upload_postgres_datetime")

    def __init__(self, flag_col: str, timestamp_col: str):
        self.flag = flag_col
        self.time = timestamp_col

    def is_done(self) -> Column:
        """Check whether the flag is true. A null flag or missing ledger row means incomplete."""
        return col(self.flag).eqNullSafe(True)


def with_batches(ledger_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Full outer join the ledger to `batches_df`. Flags default to false for untracked batches."""
    joined_df = ledger_df.withColumn("tracked", lit(True)).join(
        batches_df, "batch_name", "full"
    )
    defaults = {step.flag: expr(f"if(tracked, {step.flag}, false)") for step in Step}
    return joined_df.withColumns(defaults).drop("tracked")


class Ledger:
    """Append-only table of batch status updates.

    Each update appends a row and never rewrites existing ones, so tasks can write concurrently.
    Reads merge the updates into one row per batch.
    """

    def __init__(self, table: Table):
        self._table = table

    def create_if_absent(self) -> None:
        self._table.add_columns(StructType.fromDDL(_STORED_SCHEMA))

    def read(self) -> DataFrame:
        def get_latest_status(step: Step) -> Column:
            # Precedence: updates for this step, imported rows, then updates for the other step.
            rank = f"CASE WHEN mark_no IS NULL THEN 0 WHEN {step.flag} THEN mark_no ELSE -1 END"
            return max_by(struct(step.flag, step.time), expr(rank)).alias(step.name)

        status_df = (
            self._stored_rows().groupBy("batch_name").agg(*map(get_latest_status, Step))
        )
        return status_df.select("batch_name", *[f"{step.name}.*" for step in Step])

    def finished(self, step: Step) -> list[str]:
        """Return the batches that have completed the step, sorted."""
        completed_rows = (
            self._stored_rows().filter(step.is_done()).select("batch_name").collect()
        )
        return sorted({row.batch_name for row in completed_rows})

    def pending(self, step: Step, batches: Collection[str]) -> list[str]:
        """Return the given batches that have not completed the step, sorted."""
        return sorted(set(batches) - set(self.finished(step)))

    def mark(
        self, step: Step, batches: Collection[str], completed_at: datetime
    ) -> None:
        """Mark a step as complete for the given batches. Other steps and batches are unaffected."""
        if not batches:
            return
        columns = {"mark_no": lit(time.time_ns())}
        for ledger_step in Step:
            columns[ledger_step.flag] = lit(ledger_step is step)
            columns[ledger_step.time] = when(
                lit(ledger_step is step), timestamp_ntz_literal(completed_at)
            )
        batches_df = create_small_dataframe(
            self._table.spark, zip(set(batches)), "batch_name STRING"
        )
        self._table.append(batches_df.withColumns(columns).coalesce(1))

    def _stored_rows(self) -> DataFrame:
        empty_df = create_small_dataframe(self._table.spark, [], _STORED_SCHEMA)
        if not self._table.exists():
            return empty_df
        return empty_df.unionByName(self._table.read(), allowMissingColumns=True)
