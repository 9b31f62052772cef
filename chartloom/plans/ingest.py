"""Ingestion: land and load every batch that the ledger has not marked complete.

Each step processes all pending batches together and is marked complete only after its write
succeeds. Both steps are idempotent, so an interrupted run can simply be restarted.
Runs for different batches can write to the same warehouse concurrently.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from chartloom.plans.attempts import run_concurrently, map_concurrently, with_one_retry
from chartloom.plans.landing import LandingReport, land_batches
from chartloom.plans.loading import RawLoad
from chartloom.plans.rewrites import finish_rewrites
from chartloom.sources.inbox import Inbox
from chartloom.sources.ledger import Step
from chartloom.sources.schemas import RAW_TABLES
from chartloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)


class UnknownBatchError(LookupError):
    """Raised when the requested batch is in neither the inbox nor the landing zone."""


@dataclass(frozen=True)
class LoadReport:
    """Batch load results, with counts of loaded rows and skipped objects per raw table."""

    loaded_batches: list[str] = field(default_factory=list)
    rows: dict[str, int] = field(default_factory=dict)
    unreadable_objects: dict[str, int] = field(default_factory=dict)
    overflowing_batches: list[str] = field(default_factory=list)
    failed_batches: list[str] = field(default_factory=list)

    def __add__(self, other: LoadReport) -> LoadReport:
        def sum_counts(left: dict[str, int], right: dict[str, int]) -> dict[str, int]:
            return {
                table: left.get(table, 0) + right.get(table, 0)
                for table in left | right
            }

        return LoadReport(
            self.loaded_batches + other.loaded_batches,
            sum_counts(self.rows, other.rows),
            sum_counts(self.unreadable_objects, other.unreadable_objects),
            self.overflowing_batches + other.overflowing_batches,
            self.failed_batches + other.failed_batches,
        )


Report = TypeVar("Report", LandingReport, LoadReport)


@dataclass(frozen=True)
class IngestReport:
    """Landing and load results for the batches covered by a run."""

    batches: list[str]
    landing: LandingReport
    load: LoadReport

    @property
    def failed_batches(self) -> list[str]:
        return sorted(self.landing.failed_batches + self.load.failed_batches)


@dataclass(frozen=True)
class Ingest:
    """A single ingestion run.

    Attributes:
        run_time: The wall clock time to record in the ledger.
        after_write: Callback invoked with the table name after each write, before the ledger is
            updated. If set, the raw tables are written sequentially instead of concurrently.
    """

    warehouse: Warehouse
    inbox: Inbox
    run_time: datetime = field(default_factory=datetime.now)
    after_write: Callable[[str], None] | None = None

    def run(self, batch: str | None = None) -> IngestReport:
        """Ingest all batches, or only `batch`. A failed batch does not block the others."""
        batches = self.batches(batch)
        self.warehouse.ledger.create_if_absent()
        finish_rewrites(self.warehouse)
        landing = self.land(batches)
        load = self.load(
            [name for name in batches if name not in landing.failed_batches]
        )
        return IngestReport(batches, landing, load)

    def batches(self, batch: str | None = None) -> list[str]:
        """List the batches in the inbox or landing zone, or only the exact match for `batch`."""
        known_batches = {
            *self.inbox.batches(),
            *self.warehouse.landing_zone.partitions(),
        }
        if batch is None:
            return sorted(known_batches)
        if batch not in known_batches:
            raise UnknownBatchError(f"no batch is named {batch!r}")
        return [batch]

    def land(self, batches: Sequence[str]) -> LandingReport:
        """Land the given batches not yet marked as landed, then update the ledger."""
        pending = self.warehouse.ledger.pending(Step.LANDED, batches)
        return _run_with_fault_isolation(self._land_together, pending, LandingReport)

    def load(self, batches: Sequence[str]) -> LoadReport:
        """Load the given batches not yet marked as loaded, then update the ledger."""
        pending = self.warehouse.ledger.pending(Step.LOADED, batches)
        return _run_with_fault_isolation(self._load_together, pending, LoadReport)

    def _land_together(self, batches: list[str]) -> LandingReport:
        report = land_batches(self.warehouse, self.inbox, batches, self.run_time)
        if report.landed_batches:
            self._written("landed_objects")
            self.warehouse.ledger.mark(
                Step.LANDED, report.landed_batches, self.run_time
            )
        return report

    def _load_together(self, batches: list[str]) -> LoadReport:
        spark = self.warehouse.spark
        load = RawLoad(self.warehouse, batches)

        def write_raw_table(resource_type: str) -> int:
            row_count = load.write_rows(resource_type, self.run_time.date())
            self._written(RAW_TABLES[resource_type])
            return row_count

        discovery = load.discovery
        writes = [functools.partial(write_raw_table, kind) for kind in RAW_TABLES]
        loaded = (
            [fn() for fn in writes]
            if self.after_write
            else run_concurrently(spark, *writes)
        )
        quarantine_fns = [
            functools.partial(load.set_aside_unreadable, kind) for kind in RAW_TABLES
        ]
        skipped = run_concurrently(spark, *quarantine_fns)
        self.warehouse.ledger.mark(Step.LOADED, batches, self.run_time)
        table_counts = [
            dict(zip(RAW_TABLES.values(), counts)) for counts in (loaded, skipped)
        ]
        return LoadReport(batches, *table_counts, discovery.overflowing_batches)

    def _written(self, table: str) -> None:
        if self.after_write:
            self.after_write(table)


def ingest_batches_concurrently(
    warehouse: Warehouse, inbox: Inbox, run_time: datetime
) -> IngestReport:
    """Ingest batches concurrently, with one independent task per batch.

    Tasks share only persisted state, as they would if a scheduler ran them as separate processes.
    """

    def ingest(batch: str) -> IngestReport:
        return Ingest(Warehouse(warehouse.spark, warehouse.root), inbox, run_time).run(
            batch
        )

    batches = Ingest(warehouse, inbox).batches()
    reports = [
        fut.result()
        for fut in map_concurrently(warehouse.spark, ingest, batches).values()
    ]
    landing = sum((report.landing for report in reports), LandingReport())
    return IngestReport(
        batches, landing, sum((report.load for report in reports), LoadReport())
    )


def _run_with_fault_isolation(
    step: Callable[[list[str]], Report], batches: list[str], report: type[Report]
) -> Report:
    """Run a step on all batches, bisecting on Spark errors to isolate the failing batches."""
    if not batches:
        return report()
    try:
        if len(batches) == 1:
            return with_one_retry(
                batches[0], lambda: step(batches), errors=_SPARK_ERRORS
            )
        return step(batches)
    except _SPARK_ERRORS:
        if len(batches) == 1:
            logger.exception("batch %s failed and stays pending", batches[0])
            return report(failed_batches=batches)
    halves = batches[: len(batches) // 2], batches[len(batches) // 2 :]
    return sum(
        (_run_with_fault_isolation(step, half, report) for half in halves), report()
    )
