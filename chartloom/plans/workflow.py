"""The end-to-end pipeline from bundle files to reports, run as a single job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from chartloom.plans.attempts import with_one_retry
from chartloom.plans.build import ModelResult, ModelRun, raise_unless_built
from chartloom.plans.ingest import Ingest, IngestReport
from chartloom.plans.seed import SeedReport, seed
from chartloom.sources.inbox import Inbox
from chartloom.sources.vocabulary_file import VocabularyRecords
from chartloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WorkflowReport:
    """Rejected vocabulary records, failed batches, unreadable objects and row counts per table."""

    seed: SeedReport
    ingest: IngestReport
    models: Mapping[str, ModelResult]


def run_workflow(
    warehouse: Warehouse,
    inbox: Inbox,
    vocabulary: VocabularyRecords,
    run_time: datetime | None = None,
    retry_delay_seconds: float = 0,
) -> WorkflowReport:
    """Create the ledger, seed the vocabulary, ingest pending batches and rebuild every model.

    The models are rebuilt once, after all batches. A step that raises is retried once. A batch
    with a corrupt file does not fail the run: it adds no data, is reported and stays pending.
    """
    run_time = run_time or datetime.now()
    model_run = ModelRun(warehouse, warehouse, full_refresh=True, as_of=run_time.date())
    delay = retry_delay_seconds
    with_one_retry("creating the ledger", warehouse.ledger.create_if_absent, delay)
    return WorkflowReport(
        with_one_retry("seeding", lambda: seed(warehouse, vocabulary), delay),
        with_one_retry("ingest", Ingest(warehouse, inbox, run_time).run, delay),
        with_one_retry(
            "the model run", lambda: raise_unless_built(model_run.build_all()), delay
        ),
    )
